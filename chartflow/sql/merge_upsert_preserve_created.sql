-- include: conformed
-- include: batch
SELECT d.track_id, b.track_name, b.artist_name, b.album_name, b.album_release_date, b.album_popularity,
       TIMESTAMP '2024-04-01 00:00:00' AS updated_at, d.created_at
FROM track_dim d JOIN batch b USING (track_id)
UNION ALL
SELECT * FROM track_dim WHERE track_id NOT IN (SELECT track_id FROM batch)
UNION ALL
SELECT b.track_id, b.track_name, b.artist_name, b.album_name, b.album_release_date, b.album_popularity,
       TIMESTAMP '2024-04-01 00:00:00', TIMESTAMP '2024-04-01 00:00:00'
FROM batch b WHERE b.track_id NOT IN (SELECT track_id FROM track_dim)
