-- include: conformed
-- include: batch
SELECT b.track_id, b.track_name, b.artist_name, b.album_name, b.album_release_date, b.album_popularity,
       TIMESTAMP '2024-04-01 00:00:00' AS updated_at, TIMESTAMP '2024-04-01 00:00:00' AS created_at
FROM batch b WHERE b.track_id NOT IN (SELECT track_id FROM track_dim)
