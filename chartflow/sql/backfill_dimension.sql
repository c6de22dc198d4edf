-- include: landing
-- include: doc
-- include: item
-- include: status
-- include: snapshot
-- include: flat
-- include: chart
-- include: accepted
-- include: winners
SELECT d.track_id, w.track_name, w.artist_name, w.album_name, w.album_release_date, w.album_popularity,
       CAST(w.snapshot_date AS TIMESTAMP) AS updated_at, CAST(w.snapshot_date AS TIMESTAMP) AS created_at
FROM track_dim d JOIN winners w USING (track_id)
UNION ALL
SELECT * FROM track_dim WHERE track_id NOT IN (SELECT track_id FROM winners)
UNION ALL
SELECT w.track_id, w.track_name, w.artist_name, w.album_name, w.album_release_date, w.album_popularity,
       CAST(w.snapshot_date AS TIMESTAMP), CAST(w.snapshot_date AS TIMESTAMP)
FROM winners w WHERE w.track_id NOT IN (SELECT track_id FROM track_dim)
