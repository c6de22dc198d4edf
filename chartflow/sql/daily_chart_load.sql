-- include: landing
-- include: doc
-- include: item
-- include: status
-- include: snapshot
-- include: flat
-- include: chart
-- include: accepted
WITH winners AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY track_id ORDER BY playlist_id, item_pos) AS rn
    FROM accepted WHERE snapshot_date = DATE '2024-02-15')
  WHERE rn = 1)
SELECT d.track_id, w.track_name, w.artist_name, w.album_name, w.album_release_date, w.album_popularity,
       TIMESTAMP '2024-02-15 00:00:00' AS updated_at, TIMESTAMP '2024-02-15 00:00:00' AS created_at
FROM track_dim d JOIN winners w USING (track_id)
UNION ALL
SELECT * FROM track_dim WHERE track_id NOT IN (SELECT track_id FROM winners)
UNION ALL
SELECT w.track_id, w.track_name, w.artist_name, w.album_name, w.album_release_date, w.album_popularity,
       TIMESTAMP '2024-02-15 00:00:00', TIMESTAMP '2024-02-15 00:00:00'
FROM winners w WHERE w.track_id NOT IN (SELECT track_id FROM track_dim)
