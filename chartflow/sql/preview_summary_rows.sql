-- include: landing
-- include: doc
-- include: item
-- include: status
-- include: snapshot
-- include: flat
-- include: chart
SELECT * FROM (
  SELECT snapshot_date, playlist_id, artist_name, cantidad,
         CAST(row_number() OVER (PARTITION BY snapshot_date, playlist_id ORDER BY artist_name) AS INTEGER) AS row_pos
  FROM (SELECT snapshot_date, playlist_id, artist_name, count(*) AS cantidad
        FROM chart WHERE artist_name IS NOT NULL GROUP BY 1, 2, 3))
WHERE row_pos <= 5
