-- include: landing
-- include: doc
-- include: item
-- include: status
-- include: snapshot
-- include: flat
-- include: chart
SELECT snapshot_date, playlist_id, artist_name, cantidad,
       cantidad / sum(cantidad) OVER (PARTITION BY snapshot_date, playlist_id) AS share
FROM (SELECT snapshot_date, playlist_id, artist_name, count(*) AS cantidad FROM chart
      WHERE artist_name IS NOT NULL GROUP BY 1, 2, 3)
