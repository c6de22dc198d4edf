-- include: landing
-- include: doc
-- include: item
-- include: status
-- include: snapshot
-- include: flat
-- include: chart
SELECT snapshot_date, artist_name, count(*) AS cantidad, count(DISTINCT playlist_id) AS n_playlists
FROM chart WHERE artist_name IS NOT NULL GROUP BY 1, 2
