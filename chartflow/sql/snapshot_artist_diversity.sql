-- include: landing
-- include: doc
-- include: item
-- include: status
-- include: snapshot
-- include: flat
-- include: chart
WITH counts AS (SELECT snapshot_date, playlist_id, artist_name, count(*) AS c FROM chart
             WHERE artist_name IS NOT NULL GROUP BY 1, 2, 3)
SELECT snapshot_date, playlist_id, sum(c) AS n_named, count(*) AS n_artists, max(c) / sum(c) AS top_share
FROM counts GROUP BY 1, 2
