-- include: landing
-- include: doc
-- include: item
-- include: status
-- include: snapshot
-- include: flat
-- include: chart
SELECT snapshot_date, playlist_id, artist_name, count(*) AS cantidad FROM chart
WHERE artist_name IS NOT NULL AND snapshot_date BETWEEN DATE '2024-01-01' AND DATE '2024-03-31'
GROUP BY 1, 2, 3
