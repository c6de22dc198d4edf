-- include: landing
-- include: doc
-- include: item
-- include: status
-- include: snapshot
-- include: flat
-- include: chart
SELECT * FROM (
  SELECT snapshot_date, artist_name, cantidad,
         CAST(rank() OVER (PARTITION BY snapshot_date ORDER BY cantidad DESC) AS INTEGER) AS rnk
  FROM (SELECT snapshot_date, artist_name, count(*) AS cantidad FROM chart
        WHERE artist_name IS NOT NULL GROUP BY 1, 2))
WHERE rnk <= 10
