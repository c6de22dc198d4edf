-- include: landing
-- include: doc
-- include: item
-- include: status
-- include: snapshot
-- include: flat
-- include: chart
WITH counts AS (SELECT artist_name, count(*) AS cantidad FROM chart WHERE artist_name IS NOT NULL GROUP BY 1)
SELECT row_number() OVER (ORDER BY cantidad DESC, artist_name) AS position, artist_name, cantidad,
       sum(cantidad) OVER (ORDER BY cantidad DESC, artist_name ROWS UNBOUNDED PRECEDING) / sum(cantidad) OVER () AS cum_share
FROM counts
