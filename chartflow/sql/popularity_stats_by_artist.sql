-- include: landing
-- include: doc
-- include: item
-- include: status
-- include: snapshot
-- include: flat
-- include: chart
SELECT artist_name, count(album_popularity) AS n_rated, min(album_popularity) AS min_pop,
       max(album_popularity) AS max_pop, avg(album_popularity) AS avg_pop
FROM chart WHERE artist_name IS NOT NULL GROUP BY 1
