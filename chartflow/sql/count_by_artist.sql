-- include: landing
-- include: doc
-- include: item
-- include: status
-- include: snapshot
-- include: flat
-- include: chart
SELECT artist_name, count(*) AS cantidad FROM chart WHERE artist_name IS NOT NULL GROUP BY 1
