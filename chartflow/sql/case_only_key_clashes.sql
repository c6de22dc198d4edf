-- include: landing
-- include: doc
-- include: item
-- include: status
-- include: flat
SELECT lower(track_id) AS lower_key, list_sort(list(track_id)) AS variants
FROM (SELECT DISTINCT track_id FROM flat) GROUP BY 1 HAVING count(*) >= 2
