-- include: landing
-- include: doc
-- include: item
-- include: status
-- include: flat
SELECT track_id, count(*) AS n_ids, list_sort(list(full_track_id)) AS full_ids
FROM (SELECT DISTINCT track_id, full_track_id FROM flat) GROUP BY 1 HAVING count(*) >= 2
