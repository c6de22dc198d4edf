-- include: landing
-- include: doc
-- include: item
-- include: status
SELECT snapshot_date, status_code, count(*) AS n_landings, count(*) FILTER (WHERE valid) AS n_valid,
       count(*) FILTER (WHERE NOT valid) AS n_invalid
FROM status GROUP BY 1, 2
