-- include: landing
SELECT snapshot_date, count(*) AS n_landings,
       count(*) FILTER (WHERE date_diff('day', snapshot_date, CAST(landed_at AS DATE)) >= 1) AS n_late,
       CAST(max(date_diff('day', snapshot_date, CAST(landed_at AS DATE))) AS INTEGER) AS max_lateness
FROM landing GROUP BY 1
