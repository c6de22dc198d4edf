-- include: landing
-- include: doc
-- include: item
-- include: status
WITH due AS (
  SELECT p.playlist_id, CAST(d AS DATE) AS day, d + INTERVAL 1 DAY AS deadline
  FROM playlists p, generate_series(TIMESTAMP '2024-01-01', TIMESTAMP '2024-03-31', INTERVAL 1 DAY) t(d)
  WHERE d + INTERVAL 1 DAY <= (SELECT max(landed_at) FROM playlist_docs)
)
SELECT d.playlist_id, d.day AS snapshot_date,
       count(s.doc_id) FILTER (WHERE s.snapshot_date = d.day) AS n_failed,
       max(s.snapshot_date) FILTER (WHERE s.valid AND s.snapshot_date < d.day) AS last_good_day
FROM due d LEFT JOIN status s ON s.playlist_id = d.playlist_id AND s.landed_at < d.deadline
GROUP BY ALL
HAVING count(*) FILTER (WHERE s.valid AND s.snapshot_date = d.day) = 0
