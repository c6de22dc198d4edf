snapshot AS (
  SELECT playlist_id, snapshot_date, doc_id, landed_at FROM (
    SELECT playlist_id, snapshot_date, doc_id, landed_at,
           row_number() OVER (PARTITION BY playlist_id, snapshot_date
                              ORDER BY landed_at DESC, doc_id DESC) AS rn
    FROM status WHERE valid)
  WHERE rn = 1
)
