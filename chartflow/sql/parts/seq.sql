seq AS (
  SELECT playlist_id, snapshot_date,
         lag(snapshot_date) OVER (PARTITION BY playlist_id ORDER BY snapshot_date) AS prev_date,
         row_number() OVER (PARTITION BY playlist_id ORDER BY snapshot_date) AS snap_idx
  FROM snapshot
)
