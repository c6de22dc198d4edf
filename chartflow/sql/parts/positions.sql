positions AS (
  SELECT playlist_id, snapshot_date, full_track_id, CAST(min(item_pos) AS INTEGER) AS pos
  FROM chart GROUP BY ALL
)
