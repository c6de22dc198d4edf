batch AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY track_id
                                 ORDER BY snapshot_date DESC, playlist_id, item_pos) AS rn
    FROM conformed)
  WHERE rn = 1
)
