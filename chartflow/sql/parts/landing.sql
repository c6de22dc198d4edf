landing AS (
  SELECT DISTINCT doc_id, playlist_id, snapshot_date, landed_at, status_code, body
  FROM playlist_docs
)
