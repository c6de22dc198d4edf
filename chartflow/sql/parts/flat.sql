flat AS (
  SELECT i.doc_id, s.snapshot_date, s.playlist_id, i.item_pos,
         json_extract_string(i.x, '$.track.id') AS full_track_id,
         substr(json_extract_string(i.x, '$.track.id'), 1, 5) AS track_id,
         json_extract_string(i.x, '$.track.name') AS track_name,
         json_extract_string(i.x, '$.track.artists[0].name') AS artist_name,
         json_extract_string(i.x, '$.track.album.name') AS album_name,
         json_extract_string(i.x, '$.track.album.release_date') AS album_release_date,
         TRY_CAST(json_extract_string(i.x, '$.track.popularity') AS BIGINT) AS album_popularity
  FROM item i JOIN status s ON s.doc_id = i.doc_id AND s.valid
)
