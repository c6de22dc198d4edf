-- include: landing
-- include: doc
-- include: item
SELECT doc_id, item_pos, coalesce(json_type(x, '$.track'), 'NULL') = 'NULL' AS track_is_null,
       json_extract_string(x, '$.track.id') AS full_track_id
FROM item
