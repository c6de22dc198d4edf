item AS (
  SELECT doc_id, CAST(item_pos AS INTEGER) AS item_pos, x,
         CASE WHEN coalesce(json_type(x, '$.track'), 'NULL') = 'NULL' THEN 'track_null'
              WHEN coalesce(json_type(x, '$.track.id'), 'NULL') = 'NULL' THEN 'id_null'
              WHEN coalesce(json_type(x, '$.track.artists'), 'NULL') <> 'ARRAY' THEN 'artists_missing'
              WHEN json_array_length(x, '$.track.artists') = 0 THEN 'artists_empty'
              WHEN coalesce(json_type(x, '$.track.album'), 'NULL') = 'NULL' THEN 'album_missing'
              WHEN json_type(x, '$.track.name') IS NULL OR json_type(x, '$.track.popularity') IS NULL
                OR json_type(x, '$.track.artists[0].name') IS NULL OR json_type(x, '$.track.album.name') IS NULL
                OR json_type(x, '$.track.album.release_date') IS NULL THEN 'key_missing'
         END AS defect
  FROM (SELECT doc_id, unnest(items) AS x, generate_subscripts(items, 1) AS item_pos FROM doc
        WHERE items IS NOT NULL)
)
