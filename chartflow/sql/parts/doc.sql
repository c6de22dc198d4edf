doc AS (
  SELECT *,
         coalesce(CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' END, FALSE) AS is_object,
         CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT'
                   AND json_type(body, '$.tracks.items') = 'ARRAY'
              THEN json_extract(body, '$.tracks.items[*]') END AS items
  FROM landing
)
