-- include: landing
-- include: doc
-- include: item
-- include: status
SELECT s.doc_id, s.playlist_id, s.snapshot_date, s.n_items, CAST(coalesce(d.n, 0) AS INTEGER) AS n_distinct,
       s.n_items > 50 AS over_50, coalesce(d.n, 0) < s.n_items AS has_repeats
FROM status s LEFT JOIN (SELECT doc_id, count(DISTINCT json_extract_string(x, '$.track.id')) AS n FROM item GROUP BY 1) d
  USING (doc_id)
WHERE s.valid
