status AS (
  SELECT d.doc_id, d.playlist_id, d.snapshot_date, d.landed_at, d.status_code, d.body,
         CASE WHEN d.body IS NULL THEN 'no_body'
              WHEN NOT d.is_object THEN 'not_json'
              WHEN d.items IS NULL THEN 'no_items'
              WHEN b.bad_pos IS NOT NULL THEN 'bad_item' END AS reason,
         b.bad_pos,
         d.items IS NOT NULL AND b.bad_pos IS NULL AND d.body IS NOT NULL AND d.is_object AS valid,
         CASE WHEN d.items IS NOT NULL THEN CAST(len(d.items) AS INTEGER) END AS n_items
  FROM doc d
  LEFT JOIN (SELECT doc_id, CAST(min(item_pos) FILTER (WHERE defect IS NOT NULL) AS INTEGER) AS bad_pos
             FROM item GROUP BY doc_id) b USING (doc_id)
)
