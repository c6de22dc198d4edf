chart AS (
  SELECT f.* FROM flat f JOIN snapshot s USING (doc_id)
)
