-- include: landing
-- include: doc
-- include: item
-- include: status
-- include: flat
WITH landed AS (
  SELECT doc_id, playlist_id, snapshot_date, lag(doc_id) OVER (PARTITION BY playlist_id, snapshot_date ORDER BY landed_at, doc_id) AS before
  FROM status WHERE valid
),
counted AS (
  SELECT doc_id, artist_name, count(*) AS n FROM flat WHERE artist_name IS NOT NULL GROUP BY 1, 2
),
signed AS (
  SELECT l.doc_id, l.snapshot_date, l.playlist_id, c.artist_name, c.n FROM landed l JOIN counted c ON c.doc_id = l.doc_id
  UNION ALL
  SELECT l.doc_id, l.snapshot_date, l.playlist_id, c.artist_name, -c.n FROM landed l JOIN counted c ON c.doc_id = l.before
)
SELECT doc_id, snapshot_date, playlist_id, artist_name, CAST(sum(n) AS BIGINT) AS change
FROM signed GROUP BY ALL HAVING sum(n) <> 0
