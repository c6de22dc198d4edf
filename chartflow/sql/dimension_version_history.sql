-- include: landing
-- include: doc
-- include: item
-- include: status
-- include: flat
WITH span AS (
  SELECT * FROM status WHERE valid AND snapshot_date BETWEEN DATE '2024-01-01' AND DATE '2024-03-31'
),
version AS (
  SELECT p, lead(p) OVER (ORDER BY p) AS next_p, row_number() OVER (ORDER BY p) AS n
  FROM (SELECT DISTINCT CAST(landed_at AS DATE) AS p FROM span)
),
version_snapshot AS (
  SELECT v.n, s.doc_id FROM version v JOIN span s ON CAST(s.landed_at AS DATE) <= v.p
  QUALIFY row_number() OVER (PARTITION BY v.n, s.playlist_id, s.snapshot_date ORDER BY s.landed_at DESC, s.doc_id DESC) = 1
),
version_winner AS (
  SELECT v.n, f.* REPLACE (CAST(f.album_popularity AS VARCHAR) AS album_popularity)
  FROM version_snapshot v JOIN flat f USING (doc_id)
  WHERE length(f.track_id) <= 50 AND coalesce(length(f.track_name), 0) <= 100 AND coalesce(length(f.artist_name), 0) <= 50
    AND coalesce(length(f.album_name), 0) <= 100 AND coalesce(length(f.album_release_date), 0) <= 10
  QUALIFY row_number() OVER (PARTITION BY v.n, f.track_id ORDER BY f.snapshot_date DESC, f.playlist_id, f.item_pos) = 1
),
stored AS (SELECT *, count(*) OVER (PARTITION BY track_id) AS copies FROM track_dim),
version_row AS (
  SELECT w.n, w.track_id, w.track_name, w.artist_name, w.album_name, w.album_release_date, w.album_popularity,
         CAST(w.snapshot_date AS TIMESTAMP) AS updated_at, CAST(w.snapshot_date AS TIMESTAMP) AS created_at
  FROM version_winner w LEFT JOIN stored d USING (track_id)
  UNION ALL
  SELECT v.n, d.* EXCLUDE (copies) FROM version v CROSS JOIN stored d
  WHERE NOT EXISTS (SELECT 1 FROM version_winner w WHERE w.n = v.n AND w.track_id = d.track_id)
),
state AS (
  SELECT n, track_id, list_sort(list(row(track_name, artist_name, album_name, album_release_date, album_popularity,
                                         updated_at, created_at))) AS held
  FROM version_row GROUP BY n, track_id
),
marked AS (
  SELECT *, n - row_number() OVER (PARTITION BY track_id, held ORDER BY n) AS run FROM state
),
run AS (
  SELECT track_id, held, min(n) AS first_n, max(n) AS last_n FROM marked GROUP BY track_id, held, run
)
SELECT x.* EXCLUDE (n), a.p AS published_on, z.next_p AS replaced_on
FROM run r JOIN version a ON a.n = r.first_n JOIN version z ON z.n = r.last_n
JOIN version_row x ON x.n = r.first_n AND x.track_id = r.track_id
