-- include: conformed
-- include: batch
WITH keys AS (SELECT track_id FROM track_dim UNION SELECT track_id FROM batch),
  cmp AS (
  SELECT d.track_id,
         max(CASE WHEN d.track_name IS DISTINCT FROM b.track_name THEN 1 ELSE 0 END) AS c1,
         max(CASE WHEN d.artist_name IS DISTINCT FROM b.artist_name THEN 1 ELSE 0 END) AS c2,
         max(CASE WHEN d.album_name IS DISTINCT FROM b.album_name THEN 1 ELSE 0 END) AS c3,
         max(CASE WHEN d.album_release_date IS DISTINCT FROM b.album_release_date THEN 1 ELSE 0 END) AS c4,
         max(CASE WHEN d.album_popularity IS DISTINCT FROM b.album_popularity THEN 1 ELSE 0 END) AS c5
  FROM track_dim d JOIN batch b USING (track_id) GROUP BY 1)
SELECT k.track_id,
       CASE WHEN NOT EXISTS (SELECT 1 FROM track_dim d WHERE d.track_id = k.track_id) THEN 'inserted'
            WHEN NOT EXISTS (SELECT 1 FROM batch b WHERE b.track_id = k.track_id) THEN 'untouched'
            WHEN c.c1 + c.c2 + c.c3 + c.c4 + c.c5 = 0 THEN 'unchanged' ELSE 'changed' END AS change,
       CASE WHEN coalesce(c.c1 + c.c2 + c.c3 + c.c4 + c.c5, 0) = 0 THEN CAST([] AS VARCHAR[])
            ELSE list_filter(['track_name', 'artist_name', 'album_name', 'album_release_date', 'album_popularity'],
                             lambda x, i: [c.c1, c.c2, c.c3, c.c4, c.c5][i] = 1) END AS changed_columns,
       (SELECT count(*) FROM track_dim d WHERE d.track_id = k.track_id) AS n_stored
FROM keys k LEFT JOIN cmp c USING (track_id)
