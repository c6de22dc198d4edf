-- include: landing
-- include: doc
-- include: item
-- include: status
-- include: snapshot
SELECT g.playlist_id, g.snapshot_date, g.n_landings, g.n_valid, s.doc_id, s.landed_at,
       g.n_bodies <= 1 AS identical_bodies
FROM (SELECT playlist_id, snapshot_date, count(*) AS n_landings, count(*) FILTER (WHERE valid) AS n_valid,
             count(DISTINCT body) FILTER (WHERE valid) AS n_bodies
      FROM status GROUP BY 1, 2) g
LEFT JOIN snapshot s USING (playlist_id, snapshot_date)
