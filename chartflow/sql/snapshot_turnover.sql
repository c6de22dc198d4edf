-- include: landing
-- include: doc
-- include: item
-- include: status
-- include: snapshot
-- include: flat
-- include: chart
-- include: positions
-- include: seq
SELECT s.playlist_id, s.snapshot_date, s.prev_date,
       (SELECT count(*) FROM positions c WHERE c.playlist_id = s.playlist_id AND c.snapshot_date = s.snapshot_date) AS n_tracks,
       (SELECT count(*) FROM positions c WHERE c.playlist_id = s.playlist_id AND c.snapshot_date = s.snapshot_date
          AND NOT EXISTS (SELECT 1 FROM positions p WHERE p.playlist_id = s.playlist_id AND p.snapshot_date = s.prev_date
                          AND p.full_track_id = c.full_track_id)) AS n_new,
       (SELECT count(*) FROM positions p WHERE p.playlist_id = s.playlist_id AND p.snapshot_date = s.prev_date
          AND NOT EXISTS (SELECT 1 FROM positions c WHERE c.playlist_id = s.playlist_id AND c.snapshot_date = s.snapshot_date
                          AND p.full_track_id = c.full_track_id)) AS n_gone,
       coalesce((SELECT CASE WHEN count(*) = 0 THEN 1.0 ELSE
                        count(*) FILTER (WHERE a.full_track_id IS NOT NULL AND b.full_track_id IS NOT NULL) / count(*) END
                 FROM (SELECT full_track_id FROM positions WHERE playlist_id = s.playlist_id AND snapshot_date = s.snapshot_date) a
                 FULL OUTER JOIN (SELECT full_track_id FROM positions WHERE playlist_id = s.playlist_id AND snapshot_date = s.prev_date) b
                 USING (full_track_id)), 1.0) AS jaccard
FROM seq s WHERE s.prev_date IS NOT NULL
