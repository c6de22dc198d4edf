-- include: landing
-- include: doc
-- include: item
-- include: status
-- include: snapshot
-- include: flat
-- include: chart
-- include: positions
-- include: seq
SELECT playlist_id, full_track_id, min(snapshot_date) AS run_start, max(snapshot_date) AS run_end,
       count(*) AS n_snapshots, CAST(min(pos) AS INTEGER) AS best_pos
FROM (SELECT p.*, s.snap_idx - row_number() OVER (PARTITION BY p.playlist_id, p.full_track_id ORDER BY s.snap_idx) AS g
      FROM positions p JOIN seq s USING (playlist_id, snapshot_date))
GROUP BY playlist_id, full_track_id, g
