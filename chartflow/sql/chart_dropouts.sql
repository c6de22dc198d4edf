-- include: landing
-- include: doc
-- include: item
-- include: status
-- include: snapshot
-- include: flat
-- include: chart
-- include: positions
-- include: seq
SELECT s.playlist_id, s.snapshot_date, p.full_track_id, p.pos AS last_pos, s.prev_date
FROM seq s JOIN positions p ON p.playlist_id = s.playlist_id AND p.snapshot_date = s.prev_date
WHERE NOT EXISTS (SELECT 1 FROM positions c WHERE c.playlist_id = s.playlist_id
                  AND c.snapshot_date = s.snapshot_date AND c.full_track_id = p.full_track_id)
