-- include: landing
-- include: doc
-- include: item
-- include: status
-- include: snapshot
-- include: flat
-- include: chart
-- include: positions
-- include: seq
SELECT c.playlist_id, c.snapshot_date, c.full_track_id, c.pos, p.pos AS prev_pos,
       CASE WHEN p.pos IS NULL THEN 'new' WHEN c.pos < p.pos THEN 'up' WHEN c.pos > p.pos THEN 'down'
            ELSE 'same' END AS movement,
       CAST(p.pos - c.pos AS INTEGER) AS delta
FROM positions c JOIN seq s USING (playlist_id, snapshot_date)
LEFT JOIN positions p ON p.playlist_id = c.playlist_id AND p.snapshot_date = s.prev_date
                     AND p.full_track_id = c.full_track_id
