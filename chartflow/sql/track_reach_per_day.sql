-- include: landing
-- include: doc
-- include: item
-- include: status
-- include: snapshot
-- include: flat
-- include: chart
-- include: positions
SELECT p.snapshot_date, p.full_track_id, count(*) AS n_playlists, count(DISTINCT l.market) AS n_markets,
       CAST(min(p.pos) AS INTEGER) AS best_pos
FROM positions p LEFT JOIN playlists l USING (playlist_id) GROUP BY 1, 2
