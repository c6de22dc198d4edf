-- include: landing
-- include: doc
-- include: item
-- include: status
-- include: snapshot
-- include: flat
-- include: chart
-- include: positions
SELECT full_track_id, snapshot_date AS debut_day, count(*) AS n_playlists, CAST(min(pos) AS INTEGER) AS best_pos
FROM (SELECT *, min(snapshot_date) OVER (PARTITION BY full_track_id) AS d FROM positions)
WHERE snapshot_date = d GROUP BY 1, 2
