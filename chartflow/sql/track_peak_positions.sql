-- include: landing
-- include: doc
-- include: item
-- include: status
-- include: snapshot
-- include: flat
-- include: chart
-- include: positions
SELECT playlist_id, full_track_id, min(snapshot_date) AS first_day, max(snapshot_date) AS last_day,
       count(*) AS n_snapshots, min(pos) AS peak_pos,
       min(snapshot_date) FILTER (WHERE pos = mp) AS peak_day
FROM (SELECT *, min(pos) OVER (PARTITION BY playlist_id, full_track_id) AS mp FROM positions)
GROUP BY 1, 2
