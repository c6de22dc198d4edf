-- include: landing
-- include: doc
-- include: item
-- include: status
-- include: snapshot
-- include: flat
-- include: chart
SELECT artist_name, count(*) AS entries, count(DISTINCT full_track_id) AS n_tracks,
       count(DISTINCT playlist_id) AS n_playlists, count(DISTINCT snapshot_date) AS n_days,
       min(snapshot_date) AS first_day, max(snapshot_date) AS last_day,
       CAST(min(item_pos) AS INTEGER) AS best_pos
FROM chart WHERE artist_name IS NOT NULL GROUP BY 1
