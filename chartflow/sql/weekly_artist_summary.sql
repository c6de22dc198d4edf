-- include: landing
-- include: doc
-- include: item
-- include: status
-- include: snapshot
-- include: flat
-- include: chart
SELECT CAST(date_trunc('week', snapshot_date) AS DATE) AS week_start, artist_name, count(*) AS entries,
       count(DISTINCT snapshot_date) AS n_days, count(DISTINCT full_track_id) AS n_tracks
FROM chart WHERE artist_name IS NOT NULL GROUP BY 1, 2
