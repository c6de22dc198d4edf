-- include: landing
-- include: doc
-- include: item
-- include: status
-- include: snapshot
-- include: flat
-- include: chart
WITH rated AS (SELECT *, row_number() OVER (PARTITION BY full_track_id, snapshot_date ORDER BY playlist_id, item_pos) AS rn
            FROM chart WHERE album_popularity IS NOT NULL),
  per_day AS (SELECT full_track_id, snapshot_date, album_popularity AS pop FROM rated WHERE rn = 1)
SELECT full_track_id, min(snapshot_date) AS first_seen, max(snapshot_date) AS last_seen,
       arg_min(pop, snapshot_date) AS first_pop, arg_max(pop, snapshot_date) AS last_pop,
       arg_max(pop, snapshot_date) - arg_min(pop, snapshot_date) AS change
FROM per_day GROUP BY 1
