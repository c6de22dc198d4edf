-- include: landing
-- include: doc
-- include: item
-- include: status
-- include: snapshot
-- include: flat
-- include: chart
WITH per_day AS (SELECT artist_name, snapshot_date, count(DISTINCT playlist_id) AS n_playlists,
                     CAST(min(item_pos) AS INTEGER) AS best_pos
              FROM chart WHERE artist_name IS NOT NULL GROUP BY 1, 2)
SELECT artist_name, snapshot_date AS debut_day, n_playlists, best_pos FROM (
  SELECT *, min(snapshot_date) OVER (PARTITION BY artist_name) AS d FROM per_day)
WHERE snapshot_date = d
