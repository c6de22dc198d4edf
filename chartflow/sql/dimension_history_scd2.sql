-- include: landing
-- include: doc
-- include: item
-- include: status
-- include: snapshot
-- include: flat
-- include: chart
-- include: accepted
WITH daily AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT track_id, snapshot_date, track_name, artist_name, album_name, album_release_date, album_popularity,
           row_number() OVER (PARTITION BY track_id, snapshot_date ORDER BY playlist_id, item_pos) AS rn
    FROM accepted)
  WHERE rn = 1),
  flagged AS (
  SELECT *, lag(snapshot_date) OVER w IS NULL
            OR track_name IS DISTINCT FROM lag(track_name) OVER w
            OR artist_name IS DISTINCT FROM lag(artist_name) OVER w
            OR album_name IS DISTINCT FROM lag(album_name) OVER w
            OR album_release_date IS DISTINCT FROM lag(album_release_date) OVER w
            OR album_popularity IS DISTINCT FROM lag(album_popularity) OVER w AS starts
  FROM daily WINDOW w AS (PARTITION BY track_id ORDER BY snapshot_date)),
  versions AS (
  SELECT *, CAST(lead(snapshot_date) OVER (PARTITION BY track_id ORDER BY snapshot_date) - INTERVAL 1 DAY AS DATE) AS valid_to
  FROM flagged WHERE starts)
SELECT track_id, snapshot_date AS valid_from, valid_to, track_name, artist_name, album_name,
       album_release_date, album_popularity, valid_to IS NULL AS is_current
FROM versions
