-- include: landing
-- include: doc
-- include: item
-- include: status
-- include: snapshot
-- include: flat
-- include: chart
SELECT snapshot_date, playlist_id, item_pos, track_id, col AS "column", CAST(n AS INTEGER) AS n_chars FROM (
  SELECT *, CASE WHEN length(track_id) > 50 THEN 'track_id' WHEN length(track_name) > 100 THEN 'track_name'
                 WHEN length(artist_name) > 50 THEN 'artist_name' WHEN length(album_name) > 100 THEN 'album_name'
                 WHEN length(album_release_date) > 10 THEN 'album_release_date'
                 WHEN length(CAST(album_popularity AS VARCHAR)) > 100 THEN 'album_popularity' END AS col,
            CASE WHEN length(track_id) > 50 THEN length(track_id) WHEN length(track_name) > 100 THEN length(track_name)
                 WHEN length(artist_name) > 50 THEN length(artist_name) WHEN length(album_name) > 100 THEN length(album_name)
                 WHEN length(album_release_date) > 10 THEN length(album_release_date)
                 WHEN length(CAST(album_popularity AS VARCHAR)) > 100 THEN length(CAST(album_popularity AS VARCHAR)) END AS n
  FROM chart WHERE snapshot_date BETWEEN DATE '2024-01-01' AND DATE '2024-03-31')
WHERE col IS NOT NULL
