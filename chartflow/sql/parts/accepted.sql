accepted AS (
  SELECT track_id, track_name, artist_name, album_name, album_release_date,
         CAST(album_popularity AS VARCHAR) AS album_popularity, snapshot_date, playlist_id, item_pos
  FROM chart
  WHERE coalesce(length(track_id), 0) <= 50 AND coalesce(length(track_name), 0) <= 100
    AND coalesce(length(artist_name), 0) <= 50 AND coalesce(length(album_name), 0) <= 100
    AND coalesce(length(album_release_date), 0) <= 10
    AND coalesce(length(CAST(album_popularity AS VARCHAR)), 0) <= 100
)
