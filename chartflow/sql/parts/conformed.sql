conformed AS (
  SELECT track_id, track_name, artist_name, album_name, album_release_date,
         regexp_replace(album_popularity, '^(-?[0-9]+)\.0$', '\1') AS album_popularity,
         snapshot_date, playlist_id, item_pos
  FROM staged_tracks
  WHERE coalesce(length(track_id), 0) <= 50 AND coalesce(length(track_name), 0) <= 100
    AND coalesce(length(artist_name), 0) <= 50 AND coalesce(length(album_name), 0) <= 100
    AND coalesce(length(album_release_date), 0) <= 10
    AND coalesce(length(regexp_replace(album_popularity, '^(-?[0-9]+)\.0$', '\1')), 0) <= 100
)
