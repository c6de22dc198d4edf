-- include: conformed
-- include: batch
SELECT track_id, track_name, artist_name, album_name, album_release_date, album_popularity,
       snapshot_date, playlist_id, item_pos FROM batch
