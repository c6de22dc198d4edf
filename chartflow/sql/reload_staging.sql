SELECT track_id, track_name, artist_name, album_name, album_release_date, album_popularity FROM staged_tracks
