SELECT track_id, count(*) AS n_rows, count(DISTINCT (track_id, track_name, artist_name, album_name,
       album_release_date, album_popularity, snapshot_date, playlist_id, item_pos)) AS n_distinct_rows
FROM staged_tracks GROUP BY 1 HAVING count(*) > 1 OR track_id IS NULL
