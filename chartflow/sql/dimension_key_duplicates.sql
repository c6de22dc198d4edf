SELECT track_id, count(*) AS n_rows, count(DISTINCT (track_id, track_name, artist_name, album_name,
       album_release_date, album_popularity, updated_at, created_at)) AS n_distinct
FROM track_dim GROUP BY 1 HAVING count(*) > 1
