SELECT track_id, playlist_id, item_pos, col AS "column", CAST(n AS INTEGER) AS n_bytes FROM (
  SELECT *, CASE WHEN octet_length(encode(track_id)) > 50 THEN 'track_id'
                 WHEN octet_length(encode(track_name)) > 100 THEN 'track_name'
                 WHEN octet_length(encode(artist_name)) > 50 THEN 'artist_name'
                 WHEN octet_length(encode(album_name)) > 100 THEN 'album_name'
                 WHEN octet_length(encode(album_release_date)) > 10 THEN 'album_release_date'
                 WHEN octet_length(encode(album_popularity)) > 100 THEN 'album_popularity' END AS col,
            CASE WHEN octet_length(encode(track_id)) > 50 THEN octet_length(encode(track_id))
                 WHEN octet_length(encode(track_name)) > 100 THEN octet_length(encode(track_name))
                 WHEN octet_length(encode(artist_name)) > 50 THEN octet_length(encode(artist_name))
                 WHEN octet_length(encode(album_name)) > 100 THEN octet_length(encode(album_name))
                 WHEN octet_length(encode(album_release_date)) > 10 THEN octet_length(encode(album_release_date))
                 WHEN octet_length(encode(album_popularity)) > 100 THEN octet_length(encode(album_popularity)) END AS n
  FROM staged_tracks)
WHERE col IS NOT NULL
