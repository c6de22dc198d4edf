SELECT * FROM track_dim
