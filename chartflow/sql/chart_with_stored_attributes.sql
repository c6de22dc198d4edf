-- include: landing
-- include: doc
-- include: item
-- include: status
-- include: snapshot
-- include: flat
-- include: chart
-- include: accepted
WITH held AS (
  SELECT track_id, snapshot_date AS stored_on, track_name, artist_name, album_name, album_release_date, album_popularity, 1 AS rank
  FROM accepted QUALIFY row_number() OVER (PARTITION BY track_id, snapshot_date ORDER BY playlist_id, item_pos) = 1
  UNION ALL
  SELECT track_id, CAST(updated_at AS DATE), track_name, artist_name, album_name, album_release_date, album_popularity, 0
  FROM track_dim QUALIFY row_number() OVER (PARTITION BY track_id ORDER BY updated_at DESC, track_name NULLS FIRST,
    artist_name NULLS FIRST, album_name NULLS FIRST, album_release_date NULLS FIRST, album_popularity NULLS FIRST) = 1
)
SELECT c.snapshot_date, c.playlist_id, c.item_pos, c.full_track_id, c.track_id, c.track_name, c.artist_name,
       h.track_name, h.artist_name, h.album_name, h.album_release_date, h.album_popularity, h.stored_on
FROM chart c LEFT JOIN held h ON h.track_id = c.track_id AND (h.rank = 0 OR h.stored_on < c.snapshot_date)
QUALIFY row_number() OVER (PARTITION BY c.snapshot_date, c.playlist_id, c.item_pos ORDER BY h.rank DESC, h.stored_on DESC) = 1
