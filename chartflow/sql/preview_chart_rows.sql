-- include: landing
-- include: doc
-- include: item
-- include: status
-- include: snapshot
-- include: flat
-- include: chart
SELECT snapshot_date, playlist_id, item_pos, track_id, track_name, artist_name, album_name,
       album_release_date, album_popularity
FROM chart WHERE item_pos <= 5
