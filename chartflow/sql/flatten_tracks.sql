-- include: landing
-- include: doc
-- include: item
-- include: status
-- include: flat
SELECT doc_id, snapshot_date, playlist_id, item_pos, full_track_id, track_id, track_name,
       artist_name, album_name, album_release_date, album_popularity
FROM flat
