-- include: landing
-- include: doc
-- include: item
-- include: status
SELECT doc_id, playlist_id, snapshot_date, reason, bad_pos FROM status WHERE NOT valid
