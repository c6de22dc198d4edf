-- include: landing
SELECT doc_id, playlist_id, snapshot_date, landed_at,
       CAST(date_diff('day', snapshot_date, CAST(landed_at AS DATE)) AS INTEGER) AS lateness_days,
       EXISTS (SELECT 1 FROM landing o WHERE o.playlist_id = l.playlist_id AND o.snapshot_date = l.snapshot_date
               AND o.landed_at < l.landed_at) AS had_snapshot_before
FROM landing l WHERE date_diff('day', snapshot_date, CAST(landed_at AS DATE)) >= 1
