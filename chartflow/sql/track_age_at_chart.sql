-- include: landing
-- include: doc
-- include: item
-- include: status
-- include: snapshot
-- include: flat
-- include: chart
SELECT snapshot_date, playlist_id, count(*) AS n_dated, CAST(min(age) AS INTEGER) AS min_age,
       CAST(max(age) AS INTEGER) AS max_age, avg(age) AS avg_age
FROM (SELECT snapshot_date, playlist_id,
             date_diff('day', CAST(try_strptime(album_release_date, '%Y-%m-%d') AS DATE), snapshot_date) AS age
      FROM chart
      WHERE regexp_full_match(album_release_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
        AND try_strptime(album_release_date, '%Y-%m-%d') IS NOT NULL)
GROUP BY 1, 2
