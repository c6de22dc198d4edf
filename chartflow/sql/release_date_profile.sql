-- include: landing
-- include: doc
-- include: item
-- include: status
-- include: snapshot
-- include: flat
-- include: chart
SELECT precision, count(*) AS n_rows, count(DISTINCT full_track_id) AS n_tracks FROM (
  SELECT full_track_id,
         CASE WHEN album_release_date IS NULL THEN 'null'
              WHEN regexp_full_match(album_release_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                   AND try_strptime(album_release_date, '%Y-%m-%d') IS NOT NULL THEN 'day'
              WHEN regexp_full_match(album_release_date, '[0-9]{4}-(0[1-9]|1[0-2])') THEN 'month'
              WHEN regexp_full_match(album_release_date, '[0-9]{4}') THEN 'year'
              ELSE 'other' END AS precision
  FROM chart)
GROUP BY 1
