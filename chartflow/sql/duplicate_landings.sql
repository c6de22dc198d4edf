SELECT playlist_id, snapshot_date, sum(c) AS n_rows, count(*) AS n_landings,
       count(*) FILTER (WHERE c > 1) AS n_replayed, count(DISTINCT body) AS n_bodies,
       count(*) FILTER (WHERE body IS NULL) AS n_null_bodies
FROM (SELECT playlist_id, snapshot_date, doc_id, count(*) AS c, any_value(body) AS body
      FROM playlist_docs GROUP BY 1, 2, 3)
GROUP BY 1, 2
