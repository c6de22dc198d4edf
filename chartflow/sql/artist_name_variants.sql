-- include: landing
-- include: doc
-- include: item
-- include: status
-- include: snapshot
-- include: flat
-- include: chart
WITH spellings AS (SELECT artist_name, count(*) AS c FROM chart WHERE artist_name IS NOT NULL GROUP BY 1),
  folded AS (SELECT lower(trim(nfc_normalize(artist_name), ' ')) AS folded_name, artist_name, c FROM spellings)
SELECT folded_name, list_sort(list(artist_name)) AS variants, sum(c) AS n_rows
FROM folded GROUP BY 1 HAVING count(*) >= 2
