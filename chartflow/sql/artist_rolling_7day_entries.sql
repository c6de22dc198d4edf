-- include: landing
-- include: doc
-- include: item
-- include: status
-- include: snapshot
-- include: flat
-- include: chart
WITH daily AS (SELECT snapshot_date, artist_name, count(*) AS entries_day FROM chart
            WHERE artist_name IS NOT NULL GROUP BY 1, 2)
SELECT a.snapshot_date, a.artist_name, a.entries_day, sum(b.entries_day) AS entries_7d
FROM daily a JOIN daily b ON a.artist_name = b.artist_name
 AND b.snapshot_date BETWEEN a.snapshot_date - INTERVAL 6 DAY AND a.snapshot_date
GROUP BY 1, 2, 3
