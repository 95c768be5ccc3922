-- Per stored (title, location) pair of the postings' arrays: postings, finished and pending.
WITH t AS (SELECT DISTINCT jobkey, unnest(search_title) AS search_title FROM jobs),
     l AS (SELECT DISTINCT jobkey, unnest(search_location) AS search_location FROM jobs)
SELECT t.search_title, l.search_location, CAST(count(*) AS BIGINT) AS postings,
       CAST(count(*) FILTER (WHERE j.finished_processing) AS BIGINT) AS finished,
       CAST(count(*) FILTER (WHERE NOT j.finished_processing) AS BIGINT) AS pending
FROM jobs j JOIN t ON t.jobkey = j.jobkey JOIN l ON l.jobkey = j.jobkey
WHERE t.search_title IS NOT NULL AND l.search_location IS NOT NULL
GROUP BY t.search_title, l.search_location
