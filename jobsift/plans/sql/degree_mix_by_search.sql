-- Finished, labelled postings per (search title, degree label).
WITH t AS (SELECT DISTINCT jobkey, unnest(search_title) AS search_title FROM jobs)
SELECT t.search_title, j.degree_classification, CAST(count(*) AS BIGINT) AS n
FROM jobs j JOIN t ON t.jobkey = j.jobkey
WHERE j.finished_processing AND j.degree_classification IS NOT NULL AND t.search_title IS NOT NULL
GROUP BY ALL
