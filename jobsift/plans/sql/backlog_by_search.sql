-- Per search title: pending postings, those with a crawled page, and those without.
WITH p AS (
  SELECT j.jobkey, t.search_title, j.url IN (SELECT url FROM posting_pages) AS fetchable
  FROM jobs j, (SELECT DISTINCT jobkey, unnest(search_title) AS search_title FROM jobs) t
  WHERE t.jobkey = j.jobkey AND NOT j.finished_processing AND t.search_title IS NOT NULL
)
SELECT search_title, CAST(count(*) AS BIGINT) AS pending,
       CAST(count(*) FILTER (WHERE fetchable) AS BIGINT) AS fetchable,
       CAST(count(*) FILTER (WHERE fetchable IS NOT TRUE) AS BIGINT) AS unfetched
FROM p GROUP BY search_title
