-- Search-title spellings sharing a normalised form with another spelling.
WITH sp AS (
  SELECT DISTINCT spelling FROM (
    SELECT unnest(search_title) AS spelling FROM jobs UNION ALL SELECT job_title FROM search_runs
  ) WHERE spelling IS NOT NULL
), f AS (
  SELECT spelling, trim(regexp_replace(lower(spelling), '\s+', ' ', 'g')) AS form FROM sp
)
SELECT f.spelling, f.form,
       CAST((SELECT count(*) FROM jobs j WHERE list_contains(j.search_title, f.spelling)) AS BIGINT) AS postings,
       CAST((SELECT count(*) FROM search_runs r WHERE r.job_title = f.spelling) AS BIGINT) AS runs
FROM f WHERE f.form IN (SELECT form FROM f GROUP BY form HAVING count(*) >= 2)
