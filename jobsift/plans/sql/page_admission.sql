-- Which landed pages are admitted under the stored marks.
WITH pages AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY run_id, request_ord, result_start) AS rn FROM search_responses
  ) WHERE rn = 1
),
pairs AS (
  SELECT t.search_title, l.search_location, t.posted_at
  FROM (SELECT DISTINCT jobkey, posted_at, unnest(search_title) AS search_title FROM jobs) t
  JOIN (SELECT DISTINCT jobkey, unnest(search_location) AS search_location FROM jobs) l ON l.jobkey = t.jobkey
  WHERE t.search_title IS NOT NULL AND l.search_location IS NOT NULL
), marks AS (
  SELECT search_title, search_location, max(posted_at) AS mark FROM pairs GROUP BY ALL
),
meta AS (
  SELECT p.run_id, p.request_ord, p.result_start, p.totalResults, p.error, m.mark,
         CASE
      WHEN regexp_full_match(p.results[1].date, '(Mon|Tue|Wed|Thu|Fri|Sat|Sun), \d{2} (Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) \d{4} \d{2}:\d{2}:\d{2} GMT')
        THEN try_strptime(substr(p.results[1].date, 6, 20) || ' +00:00', '%d %b %Y %H:%M:%S %z')
      WHEN regexp_full_match(p.results[1].date, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(Z|[+-]\d{2}:\d{2})')
        THEN try_strptime(replace(p.results[1].date, 'Z', '+00:00'), '%Y-%m-%dT%H:%M:%S%z')
      WHEN regexp_full_match(p.results[1].date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
        THEN try_strptime(p.results[1].date || '+00:00', '%Y-%m-%d %H:%M:%S%z')
    END AS first_posted_at,
         max(CASE WHEN p.result_start = 0 THEN p.totalResults END) OVER (PARTITION BY p.run_id, p.request_ord) AS total
  FROM pages p LEFT JOIN marks m ON m.search_title = p.search_title AND m.search_location = p.search_location
), passing AS (
  SELECT *, coalesce(error IS NULL AND total IS NOT NULL AND result_start < total
                     AND (mark IS NULL OR first_posted_at > mark), false) AS passes
  FROM meta
), admission AS (
  SELECT run_id, request_ord, result_start, mark, first_posted_at,
         bool_and(passes) OVER (PARTITION BY run_id, request_ord ORDER BY result_start
                                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS admitted
  FROM passing
)
SELECT run_id, request_ord, result_start, mark, first_posted_at, admitted FROM admission
