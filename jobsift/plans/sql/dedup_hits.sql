-- The winning admitted hit per (run, posting key).
WITH pages AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY run_id, request_ord, result_start) AS rn FROM search_responses
  ) WHERE rn = 1
),
hits AS (
  SELECT p.run_id, p.request_ord, p.search_title, p.search_location, p.result_start,
         CAST(t.i AS INTEGER) AS pos, p.totalResults AS total_results,
         p.results[t.i + 1].jobkey AS jobkey, p.results[t.i + 1].jobtitle AS jobtitle,
         p.results[t.i + 1].company AS company, p.results[t.i + 1].formatted_location AS formatted_location,
         p.results[t.i + 1].url AS url, p.results[t.i + 1].date AS date,
         p.results[t.i + 1].latitude AS latitude, p.results[t.i + 1].longitude AS longitude,
         p.results[t.i + 1].snippet AS snippet, p.results[t.i + 1].sponsored AS sponsored,
         p.results[t.i + 1].expired AS expired,
         CASE
      WHEN regexp_full_match(p.results[t.i + 1].date, '(Mon|Tue|Wed|Thu|Fri|Sat|Sun), \d{2} (Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) \d{4} \d{2}:\d{2}:\d{2} GMT')
        THEN try_strptime(substr(p.results[t.i + 1].date, 6, 20) || ' +00:00', '%d %b %Y %H:%M:%S %z')
      WHEN regexp_full_match(p.results[t.i + 1].date, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(Z|[+-]\d{2}:\d{2})')
        THEN try_strptime(replace(p.results[t.i + 1].date, 'Z', '+00:00'), '%Y-%m-%dT%H:%M:%S%z')
      WHEN regexp_full_match(p.results[t.i + 1].date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
        THEN try_strptime(p.results[t.i + 1].date || '+00:00', '%Y-%m-%d %H:%M:%S%z')
    END AS posted_at
  FROM pages p, range(coalesce(len(p.results), 0)) t(i)
),
problems AS (
  SELECT run_id, request_ord, min(search_title) AS search_title, min(search_location) AS search_location,
         min(result_start) FILTER (WHERE error IS NOT NULL) AS err_start,
         CAST(count(*) FILTER (WHERE bad) AS BIGINT) AS bad_hits
  FROM (
    SELECT run_id, request_ord, search_title, search_location, result_start, error, false AS bad FROM pages
    UNION ALL
    SELECT run_id, request_ord, search_title, search_location, result_start, NULL, posted_at IS NULL FROM hits
  ) GROUP BY run_id, request_ord
  HAVING err_start IS NOT NULL OR bad_hits > 0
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
),
admitted AS (
  SELECT h.*, a.mark FROM hits h
  JOIN admission a ON a.run_id = h.run_id AND a.request_ord = h.request_ord AND a.result_start = h.result_start
  WHERE a.admitted
    AND NOT EXISTS (SELECT 1 FROM problems q WHERE q.run_id = h.run_id AND q.request_ord = h.request_ord)
),
winners AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY run_id, jobkey ORDER BY request_ord, result_start DESC, pos DESC) AS rn
    FROM admitted WHERE jobkey IS NOT NULL
  ) WHERE rn = 1
)
SELECT run_id, jobkey, request_ord, result_start, pos, jobtitle, url, posted_at, latitude, longitude FROM winners
