-- Posting keys whose hits disagree on title or parsed date.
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
)
SELECT jobkey, CAST(count(*) AS BIGINT) AS hits, CAST(count(DISTINCT jobtitle) AS BIGINT) AS titles,
       CAST(count(DISTINCT posted_at) AS BIGINT) AS dates
FROM hits WHERE jobkey IS NOT NULL GROUP BY jobkey
HAVING count(DISTINCT jobtitle) > 1 OR count(DISTINCT posted_at) > 1
