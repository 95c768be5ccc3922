-- Requested searches against landed ones, with page counts and label agreement.
WITH listed AS (
  SELECT run_id, CAST(i - 1 AS BIGINT) AS request_ord, locations[i] AS search_location
  FROM search_runs, range(1, len(locations) + 1) t(i)
  WHERE task = 'scrape' AND len(locations) > 0
), labels AS (
  SELECT search_location, CAST(row_number() OVER (ORDER BY search_location) - 1 AS BIGINT) AS request_ord
  FROM (SELECT DISTINCT name || ', ' || coalesce(subcountry, '') AS search_location
        FROM gazetteer WHERE country = 'United States')
), grid AS (
  SELECT * FROM listed
  UNION ALL
  SELECT r.run_id, l.request_ord, l.search_location
  FROM search_runs r CROSS JOIN labels l
  WHERE r.task = 'scrape' AND (r.locations IS NULL OR len(r.locations) = 0)
), landed AS (
  SELECT run_id, request_ord, min(search_location) AS search_location,
         CAST(count(DISTINCT result_start) AS BIGINT) AS landed_pages
  FROM search_responses GROUP BY run_id, request_ord
)
SELECT coalesce(g.run_id, l.run_id) AS run_id, coalesce(g.request_ord, l.request_ord) AS request_ord,
       CASE WHEN g.run_id IS NOT NULL THEN g.search_location ELSE l.search_location END AS search_location,
       g.run_id IS NOT NULL AS requested, l.run_id IS NOT NULL AS landed,
       coalesce(l.landed_pages, 0) AS landed_pages,
       CASE WHEN g.run_id IS NOT NULL AND l.run_id IS NOT NULL
            THEN g.search_location IS NOT DISTINCT FROM l.search_location ELSE true END AS location_matches
FROM grid g FULL JOIN landed l ON g.run_id = l.run_id AND g.request_ord = l.request_ord
