-- Every scrape request expanded into its ordered searches.
WITH listed AS (
  SELECT run_id, CAST(i - 1 AS BIGINT) AS request_ord, job_title AS search_title, locations[i] AS search_location
  FROM search_runs, range(1, len(locations) + 1) t(i)
  WHERE task = 'scrape' AND len(locations) > 0
), labels AS (
  SELECT search_location, CAST(row_number() OVER (ORDER BY search_location) - 1 AS BIGINT) AS request_ord
  FROM (SELECT DISTINCT name || ', ' || coalesce(subcountry, '') AS search_location
        FROM gazetteer WHERE country = 'United States')
)
SELECT * FROM listed
UNION ALL
SELECT r.run_id, l.request_ord, r.job_title, l.search_location
FROM search_runs r CROSS JOIN labels l
WHERE r.task = 'scrape' AND (r.locations IS NULL OR len(r.locations) = 0)
