-- Newest stored posting date per stored (title, location) pair.
WITH pairs AS (
  SELECT t.search_title, l.search_location, t.posted_at
  FROM (SELECT DISTINCT jobkey, posted_at, unnest(search_title) AS search_title FROM jobs) t
  JOIN (SELECT DISTINCT jobkey, unnest(search_location) AS search_location FROM jobs) l ON l.jobkey = t.jobkey
  WHERE t.search_title IS NOT NULL AND l.search_location IS NOT NULL
), marks AS (
  SELECT search_title, search_location, max(posted_at) AS mark FROM pairs GROUP BY ALL
)
SELECT search_title, search_location, mark FROM marks
