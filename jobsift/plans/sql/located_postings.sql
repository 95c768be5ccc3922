-- Postings without usable coordinates at the median position of their town's located postings.
WITH placed AS (
  SELECT *, coalesce(isfinite(latitude) AND isfinite(longitude) AND NOT (latitude = 0 AND longitude = 0), false) AS located
  FROM jobs
), towns AS (
  SELECT formatted_location, count(*) AS neighbours, median(latitude) AS latitude, median(longitude) AS longitude
  FROM placed WHERE located AND formatted_location IS NOT NULL GROUP BY formatted_location
), ranked AS (
  SELECT formatted_location, metro, row_number() OVER (
           PARTITION BY formatted_location
           ORDER BY sqrt((latitude - metro_lat) * (latitude - metro_lat) + (longitude - metro_lon) * (longitude - metro_lon)), metro_ord
         ) AS place
  FROM towns CROSS JOIN metros
  WHERE sqrt((latitude - metro_lat) * (latitude - metro_lat) + (longitude - metro_lon) * (longitude - metro_lon)) < 1
)
SELECT p.jobkey, coalesce(t.neighbours, 0) AS neighbours, t.latitude, t.longitude, r.metro
FROM placed p
LEFT JOIN towns t ON t.formatted_location = p.formatted_location
LEFT JOIN ranked r ON r.formatted_location = p.formatted_location AND r.place = 1
WHERE NOT p.located
