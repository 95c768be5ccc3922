-- Map dataset of the 'machine learning' report restricted to postings outside every metro.
WITH input AS (
  SELECT jobkey, latitude, longitude, degree_classification
  FROM jobs
  WHERE finished_processing
    AND list_contains(search_title, 'machine learning')
    AND coalesce(regexp_matches(jobtitle, '(?i)data|machine[^\pL\pN_]learn|computer scientist'), false)
    AND degree_classification IS NOT NULL
), d AS (
  SELECT i.jobkey,
         sqrt((i.latitude - m.metro_lat) * (i.latitude - m.metro_lat)
            + (i.longitude - m.metro_lon) * (i.longitude - m.metro_lon)) AS distance
  FROM input i CROSS JOIN metros m
  WHERE i.latitude IS NOT NULL AND i.longitude IS NOT NULL AND NOT isnan(i.latitude) AND NOT isnan(i.longitude)
)
SELECT jobkey, degree_classification, latitude, longitude,
       CASE degree_classification WHEN 'undergrad' THEN 'sienna' WHEN 'ms' THEN 'royalblue' WHEN 'ms/phd' THEN 'gold'
            WHEN 'phd' THEN 'coral' WHEN 'unknown' THEN 'lightgreen' END AS color
FROM input
WHERE jobkey NOT IN (SELECT jobkey FROM d WHERE distance < 1)
