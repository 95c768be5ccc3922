-- Postings with no metro strictly within one degree, or without usable coordinates.
WITH d AS (
  SELECT j.jobkey,
         sqrt((j.latitude - m.metro_lat) * (j.latitude - m.metro_lat)
            + (j.longitude - m.metro_lon) * (j.longitude - m.metro_lon)) AS distance
  FROM jobs j CROSS JOIN metros m
  WHERE j.latitude IS NOT NULL AND j.longitude IS NOT NULL AND NOT isnan(j.latitude) AND NOT isnan(j.longitude)
)
SELECT jobkey, latitude, longitude FROM jobs
WHERE jobkey NOT IN (SELECT jobkey FROM d WHERE distance < 1)
