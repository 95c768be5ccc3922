-- Closest metro strictly within one degree for each posting, else nulls.
WITH d AS (
  SELECT j.jobkey, m.metro_ord, m.metro,
         sqrt((j.latitude - m.metro_lat) * (j.latitude - m.metro_lat)
            + (j.longitude - m.metro_lon) * (j.longitude - m.metro_lon)) AS distance
  FROM jobs j CROSS JOIN metros m
  WHERE j.latitude IS NOT NULL AND j.longitude IS NOT NULL AND NOT isnan(j.latitude) AND NOT isnan(j.longitude)
), best AS (
  SELECT *, row_number() OVER (PARTITION BY jobkey ORDER BY distance, metro_ord) AS rn FROM d WHERE distance < 1
)
SELECT j.jobkey, b.metro_ord, b.metro, b.distance
FROM jobs j LEFT JOIN best b ON b.jobkey = j.jobkey AND b.rn = 1
