-- Postings within one degree of at least two metros, metros by distance then order.
WITH d AS (
  SELECT j.jobkey, m.metro_ord,
         sqrt((j.latitude - m.metro_lat) * (j.latitude - m.metro_lat)
            + (j.longitude - m.metro_lon) * (j.longitude - m.metro_lon)) AS distance
  FROM jobs j CROSS JOIN metros m
  WHERE j.latitude IS NOT NULL AND j.longitude IS NOT NULL AND NOT isnan(j.latitude) AND NOT isnan(j.longitude)
)
SELECT jobkey, CAST(count(*) AS INTEGER) AS in_range, list(metro_ord ORDER BY distance, metro_ord) AS metro_ords
FROM d WHERE distance < 1
GROUP BY jobkey HAVING count(*) >= 2
