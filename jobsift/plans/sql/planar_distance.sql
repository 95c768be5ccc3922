-- Distance in degrees from every located posting to every metro centre.
SELECT j.jobkey, m.metro_ord,
       sqrt((j.latitude - m.metro_lat) * (j.latitude - m.metro_lat)
          + (j.longitude - m.metro_lon) * (j.longitude - m.metro_lon)) AS distance
FROM jobs j CROSS JOIN metros m
WHERE j.latitude IS NOT NULL AND j.longitude IS NOT NULL AND NOT isnan(j.latitude) AND NOT isnan(j.longitude)
