-- Degree counts per metro with the metro's total across labels.
WITH d AS (
  SELECT j.jobkey, m.metro_ord, m.metro,
         sqrt((j.latitude - m.metro_lat) * (j.latitude - m.metro_lat)
            + (j.longitude - m.metro_lon) * (j.longitude - m.metro_lon)) AS distance
  FROM jobs j CROSS JOIN metros m
  WHERE j.latitude IS NOT NULL AND j.longitude IS NOT NULL AND NOT isnan(j.latitude) AND NOT isnan(j.longitude)
), best AS (
  SELECT *, row_number() OVER (PARTITION BY jobkey ORDER BY distance, metro_ord) AS rn FROM d WHERE distance < 1
), c AS (
  SELECT j.degree_classification, coalesce(b.metro, 'others') AS metro, CAST(count(*) AS BIGINT) AS n
  FROM jobs j LEFT JOIN best b ON b.jobkey = j.jobkey AND b.rn = 1
  WHERE j.finished_processing AND j.degree_classification IS NOT NULL
  GROUP BY ALL
)
SELECT degree_classification, metro, n, CAST(sum(n) OVER (PARTITION BY metro) AS BIGINT) AS total FROM c
