-- Bar dataset of the 'machine learning' report with unmatched postings left out.
WITH input AS (
  SELECT jobkey, jobtitle, latitude, longitude, degree_classification
  FROM jobs
  WHERE finished_processing
    AND list_contains(search_title, 'machine learning')
    AND coalesce(regexp_matches(jobtitle, '(?i)data|machine[^\pL\pN_]learn|computer scientist'), false)
), d AS (
  SELECT i.jobkey, m.metro_ord, m.metro,
         sqrt((i.latitude - m.metro_lat) * (i.latitude - m.metro_lat)
            + (i.longitude - m.metro_lon) * (i.longitude - m.metro_lon)) AS distance
  FROM input i CROSS JOIN metros m
  WHERE i.latitude IS NOT NULL AND i.longitude IS NOT NULL AND NOT isnan(i.latitude) AND NOT isnan(i.longitude)
), best AS (
  SELECT *, row_number() OVER (PARTITION BY jobkey ORDER BY distance, metro_ord) AS rn FROM d WHERE distance < 1
), c AS (
  SELECT i.degree_classification, b.metro AS metro, CAST(count(*) AS BIGINT) AS n
  FROM input i JOIN best b ON b.jobkey = i.jobkey AND b.rn = 1
  WHERE i.degree_classification IS NOT NULL
  GROUP BY ALL
), t AS (
  SELECT *, CAST(sum(n) OVER (PARTITION BY metro) AS BIGINT) AS total FROM c
)
SELECT degree_classification, metro, n, total,
       CAST(dense_rank() OVER (ORDER BY total, metro) AS INTEGER) AS metro_rank,
       CAST(CASE degree_classification WHEN 'undergrad' THEN 1 WHEN 'ms' THEN 2 WHEN 'ms/phd' THEN 3
            WHEN 'phd' THEN 4 WHEN 'unknown' THEN 5 END AS INTEGER) AS degree_rank,
       CASE degree_classification WHEN 'undergrad' THEN 'sienna' WHEN 'ms' THEN 'royalblue' WHEN 'ms/phd' THEN 'gold'
            WHEN 'phd' THEN 'coral' WHEN 'unknown' THEN 'lightgreen' END AS color
FROM t
