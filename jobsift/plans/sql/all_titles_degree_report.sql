-- Bar datasets of every stored search title, ranks computed within each title.
WITH titled AS (
  SELECT j.jobkey, j.jobtitle, j.latitude, j.longitude, j.degree_classification, t.search_title
  FROM jobs j, (SELECT DISTINCT jobkey, unnest(search_title) AS search_title FROM jobs) t
  WHERE t.jobkey = j.jobkey AND j.finished_processing AND t.search_title IS NOT NULL
    AND (t.search_title <> 'machine learning'
         OR coalesce(regexp_matches(j.jobtitle, '(?i)data|machine[^\pL\pN_]learn|computer scientist'), false))
), d AS (
  SELECT j.jobkey, m.metro_ord, m.metro,
         sqrt((j.latitude - m.metro_lat) * (j.latitude - m.metro_lat)
            + (j.longitude - m.metro_lon) * (j.longitude - m.metro_lon)) AS distance
  FROM jobs j CROSS JOIN metros m
  WHERE j.latitude IS NOT NULL AND j.longitude IS NOT NULL AND NOT isnan(j.latitude) AND NOT isnan(j.longitude)
), best AS (
  SELECT *, row_number() OVER (PARTITION BY jobkey ORDER BY distance, metro_ord) AS rn FROM d WHERE distance < 1
), c AS (
  SELECT i.search_title, i.degree_classification, coalesce(b.metro, 'others') AS metro, CAST(count(*) AS BIGINT) AS n
  FROM titled i LEFT JOIN best b ON b.jobkey = i.jobkey AND b.rn = 1
  WHERE i.degree_classification IS NOT NULL
  GROUP BY ALL
), t AS (
  SELECT *, CAST(sum(n) OVER (PARTITION BY search_title, metro) AS BIGINT) AS total FROM c
)
SELECT search_title, degree_classification, metro, n, total,
       CAST(dense_rank() OVER (PARTITION BY search_title ORDER BY total, metro) AS INTEGER) AS metro_rank,
       CAST(CASE degree_classification WHEN 'undergrad' THEN 1 WHEN 'ms' THEN 2 WHEN 'ms/phd' THEN 3
            WHEN 'phd' THEN 4 WHEN 'unknown' THEN 5 END AS INTEGER) AS degree_rank,
       CASE degree_classification WHEN 'undergrad' THEN 'sienna' WHEN 'ms' THEN 'royalblue' WHEN 'ms/phd' THEN 'gold'
            WHEN 'phd' THEN 'coral' WHEN 'unknown' THEN 'lightgreen' END AS color
FROM t
