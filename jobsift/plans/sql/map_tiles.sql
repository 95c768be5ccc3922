-- Postings per search title, zoom level, grid cell and label.
WITH titled AS (
  SELECT t.search_title, j.latitude, j.longitude, j.degree_classification
  FROM jobs j, (SELECT DISTINCT jobkey, unnest(search_title) AS search_title FROM jobs) t
  WHERE t.jobkey = j.jobkey AND j.finished_processing AND t.search_title IS NOT NULL AND j.degree_classification IS NOT NULL
    AND (t.search_title <> 'machine learning'
         OR coalesce(regexp_matches(j.jobtitle, '(?i)data|machine[^\pL\pN_]learn|computer scientist'), false))
    AND NOT isnan(j.latitude) AND NOT isnan(j.longitude)
    AND j.latitude BETWEEN -90 AND 90 AND j.longitude BETWEEN -180 AND 180
), levels AS (
  SELECT CAST(range AS INTEGER) AS level, 16 / power(2, range) AS side FROM range(10)
)
SELECT search_title, level, CAST(floor(longitude / side) AS BIGINT) AS cell_x, CAST(floor(latitude / side) AS BIGINT) AS cell_y,
       degree_classification, CAST(count(*) AS BIGINT) AS n,
       CASE degree_classification WHEN 'undergrad' THEN 'sienna' WHEN 'ms' THEN 'royalblue' WHEN 'ms/phd' THEN 'gold'
            WHEN 'phd' THEN 'coral' WHEN 'unknown' THEN 'lightgreen' END AS color
FROM titled, levels
GROUP BY ALL
