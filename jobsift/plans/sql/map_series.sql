-- Map dataset of the 'machine learning' report: labelled postings with point, title and colour.
SELECT jobkey, degree_classification, longitude, latitude, jobtitle,
       CASE degree_classification WHEN 'undergrad' THEN 'sienna' WHEN 'ms' THEN 'royalblue' WHEN 'ms/phd' THEN 'gold'
            WHEN 'phd' THEN 'coral' WHEN 'unknown' THEN 'lightgreen' END AS color
FROM jobs
WHERE finished_processing
  AND list_contains(search_title, 'machine learning')
  AND coalesce(regexp_matches(jobtitle, '(?i)data|machine[^\pL\pN_]learn|computer scientist'), false)
  AND degree_classification IS NOT NULL
