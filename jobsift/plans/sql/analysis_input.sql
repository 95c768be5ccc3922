-- Finished 'machine learning' postings whose title passes the relevance rule.
SELECT jobkey, jobtitle, latitude, longitude, degree_classification
FROM jobs
WHERE finished_processing
  AND list_contains(search_title, 'machine learning')
  AND coalesce(regexp_matches(jobtitle, '(?i)data|machine[^\pL\pN_]learn|computer scientist'), false)
