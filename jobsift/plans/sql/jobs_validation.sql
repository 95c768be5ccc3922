-- Every (posting, rule) violation of the stored postings table.
WITH j AS (
  SELECT *, list_filter(search_title, lambda x: x IS NOT NULL) AS st,
            list_filter(search_location, lambda x: x IS NOT NULL) AS sl
  FROM jobs
)
SELECT jobkey, 'finished_without_label' AS rule FROM j WHERE finished_processing AND degree_classification IS NULL
UNION ALL
SELECT jobkey, 'label_outside_set' FROM j
WHERE degree_classification IS NOT NULL AND degree_classification NOT IN ('undergrad', 'ms', 'ms/phd', 'phd', 'unknown')
UNION ALL
SELECT jobkey, 'pending_with_result' FROM j
WHERE NOT finished_processing AND (html_posting IS NOT NULL OR degree_classification IS NOT NULL)
UNION ALL
SELECT jobkey, 'repeated_provenance' FROM j
WHERE len(list_distinct(st)) < len(st) OR len(list_distinct(sl)) < len(sl)
UNION ALL
SELECT jobkey, 'empty_provenance' FROM j WHERE len(search_title) = 0 OR len(search_location) = 0
