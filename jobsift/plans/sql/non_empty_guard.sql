-- Whether any finished posting was found by the 'machine learning' search.
SELECT 'machine learning' AS search_title,
       EXISTS (SELECT 1 FROM jobs WHERE finished_processing AND list_contains(search_title, 'machine learning')) AS has_finished_postings
