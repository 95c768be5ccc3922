-- Finished postings found by the 'machine learning' search.
SELECT jobkey, jobtitle, latitude, longitude, degree_classification, search_title
FROM jobs WHERE finished_processing AND list_contains(search_title, 'machine learning')
