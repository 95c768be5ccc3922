-- Postings not yet finished.
SELECT jobkey, url, search_title FROM jobs WHERE NOT finished_processing
