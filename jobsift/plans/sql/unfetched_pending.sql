-- Pending postings whose url no crawled page has (or whose url is null).
SELECT jobkey, url, posted_at FROM jobs
WHERE NOT finished_processing
  AND (url IS NULL OR url NOT IN (SELECT url FROM posting_pages))
