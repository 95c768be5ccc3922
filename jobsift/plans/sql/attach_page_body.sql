-- Each pending posting with its crawled page body and status, null when never fetched.
SELECT j.jobkey, j.url, p.html, p.http_status
FROM jobs j
LEFT JOIN (SELECT DISTINCT url, html, http_status FROM posting_pages) p ON p.url = j.url
WHERE NOT j.finished_processing
