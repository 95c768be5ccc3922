-- The stored postings table.
SELECT * FROM jobs
