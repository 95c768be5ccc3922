-- Number of stored postings not yet finished.
SELECT CAST(count(*) AS BIGINT) AS pending FROM jobs WHERE NOT finished_processing
