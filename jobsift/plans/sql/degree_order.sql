-- Labels present on stored postings with their display rank.
SELECT DISTINCT degree_classification,
       CAST(CASE degree_classification WHEN 'undergrad' THEN 1 WHEN 'ms' THEN 2 WHEN 'ms/phd' THEN 3
            WHEN 'phd' THEN 4 WHEN 'unknown' THEN 5 END AS INTEGER) AS degree_rank
FROM jobs WHERE degree_classification IS NOT NULL
