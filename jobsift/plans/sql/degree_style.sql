-- Labels present on stored postings with their chart colour.
SELECT DISTINCT degree_classification,
       CASE degree_classification WHEN 'undergrad' THEN 'sienna' WHEN 'ms' THEN 'royalblue' WHEN 'ms/phd' THEN 'gold'
            WHEN 'phd' THEN 'coral' WHEN 'unknown' THEN 'lightgreen' END AS color
FROM jobs WHERE degree_classification IS NOT NULL
