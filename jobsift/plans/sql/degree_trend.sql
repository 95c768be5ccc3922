-- Per search title and month, each label's postings, their share and its change since the month before.
WITH titled AS (
  SELECT t.search_title, CAST(date_trunc('month', j.posted_at) AS DATE) AS month, j.degree_classification
  FROM jobs j, (SELECT DISTINCT jobkey, unnest(search_title) AS search_title FROM jobs) t
  WHERE t.jobkey = j.jobkey AND j.finished_processing AND t.search_title IS NOT NULL AND j.degree_classification IS NOT NULL
    AND (t.search_title <> 'machine learning'
         OR coalesce(regexp_matches(j.jobtitle, '(?i)data|machine[^\pL\pN_]learn|computer scientist'), false))
), cells AS (
  SELECT * FROM (SELECT DISTINCT search_title, month FROM titled)
  JOIN (SELECT DISTINCT search_title, degree_classification FROM titled) USING (search_title)
), counts AS (
  SELECT c.search_title, c.month, c.degree_classification, count(t.month) AS n
  FROM cells c LEFT JOIN titled t
    ON t.search_title = c.search_title AND t.month = c.month AND t.degree_classification = c.degree_classification
  GROUP BY ALL
), shares AS (
  SELECT *, n / sum(n) OVER (PARTITION BY search_title, month) AS share FROM counts
)
SELECT search_title, month, degree_classification, CAST(n AS BIGINT) AS n, share,
       share - lag(share) OVER (PARTITION BY search_title, degree_classification ORDER BY month) AS change
FROM shares
