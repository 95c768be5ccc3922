-- Whether each posting's title is relevant to a machine-learning search.
SELECT jobkey, jobtitle,
       regexp_matches(jobtitle, '(?i)data|machine[^\pL\pN_]learn|computer scientist') AS relevant
FROM jobs
