"""jobsift: job-posting analytics on Spark.

The library merges landed job-search pages into a de-duplicated postings table that records
which searches found each posting, labels each posting's degree requirement from its crawled
page, assigns postings to the nearest metro area and reports degree-by-metro counts and map
datasets. Every step is a DataFrame function; the table-level jobs live in ``jobsift.plans``
and the streaming variants in ``jobsift.streaming``.
"""

__version__ = "0.1.0"
