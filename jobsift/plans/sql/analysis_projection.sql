-- The four fields the analysis reads, per posting.
SELECT jobkey, jobtitle, latitude, longitude, degree_classification FROM jobs
