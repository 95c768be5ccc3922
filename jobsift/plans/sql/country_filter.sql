-- Gazetteer rows of the United States, compared exactly.
SELECT * FROM gazetteer WHERE country = 'United States'
