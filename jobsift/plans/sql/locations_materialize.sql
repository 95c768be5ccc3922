-- The United States location list: one label per gazetteer row, repeats kept.
SELECT name || ', ' || coalesce(subcountry, '') AS location FROM gazetteer WHERE country = 'United States'
