-- Every gazetteer row's search label.
SELECT geonameid, name || ', ' || coalesce(subcountry, '') AS location FROM gazetteer
