-- The gazetteer's name, country and subdivision.
SELECT name, country, subcountry FROM gazetteer
