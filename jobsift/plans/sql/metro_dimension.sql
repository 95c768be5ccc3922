-- The metro areas.
SELECT metro_ord, metro, metro_lat, metro_lon FROM metros
