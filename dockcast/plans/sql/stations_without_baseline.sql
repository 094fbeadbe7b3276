-- Stations with data and no Baseline alias.
SELECT DISTINCT station_id FROM readings
WHERE spot AND station_id IS NOT NULL AND bikes IS NOT NULL
  AND station_id NOT IN (SELECT station_id FROM model_aliases WHERE alias = 'Baseline')
