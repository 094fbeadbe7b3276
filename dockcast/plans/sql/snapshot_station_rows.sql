-- Station rows of each document: places of the first city of the first country with spot true.
WITH docs AS (
    SELECT CASE WHEN regexp_full_match(filename, '\d{4}-\d{2}-\d{2}T\d{2}-\d{2}-\d{2}Z\.json')
                THEN try_strptime(substr(filename, 1, 19), '%Y-%m-%dT%H-%M-%S')
            WHEN regexp_full_match(filename, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z\.json')
                THEN try_strptime(substr(filename, 1, 19), '%Y-%m-%dT%H:%M:%S') END AS ts, countries[1].cities[1].places AS places
    FROM snapshots
),
p AS (SELECT ts, unnest(places) AS p FROM docs WHERE ts IS NOT NULL)
SELECT ts, p.number AS station_id, p.bikes AS bikes, p.maintenance AS maintenance, p.name AS station_name,
       p.lat AS lat, p.lng AS lng
FROM p WHERE p.spot
