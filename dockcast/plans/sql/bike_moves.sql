-- Moves of bikes between stations: successive sightings of a bike at different stations.
WITH docs AS (
    SELECT CASE WHEN regexp_full_match(filename, '\d{4}-\d{2}-\d{2}T\d{2}-\d{2}-\d{2}Z\.json')
                THEN try_strptime(substr(filename, 1, 19), '%Y-%m-%dT%H-%M-%S')
            WHEN regexp_full_match(filename, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z\.json')
                THEN try_strptime(substr(filename, 1, 19), '%Y-%m-%dT%H:%M:%S') END AS ts, countries[1].cities[1].places AS places
    FROM snapshots
),
p AS (SELECT ts, unnest(places) AS p FROM docs WHERE ts IS NOT NULL),
seen AS (
    SELECT DISTINCT ts, p.number AS station_id, unnest(p.bike_numbers) AS bike FROM p WHERE p.spot AND p.number IS NOT NULL
),
places AS (SELECT bike, ts, min(station_id) AS station_id FROM seen WHERE bike IS NOT NULL GROUP BY bike, ts),
steps AS (SELECT bike, station_id, lag(station_id) OVER (PARTITION BY bike ORDER BY ts) AS before FROM places)
SELECT before AS from_station_id, station_id AS to_station_id, count(*) AS moves, count(DISTINCT bike) AS bikes
FROM steps WHERE before <> station_id GROUP BY before, station_id
