-- Gold from every document: each slot's bikes from the earliest document, ties to the smallest bikes.
WITH docs AS (
    SELECT CASE WHEN regexp_full_match(filename, '\d{4}-\d{2}-\d{2}T\d{2}-\d{2}-\d{2}Z\.json')
                THEN try_strptime(substr(filename, 1, 19), '%Y-%m-%dT%H-%M-%S')
            WHEN regexp_full_match(filename, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z\.json')
                THEN try_strptime(substr(filename, 1, 19), '%Y-%m-%dT%H:%M:%S') END AS ts, countries[1].cities[1].places AS places
    FROM snapshots
),
p AS (SELECT ts, unnest(places) AS p FROM docs WHERE ts IS NOT NULL),
obs AS (
    SELECT ts AS observed_at, make_timestamp(epoch_us(ts) - epoch_us(ts) % 600000000) AS ts,
           p.number AS station_id, p.bikes AS bikes
    FROM p WHERE p.spot AND p.number IS NOT NULL AND p.bikes IS NOT NULL
)
SELECT station_id, ts, bikes FROM (
    SELECT *, row_number() OVER (PARTITION BY station_id, ts ORDER BY observed_at, bikes) AS rn FROM obs
) WHERE rn = 1
