-- Silver from every document: the earliest observation per station and slot, with its original time.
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
           p.number AS station_id, p.bikes AS bikes, p.maintenance AS maintenance, p.name AS station_name,
           p.lat AS lat, p.lng AS lng
    FROM p WHERE p.spot AND p.number IS NOT NULL
)
SELECT ts, station_id, bikes, maintenance, station_name, lat, lng, observed_at FROM (
    SELECT *, row_number() OVER (
        PARTITION BY station_id, ts
        ORDER BY observed_at, bikes NULLS FIRST, maintenance NULLS FIRST, station_name NULLS FIRST,
                 lat NULLS FIRST, lng NULLS FIRST) AS rn
    FROM obs
) WHERE rn = 1
