-- The older flattening: stations that are not bikes, dash-form name prefix, minute precision, after warm-up.
WITH docs AS (
    SELECT try_strptime(substr(filename, 1, 19), '%Y-%m-%dT%H-%M-%S') AS t,
           countries[1].cities[1].places AS places
    FROM snapshots
),
p AS (
    SELECT make_timestamp(epoch_us(t) - epoch_us(t) % 60000000) AS ts, unnest(places) AS p
    FROM docs WHERE t IS NOT NULL
)
SELECT ts, p.number AS station_id, p.bikes AS bikes, p.maintenance AS maintenance, p.name AS station_name,
       p.lat AS lat, p.lng AS lng
FROM p WHERE p.spot AND NOT p.bike AND ts >= TIMESTAMP '2024-02-08 00:00:00'
