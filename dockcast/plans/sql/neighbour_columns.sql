-- Neighbour counts widened to five columns per station and slot.
WITH obs AS (
    SELECT station_id, bikes, make_timestamp(epoch_us(observed_at)) AS observed_at,
           make_timestamp(epoch_us(observed_at) - epoch_us(observed_at) % 600000000) AS ts
    FROM readings
    WHERE spot AND station_id IS NOT NULL AND bikes IS NOT NULL
),
gold AS (
    SELECT station_id, ts, bikes FROM (
        SELECT station_id, ts, bikes,
               row_number() OVER (PARTITION BY station_id, ts ORDER BY observed_at, bikes) AS rn
        FROM obs
    ) WHERE rn = 1
),
pos AS (
    SELECT station_id, lat, lng FROM (
        SELECT station_id, lat, lng,
               row_number() OVER (PARTITION BY station_id ORDER BY observed_at DESC, lat, lng) AS rn
        FROM readings WHERE spot AND station_id IS NOT NULL AND lat IS NOT NULL AND lng IS NOT NULL
    ) WHERE rn = 1
),
pairs AS (
    SELECT a.station_id, b.station_id AS other_station_id,
           CAST(floor(6371000 * acos(greatest(-1.0, least(1.0,
               sin(radians(a.lat)) * sin(radians(b.lat))
               + cos(radians(a.lat)) * cos(radians(b.lat)) * cos(radians(a.lng) - radians(b.lng)))))) AS BIGINT)
               AS distance_meters
    FROM pos a JOIN pos b ON a.station_id <> b.station_id
),
lists AS (
    SELECT station_id, other_station_id AS close_station,
           row_number() OVER (PARTITION BY station_id ORDER BY distance_meters, other_station_id) AS rank
    FROM pairs
    QUALIFY rank <= 5
),
r AS (
    SELECT g.station_id, g.ts, g.bikes, l.rank, coalesce(n.bikes, 0) AS close_bikes
    FROM gold g JOIN lists l ON l.station_id = g.station_id
    LEFT JOIN gold n ON n.station_id = l.close_station AND n.ts = g.ts
)
SELECT station_id, ts, bikes,
       max(close_bikes) FILTER (WHERE rank = 1) AS close_bikes_1, max(close_bikes) FILTER (WHERE rank = 2) AS close_bikes_2,
       max(close_bikes) FILTER (WHERE rank = 3) AS close_bikes_3, max(close_bikes) FILTER (WHERE rank = 4) AS close_bikes_4,
       max(close_bikes) FILTER (WHERE rank = 5) AS close_bikes_5
FROM r GROUP BY station_id, ts, bikes
