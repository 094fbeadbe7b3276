-- Occupancy by station, weekday (Monday = 0) and hour of the slot.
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
)
SELECT station_id, CAST(isodow(ts) - 1 AS INTEGER) AS day_of_week, CAST(hour(ts) AS INTEGER) AS hour,
       count(*) AS slots, avg(bikes) AS mean_bikes, min(bikes) AS min_bikes, max(bikes) AS max_bikes
FROM gold GROUP BY 1, 2, 3
