-- Silver from the readings feed: the earliest reading per station and slot, with its original time.
WITH obs AS (
    SELECT station_id, bikes, maintenance, station_name, lat, lng,
           make_timestamp(epoch_us(observed_at)) AS observed_at,
           make_timestamp(epoch_us(observed_at) - epoch_us(observed_at) % 600000000) AS ts
    FROM readings
    WHERE spot AND station_id IS NOT NULL AND bikes IS NOT NULL
)
SELECT ts, station_id, bikes, maintenance, station_name, lat, lng, observed_at FROM (
    SELECT *, row_number() OVER (
        PARTITION BY station_id, ts
        ORDER BY observed_at, bikes NULLS FIRST, maintenance NULLS FIRST, station_name NULLS FIRST,
                 lat NULLS FIRST, lng NULLS FIRST) AS rn
    FROM obs
) WHERE rn = 1
