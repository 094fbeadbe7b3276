-- Every gold row with the latest prediction of its slot; unscored rows keep nulls.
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
latest AS (
    SELECT station_id, ts, bikes AS prediction, model_version,
           make_timestamp(epoch_us(prediction_date)) AS prediction_date FROM (
        SELECT *, row_number() OVER (PARTITION BY station_id, ts ORDER BY prediction_date DESC, bikes, model_version) AS rn
        FROM forecasts
    ) WHERE rn = 1
)
SELECT g.ts, g.station_id, g.bikes, l.prediction, l.model_version, l.prediction_date
FROM gold g LEFT JOIN latest l ON l.station_id = g.station_id AND make_timestamp(epoch_us(l.ts)) = g.ts
