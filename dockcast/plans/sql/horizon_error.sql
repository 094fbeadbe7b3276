-- Error of every logged scoring run by model version and hours ahead of the run's first slot.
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
runs AS (
    SELECT DISTINCT ON (station_id, ts, prediction_date) station_id, make_timestamp(epoch_us(ts)) AS ts,
           bikes AS prediction, model_version,
           CAST(floor((epoch_us(ts) - (epoch_us(prediction_date) - epoch_us(prediction_date) % 600000000))
                      / 3600000000) AS INTEGER) AS horizon_hour
    FROM forecasts
)
SELECT model_version, horizon_hour, count(*) AS n,
       count(*) FILTER (WHERE prediction IS NOT NULL AND NOT isnan(prediction)) AS scored,
       avg(abs(prediction - g.bikes)) FILTER (WHERE prediction IS NOT NULL AND NOT isnan(prediction)) AS mae,
       avg(prediction - g.bikes) FILTER (WHERE prediction IS NOT NULL AND NOT isnan(prediction)) AS mean_error
FROM runs r JOIN gold g ON g.station_id = r.station_id AND g.ts = r.ts
GROUP BY model_version, horizon_hour
