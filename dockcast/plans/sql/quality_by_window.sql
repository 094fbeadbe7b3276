-- Regression quality per model version over daily and Monday-based weekly windows of scoring time.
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
),
j AS (
    SELECT g.bikes, l.prediction, l.model_version, l.prediction_date,
           l.prediction IS NOT NULL AND NOT isnan(l.prediction) AS scored
    FROM gold g JOIN latest l ON l.station_id = g.station_id AND make_timestamp(epoch_us(l.ts)) = g.ts
),
w AS (
    SELECT '1 day' AS granularity, date_trunc('day', prediction_date) AS window_start, * FROM j
    UNION ALL
    SELECT '1 week', date_trunc('week', prediction_date), * FROM j
)
SELECT granularity, window_start, model_version, count(*) AS n, count(*) FILTER (WHERE scored) AS scored,
       avg(abs(prediction - bikes)) FILTER (WHERE scored) AS mae,
       avg((prediction - bikes) ^ 2) FILTER (WHERE scored) AS mse,
       sqrt(avg((prediction - bikes) ^ 2) FILTER (WHERE scored)) AS rmse,
       avg(prediction - bikes) FILTER (WHERE scored) AS mean_error,
       avg(abs(prediction - bikes) / abs(bikes)) FILTER (WHERE scored AND bikes <> 0) AS mape,
       CASE WHEN count(*) FILTER (WHERE scored) >= 2
                 AND var_pop(bikes) FILTER (WHERE scored) > 0
            THEN 1 - sum((prediction - bikes) ^ 2) FILTER (WHERE scored)
                     / (var_pop(bikes) FILTER (WHERE scored) * count(*) FILTER (WHERE scored)) END AS r2
FROM w GROUP BY granularity, window_start, model_version
