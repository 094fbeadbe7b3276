-- Quality of stored predictions by scoring day and week within each station and each hour of the day.
WITH obs AS (
    SELECT station_id, bikes, make_timestamp(epoch_us(observed_at)) AS observed_at,
           make_timestamp(epoch_us(observed_at) - epoch_us(observed_at) % 600000000) AS ts
    FROM readings
    WHERE spot AND station_id IS NOT NULL AND bikes IS NOT NULL
),
gold AS (
    SELECT station_id, ts, arg_min(bikes, (observed_at, bikes)) AS bikes FROM obs GROUP BY station_id, ts
),
stored AS (
    SELECT station_id, make_timestamp(epoch_us(ts)) AS ts, bikes AS prediction, model_version,
           make_timestamp(epoch_us(prediction_date)) AS scored_at
    FROM forecasts
    QUALIFY row_number() OVER (PARTITION BY station_id, ts ORDER BY prediction_date DESC) = 1
),
rows AS (
    SELECT *, CASE WHEN NOT isnan(prediction) THEN prediction - bikes END AS error FROM stored JOIN gold USING (station_id, ts)
),
windowed AS (
    SELECT '1 day' AS granularity, CAST(date_trunc('day', scored_at) AS TIMESTAMP) AS window_start, * FROM rows
    UNION ALL
    SELECT '1 week', CAST(date_trunc('week', scored_at) AS TIMESTAMP), * FROM rows
),
sliced AS (
    SELECT 'station_id' AS slice_key, CAST(station_id AS VARCHAR) AS slice_value, * FROM windowed
    UNION ALL
    SELECT 'hour', CAST(hour(ts) AS VARCHAR), * FROM windowed
)
SELECT granularity, window_start, model_version, slice_key, slice_value, count(*) AS n, count(error) AS scored,
       avg(abs(error)) AS mae, sqrt(avg(error * error)) AS rmse, avg(error) AS mean_error
FROM sliced GROUP BY ALL
