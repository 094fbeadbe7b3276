-- Error of every logged scoring run by station and hours after the run's first slot, with its slope.
WITH obs AS (
    SELECT station_id, bikes, make_timestamp(epoch_us(observed_at)) AS observed_at,
           make_timestamp(epoch_us(observed_at) - epoch_us(observed_at) % 600000000) AS ts
    FROM readings
    WHERE spot AND station_id IS NOT NULL AND bikes IS NOT NULL
),
gold AS (
    SELECT station_id, ts, arg_min(bikes, (observed_at, bikes)) AS bikes FROM obs GROUP BY station_id, ts
),
runs AS (
    SELECT DISTINCT ON (station_id, ts, prediction_date) station_id, prediction_date,
           make_timestamp(epoch_us(ts)) AS ts, bikes AS prediction
    FROM forecasts
),
placed AS (
    SELECT *, CAST(floor(epoch_us(ts - min(ts) OVER (PARTITION BY station_id, prediction_date)) / 3600000000) AS INTEGER)
           AS hours_ahead
    FROM runs
),
hourly AS (
    SELECT station_id, hours_ahead, count(*) AS n, avg(abs(prediction - bikes)) AS mae, avg(prediction - bikes) AS mean_error
    FROM placed JOIN gold USING (station_id, ts)
    WHERE prediction IS NOT NULL AND NOT isnan(prediction)
    GROUP BY station_id, hours_ahead
)
SELECT hourly.*, slope.decay
FROM hourly JOIN (SELECT station_id, CASE WHEN count(*) > 1 THEN regr_slope(mae, hours_ahead) END AS decay
                  FROM hourly GROUP BY station_id) AS slope USING (station_id)
