-- Rows inserted, updated and deleted in the monitoring table between the run before 2024-03-25 and now.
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
before_latest AS (
    SELECT station_id, ts, bikes AS prediction, model_version,
           make_timestamp(epoch_us(prediction_date)) AS prediction_date FROM (
        SELECT *, row_number() OVER (PARTITION BY station_id, ts ORDER BY prediction_date DESC) AS rn
        FROM forecasts WHERE prediction_date < TIMESTAMPTZ '2024-03-25 00:00:00+00'
    ) WHERE rn = 1
),
a AS (
    SELECT g.ts, g.station_id, g.bikes, l.prediction, l.model_version, l.prediction_date
    FROM gold g LEFT JOIN latest l ON l.station_id = g.station_id AND make_timestamp(epoch_us(l.ts)) = g.ts
),
b AS (
    SELECT g.ts, g.station_id, g.bikes, l.prediction, l.model_version, l.prediction_date
    FROM gold g LEFT JOIN before_latest l ON l.station_id = g.station_id AND make_timestamp(epoch_us(l.ts)) = g.ts
)
SELECT coalesce(a.station_id, b.station_id) AS station_id, coalesce(a.ts, b.ts) AS ts,
       CASE WHEN b.station_id IS NULL THEN 'insert' WHEN a.station_id IS NULL THEN 'delete' ELSE 'update' END
           AS change_type,
       CASE WHEN a.station_id IS NULL THEN b.bikes ELSE a.bikes END AS bikes,
       CASE WHEN a.station_id IS NULL THEN b.prediction ELSE a.prediction END AS prediction,
       CASE WHEN a.station_id IS NULL THEN b.model_version ELSE a.model_version END AS model_version,
       CASE WHEN a.station_id IS NULL THEN b.prediction_date ELSE a.prediction_date END AS prediction_date
FROM a FULL JOIN b ON a.station_id = b.station_id AND a.ts = b.ts
WHERE a.station_id IS NULL OR b.station_id IS NULL
   OR a.bikes IS DISTINCT FROM b.bikes
   OR NOT (a.prediction IS NOT DISTINCT FROM b.prediction OR (isnan(a.prediction) AND isnan(b.prediction)))
   OR a.model_version IS DISTINCT FROM b.model_version
   OR a.prediction_date IS DISTINCT FROM b.prediction_date
