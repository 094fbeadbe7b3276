-- Station rows the live stream drops because their slot is at or below the run's watermark.
WITH kept AS (
    SELECT station_id, bikes, maintenance, station_name, lat, lng,
           make_timestamp(epoch_us(observed_at)) AS observed_at,
           make_timestamp(epoch_us(ingestion_time)) AS ingestion_time,
           make_timestamp(epoch_us(observed_at) - epoch_us(observed_at) % 600000000) AS ts,
           make_timestamp(epoch_us(ingestion_time) - epoch_us(ingestion_time) % 3600000000) AS run_hour
    FROM readings WHERE spot AND station_id IS NOT NULL
),
marks AS (
    SELECT run_hour,
           max(m) OVER (ORDER BY run_hour ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - INTERVAL 30 MINUTE
               AS watermark
    FROM (SELECT run_hour, max(ts) AS m FROM kept GROUP BY run_hour)
),
labelled AS (
    SELECT k.*, m.watermark, coalesce(k.ts <= m.watermark, false) AS late
    FROM kept k JOIN marks m USING (run_hour)
)
SELECT run_hour, watermark, station_id, observed_at, ts, bikes, ingestion_time FROM labelled WHERE late
