-- Per hourly run of the live stream: rows read, station rows, late rows and keys first written.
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
),
firsts AS (
    SELECT station_id, ts, min(run_hour) AS run_hour FROM labelled WHERE NOT late GROUP BY station_id, ts
),
inputs AS (
    SELECT make_timestamp(epoch_us(ingestion_time) - epoch_us(ingestion_time) % 3600000000) AS run_hour,
           count(*) AS input_rows
    FROM readings GROUP BY 1
)
SELECT i.run_hour, i.input_rows,
       coalesce((SELECT count(*) FROM labelled l WHERE l.run_hour = i.run_hour), 0) AS station_rows,
       coalesce((SELECT count(*) FROM labelled l WHERE l.run_hour = i.run_hour AND l.late), 0) AS late_rows,
       coalesce((SELECT count(*) FROM firsts f WHERE f.run_hour = i.run_hour), 0) AS written_rows
FROM inputs i
