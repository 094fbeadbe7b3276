-- Daily drift of actual bikes after the cutoff against the pooled training rows.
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
binned AS (
    SELECT ts, bikes, least(greatest(floor(bikes / 5), 0), 12)::INTEGER AS bin FROM gold
),
bins AS (SELECT range AS bin FROM range(13)),
base AS (
    SELECT count(*) AS base_n, avg(bikes) AS base_mean FROM binned WHERE ts <= TIMESTAMP '2024-03-17 00:00:00'
),
base_h AS (
    SELECT b.bin, count(x.bin) AS c FROM bins b
    LEFT JOIN (SELECT bin FROM binned WHERE ts <= TIMESTAMP '2024-03-17 00:00:00') x USING (bin)
    GROUP BY b.bin
),
days AS (
    SELECT CAST(ts AS DATE) AS day, count(*) AS n, avg(bikes) AS mean FROM binned
    WHERE ts > TIMESTAMP '2024-03-17 00:00:00' GROUP BY 1
),
day_h AS (
    SELECT d.day, b.bin, count(x.bin) AS c FROM days d CROSS JOIN bins b
    LEFT JOIN (SELECT CAST(ts AS DATE) AS day, bin FROM binned WHERE ts > TIMESTAMP '2024-03-17 00:00:00') x
      ON x.day = d.day AND x.bin = b.bin
    GROUP BY d.day, b.bin
)
SELECT d.day, d.n, d.mean - base.base_mean AS mean_diff,
       sum(((h.c + 1.0) / (d.n + 13) - (bh.c + 1.0) / (base.base_n + 13))
           * ln(((h.c + 1.0) / (d.n + 13)) / ((bh.c + 1.0) / (base.base_n + 13)))) AS psi
FROM days d CROSS JOIN base JOIN day_h h ON h.day = d.day JOIN base_h bh ON bh.bin = h.bin
GROUP BY d.day, d.n, d.mean, base.base_mean
