-- Mean baselines for stations with gold rows and no Baseline alias: errors per split and the version registered.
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
todo AS (
    SELECT DISTINCT station_id FROM gold
    WHERE station_id NOT IN (SELECT station_id FROM model_aliases WHERE alias = 'Baseline')
),
means AS (
    SELECT station_id, avg(bikes) FILTER (WHERE ts <= TIMESTAMP '2024-03-17 00:00:00') AS train_mean
    FROM gold GROUP BY station_id
),
errors AS (
    SELECT g.station_id,
           count(*) FILTER (WHERE ts <= TIMESTAMP '2024-03-17 00:00:00') AS n_train,
           count(*) FILTER (WHERE ts > TIMESTAMP '2024-03-17 00:00:00') AS n_test,
           max(m.train_mean) AS train_mean,
           avg(abs(bikes - m.train_mean)) FILTER (WHERE ts <= TIMESTAMP '2024-03-17 00:00:00') AS train_mae,
           avg(abs(bikes - m.train_mean)) FILTER (WHERE ts > TIMESTAMP '2024-03-17 00:00:00') AS test_mae
    FROM gold g JOIN means m USING (station_id) JOIN todo USING (station_id)
    GROUP BY g.station_id
),
top AS (
    SELECT station_id, max(CAST(trim(version) AS DECIMAL(38, 0))) AS num FROM model_versions
    WHERE regexp_full_match(trim(version), '[0-9]+') GROUP BY station_id
)
SELECT e.station_id, coalesce(CAST(CAST(t.num + 1 AS DECIMAL(38, 0)) AS VARCHAR), '1') AS version,
       e.n_train, e.n_test, e.train_mean, e.train_mae, e.test_mae
FROM errors e LEFT JOIN top t USING (station_id)
