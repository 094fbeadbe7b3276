WITH docs AS (
    SELECT ingestion_time AS run, countries,
           CASE WHEN regexp_full_match(filename, '\d{4}-\d{2}-\d{2}T\d{2}-\d{2}-\d{2}Z\.json')
                    THEN try_strptime(substr(filename, 1, 19), '%Y-%m-%dT%H-%M-%S')
                WHEN regexp_full_match(filename, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z\.json')
                    THEN try_strptime(substr(filename, 1, 19), '%Y-%m-%dT%H:%M:%S') END AS t
    FROM snapshots
),
p AS (SELECT run, t, unnest(countries[1].cities[1].places) AS p FROM docs WHERE t IS NOT NULL),
kept AS (
    SELECT run, t, p.number AS station_id, p.bikes AS bikes, make_timestamp(epoch_us(t) - epoch_us(t) % 600000000) AS ts
    FROM p WHERE p.spot AND p.number IS NOT NULL AND p.bikes IS NOT NULL
),
marks AS (
    SELECT run, max(m) OVER (ORDER BY run ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - INTERVAL 30 MINUTE AS mark
    FROM (SELECT run, max(ts) AS m FROM kept GROUP BY run)
)
SELECT station_id, ts, arg_min(bikes, (t, bikes)) AS bikes
FROM kept JOIN marks USING (run)
WHERE NOT coalesce(ts <= mark, false)
GROUP BY station_id, ts
