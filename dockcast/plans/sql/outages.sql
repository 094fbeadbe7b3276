WITH r AS (
    SELECT station_id, 'empty' AS kind, observed_at, bikes AS value FROM readings WHERE spot AND station_id IS NOT NULL
    UNION ALL
    SELECT station_id, 'full', observed_at, free_racks FROM readings WHERE spot AND station_id IS NOT NULL
),
v AS (
    SELECT station_id, kind, observed_at, min(value) = 0 AS is_out
    FROM r WHERE value IS NOT NULL GROUP BY station_id, kind, observed_at
),
n AS (
    SELECT *, row_number() OVER w AS place, sum(CASE WHEN is_out THEN 0 ELSE 1 END) OVER w AS run,
           lead(observed_at) OVER w AS following
    FROM v WINDOW w AS (PARTITION BY station_id, kind ORDER BY observed_at)
),
o AS (
    SELECT station_id, kind, min(observed_at) AS started_at, arg_max(following, observed_at) AS closed,
           bool_or(following IS NULL) AS still_open, count(*) AS readings
    FROM n WHERE is_out GROUP BY station_id, kind, run
)
SELECT station_id, kind, started_at, CASE WHEN NOT still_open THEN closed END AS ended_at,
       CASE WHEN NOT still_open THEN (epoch_us(closed) - epoch_us(started_at)) / 60e6 END AS minutes, readings
FROM o
