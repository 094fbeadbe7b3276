-- Gold rows with calendar features and the holiday flag for HU.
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
hol AS (
    SELECT DISTINCT holiday_date FROM holiday_calendar WHERE upper(trim(country)) = 'HU'
)
SELECT station_id, ts, bikes,
       CAST(hour(ts) AS INTEGER) AS hour, CAST(minute(ts) AS INTEGER) AS minute,
       CAST(isodow(ts) - 1 AS INTEGER) AS day_of_week, CAST(month(ts) AS INTEGER) AS month,
       CASE WHEN h.holiday_date IS NULL THEN 0 ELSE 1 END AS is_holiday
FROM gold LEFT JOIN hol h ON CAST(gold.ts AS DATE) = h.holiday_date
