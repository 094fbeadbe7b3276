-- Each distinct NFC-normalised, trimmed name and position of every station, with when it was seen.
WITH v AS (
    SELECT station_id, trim(nfc_normalize(station_name)) AS station_name, lat, lng,
           min(observed_at) AS first_seen, max(observed_at) AS last_seen, count(*) AS n
    FROM readings
    WHERE spot AND station_id IS NOT NULL AND station_name IS NOT NULL AND lat IS NOT NULL AND lng IS NOT NULL
    GROUP BY 1, 2, 3, 4
)
SELECT *, count(*) OVER (PARTITION BY station_id) AS versions FROM v
