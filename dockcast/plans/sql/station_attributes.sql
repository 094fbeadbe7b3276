-- One row per station: latest complete name and position, district, first and last seen.
WITH s AS (SELECT * FROM readings WHERE spot AND station_id IS NOT NULL),
latest AS (
    SELECT station_id, station_name, lat, lng FROM (
        SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY observed_at DESC, station_name, lat, lng) AS rn
        FROM s WHERE station_name IS NOT NULL AND lat IS NOT NULL AND lng IS NOT NULL
    ) WHERE rn = 1
),
seen AS (SELECT station_id, min(observed_at) AS first_seen, max(observed_at) AS last_seen FROM s GROUP BY station_id)
SELECT seen.station_id, l.station_name, l.lat, l.lng,
       CASE WHEN regexp_full_match(substr(l.station_name, 1, 2), '[0-9]{2}')
            THEN CAST(substr(l.station_name, 1, 2) AS INTEGER) END AS district,
       seen.first_seen, seen.last_seen
FROM seen LEFT JOIN latest l USING (station_id)
