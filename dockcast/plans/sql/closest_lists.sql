-- Brute force: the five nearest other stations per station, by distance then id.
WITH pos AS (
    SELECT station_id, lat, lng FROM (
        SELECT station_id, lat, lng,
               row_number() OVER (PARTITION BY station_id ORDER BY observed_at DESC, lat, lng) AS rn
        FROM readings WHERE spot AND station_id IS NOT NULL AND lat IS NOT NULL AND lng IS NOT NULL
    ) WHERE rn = 1
),
pairs AS (
    SELECT a.station_id, b.station_id AS other_station_id,
           CAST(floor(6371000 * acos(greatest(-1.0, least(1.0,
               sin(radians(a.lat)) * sin(radians(b.lat))
               + cos(radians(a.lat)) * cos(radians(b.lat)) * cos(radians(a.lng) - radians(b.lng)))))) AS BIGINT)
               AS distance_meters
    FROM pos a JOIN pos b ON a.station_id <> b.station_id
)
SELECT station_id, list(other_station_id ORDER BY distance_meters, other_station_id)[1:5] AS closest_stations
FROM pairs GROUP BY station_id
