-- Docked, not-bike readings at minute precision from the end of the warm-up on.
SELECT ts, station_id, bikes, maintenance, station_name, lat, lng FROM (
    SELECT make_timestamp(epoch_us(observed_at) - epoch_us(observed_at) % 60000000) AS ts,
           station_id, bikes, maintenance, station_name, lat, lng
    FROM readings WHERE spot AND NOT bike
) WHERE ts >= TIMESTAMP '2024-02-08 00:00:00'
