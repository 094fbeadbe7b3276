-- 144 ten-minute slots from 2024-03-31 14:20 for every station with a Champion.
SELECT s.station_id, g.ts FROM (SELECT DISTINCT station_id FROM model_aliases WHERE alias = 'Champion') s
CROSS JOIN (SELECT TIMESTAMP '2024-03-31 14:20:00' + INTERVAL (i * 10) MINUTE AS ts FROM range(144) t(i)) g
