-- Versions registered by the promotion job: passing latest runs not yet registered, numbered after the station's highest version.
WITH latest AS (
    SELECT station_id, run_id, test_mae FROM (
        SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY started_at DESC, run_id) AS rn
        FROM model_runs WHERE kind <> 'baseline'
    ) WHERE rn = 1
),
base AS (
    SELECT a.station_id, r.test_mae
    FROM (SELECT DISTINCT station_id, alias, version FROM model_aliases) a
    LEFT JOIN (SELECT DISTINCT station_id, version, run_id FROM model_versions) v
      ON v.station_id = a.station_id AND v.version = a.version
    LEFT JOIN model_runs r ON r.run_id = v.run_id
    WHERE a.alias = 'Baseline'
),
top AS (
    SELECT station_id, max(CAST(trim(version) AS DECIMAL(38, 0))) AS num FROM model_versions
    WHERE regexp_full_match(trim(version), '[0-9]+') GROUP BY station_id
)
SELECT l.station_id, l.run_id, coalesce(CAST(CAST(t.num + 1 AS DECIMAL(38, 0)) AS VARCHAR), '1') AS version
FROM latest l JOIN base b ON b.station_id = l.station_id
LEFT JOIN top t ON t.station_id = l.station_id
WHERE coalesce(l.test_mae <= b.test_mae, false)
  AND NOT EXISTS (SELECT 1 FROM model_versions v WHERE v.station_id = l.station_id AND v.run_id = l.run_id)
