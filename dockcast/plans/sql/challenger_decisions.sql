-- Challenger gate with target 'prod': the latest run passes when its test error does not exceed the Baseline's.
WITH latest AS (
    SELECT station_id, run_id, test_mae FROM (
        SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY started_at DESC, run_id) AS rn
        FROM model_runs WHERE kind <> 'baseline'
    ) WHERE rn = 1
),
alias_runs AS (
    SELECT a.station_id, a.alias, a.version, r.test_mae, v.can_predict
    FROM (SELECT DISTINCT station_id, alias, version FROM model_aliases) a
    LEFT JOIN (SELECT DISTINCT station_id, version, run_id, can_predict FROM model_versions) v
      ON v.station_id = a.station_id AND v.version = a.version
    LEFT JOIN model_runs r ON r.run_id = v.run_id
)
SELECT l.station_id, l.run_id, l.test_mae, b.version AS baseline_version, b.test_mae AS baseline_mae,
       coalesce(l.test_mae <= b.test_mae, false) AS promoted
FROM latest l JOIN alias_runs b ON b.station_id = l.station_id AND b.alias = 'Baseline'
