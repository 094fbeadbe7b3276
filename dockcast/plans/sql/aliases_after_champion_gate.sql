-- The alias table after the Champion gate: promoted stations point Champion at the Challenger's version.
WITH alias_runs AS (
    SELECT a.station_id, a.alias, a.version, r.test_mae, v.can_predict
    FROM (SELECT DISTINCT station_id, alias, version FROM model_aliases) a
    LEFT JOIN (SELECT DISTINCT station_id, version, run_id, can_predict FROM model_versions) v
      ON v.station_id = a.station_id AND v.version = a.version
    LEFT JOIN model_runs r ON r.run_id = v.run_id
),
moves AS (
    SELECT c.station_id, 'Champion' AS alias, c.version,
           TIMESTAMPTZ '2024-03-31 00:00:00+00' AS set_at
    FROM alias_runs c LEFT JOIN alias_runs p ON p.station_id = c.station_id AND p.alias = 'Champion'
    WHERE c.alias = 'Challenger'
      AND (CASE WHEN p.version IS NULL THEN true ELSE coalesce(c.test_mae < p.test_mae, false) END)
      AND coalesce(c.can_predict, false)
)
SELECT station_id, alias, version, set_at FROM (SELECT DISTINCT * FROM model_aliases) a
WHERE NOT EXISTS (SELECT 1 FROM moves m WHERE m.station_id = a.station_id AND m.alias = a.alias)
UNION ALL
SELECT station_id, alias, version, set_at FROM moves
