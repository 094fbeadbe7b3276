-- Champion gate without force: strictly lower error than the Champion (or none) and able to predict.
WITH alias_runs AS (
    SELECT a.station_id, a.alias, a.version, r.test_mae, v.can_predict
    FROM (SELECT DISTINCT station_id, alias, version FROM model_aliases) a
    LEFT JOIN (SELECT DISTINCT station_id, version, run_id, can_predict FROM model_versions) v
      ON v.station_id = a.station_id AND v.version = a.version
    LEFT JOIN model_runs r ON r.run_id = v.run_id
)
SELECT c.station_id, c.version AS challenger_version, p.version AS champion_version,
       c.test_mae AS challenger_mae, p.test_mae AS champion_mae,
       CASE WHEN p.version IS NULL THEN true ELSE coalesce(c.test_mae < p.test_mae, false) END AS metric_mae_passed,
       coalesce(c.can_predict, false) AS can_predict,
       (CASE WHEN p.version IS NULL THEN true ELSE coalesce(c.test_mae < p.test_mae, false) END)
           AND coalesce(c.can_predict, false) AS promote
FROM alias_runs c LEFT JOIN alias_runs p ON p.station_id = c.station_id AND p.alias = 'Champion'
WHERE c.alias = 'Challenger'
