-- Per station, the non-baseline run started last; ties to the smallest run_id.
SELECT station_id, run_id, kind, started_at, status, test_mae FROM (
    SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY started_at DESC, run_id) AS rn
    FROM model_runs WHERE kind <> 'baseline'
) WHERE rn = 1
