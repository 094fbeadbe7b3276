"""Physical plans keep their scale properties: pruning, pushdown, aggregate kind, shuffle count."""

from dockcast.plans import series_reports, snapshot_reports


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_gold_reads_four_columns_pushes_filters_and_hash_aggregates(spark, data_root):
    plan = _plan(series_reports.gold(spark, f"{data_root}/sf0.001"))
    assert "ReadSchema: struct<station_id:bigint,observed_at:timestamp,bikes:bigint,spot:boolean>" in plan
    assert "EqualTo(spot,true)" in plan and "IsNotNull(station_id)" in plan and "IsNotNull(bikes)" in plan
    assert "HashAggregate" in plan and "SortAggregate" not in plan
    assert plan.count("Exchange hashpartitioning") == 1


def test_baseline_errors_shuffle_twice(spark, data_root):
    plan = _plan(series_reports.mean_baseline_mae(spark, f"{data_root}/sf0.001"))
    assert plan.count("Exchange hashpartitioning") == 2


def test_flattening_prunes_nested_fields(spark, data_root):
    plan = _plan(snapshot_reports.flatten(spark, f"{data_root}/sf0.001"))
    read = plan.split("ReadSchema: ")[1].split("\n")[0]
    assert "places:array<struct<number:bigint" in read
    for unused in ("address", "bike_numbers", "bounds", "country_name", "free_racks"):
        assert unused not in read
    assert "Exchange" not in plan
