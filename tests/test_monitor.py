"""Quality metrics on small made-up monitoring rows."""

from datetime import datetime

from dockcast.operators import monitor

SCHEMA = "ts timestamp, station_id bigint, bikes bigint, prediction double, model_version string, prediction_date timestamp"


def test_metrics_edge_cases(spark):
    sun, mon = datetime(2024, 3, 10, 9), datetime(2024, 3, 11, 9)
    rows = [
        (sun, 1, 4, 5.0, "1", sun), (sun, 1, 4, 3.0, "1", sun),            # constant label: r2 null
        (mon, 1, 0, 1.0, "2", mon), (mon, 1, 2, 2.0, "2", mon),            # zero label left out of mape
        (mon, 2, 3, float("nan"), "2", mon),                                # NaN: not scored
    ]
    out = {(r["granularity"], r["window_start"], r["model_version"]): r
           for r in monitor.quality_by_window(spark.createDataFrame(rows, SCHEMA)).collect()}
    day1 = out[("1 day", datetime(2024, 3, 10), "1")]
    assert (day1["n"], day1["scored"], day1["mae"], day1["r2"]) == (2, 2, 1.0, None)
    day2 = out[("1 day", datetime(2024, 3, 11), "2")]
    assert (day2["n"], day2["scored"], day2["mape"]) == (3, 2, 0.0)
    assert day2["r2"] == 1 - 1.0 / 2.0
    assert ("1 week", datetime(2024, 3, 4), "1") in out and ("1 week", datetime(2024, 3, 11), "2") in out


def test_unscored_rows_per_station_day(spark):
    d = datetime(2024, 3, 11, 9)
    rows = [(d, 1, 3, None, None, None), (d, 1, 5, 4.0, "1", d), (d, 1, 5, float("nan"), "1", d)]
    out = monitor.quality_by_station_day(spark.createDataFrame(rows, SCHEMA)).collect()
    assert [(r["n"], r["scored"], r["unscored"], r["mae"], r["mean_error"]) for r in out] == [(3, 1, 2, 1.0, -1.0)]
