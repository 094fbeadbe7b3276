"""Upsert laws and change lists on small made-up predictions."""

import math
import os
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from dockcast.operators.tables import snapshot_changes, upsert

SCHEMA = "station_id bigint, ts timestamp, bikes double, model_version string, prediction_date timestamp"


def _frame(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def _state(spark, path):
    def cell(v):
        return "NaN" if isinstance(v, float) and math.isnan(v) else v
    return sorted(tuple(cell(v) for v in r) for r in spark.read.parquet(path).drop("slot_date").collect())


def _put(spark, rows, path):
    return upsert(spark, _frame(spark, rows), path, ["station_id", "ts"], "slot_date", F.to_date("ts"))


def test_upsert_creates_updates_inserts_and_is_idempotent(spark, scratch):
    path = os.path.join(scratch, "predictions")
    d1, d2 = datetime(2024, 3, 1, 10), datetime(2024, 3, 2, 10)
    first = [(1, d1, 1.0, "1", d1), (1, d2, 2.0, "1", d1), (2, d1, float("nan"), "1", d1)]
    _put(spark, first, path)
    assert len(_state(spark, path)) == 3
    untouched = sorted(os.listdir(os.path.join(path, "slot_date=2024-03-01")))
    second = [(1, d2, 5.0, "2", d2), (3, d2, 6.0, "2", d2), (3, d2, 6.0, "2", d2)]
    _put(spark, second, path)
    state = _state(spark, path)
    assert len(state) == 4
    assert (1, d2, 5.0, "2", d2) in state and (3, d2, 6.0, "2", d2) in state
    assert sorted(os.listdir(os.path.join(path, "slot_date=2024-03-01"))) == untouched
    _put(spark, second, path)
    assert _state(spark, path) == state
    _put(spark, [], path)
    assert _state(spark, path) == state


def test_upsert_rejects_two_rows_for_one_key(spark, scratch):
    d = datetime(2024, 3, 1, 10)
    with pytest.raises(ValueError):
        _put(spark, [(1, d, 1.0, "1", d), (1, d, 2.0, "1", d)], os.path.join(scratch, "p"))


def test_changes_between_versions(spark):
    d = datetime(2024, 3, 1, 10)
    nan = float("nan")
    before = _frame(spark, [(1, d, 1.0, "1", d), (2, d, nan, "1", d), (3, d, None, None, None), (4, d, 1.0, "1", d)])
    after = _frame(spark, [(1, d, 2.0, "1", d), (2, d, nan, "1", d), (3, d, None, None, None), (5, d, 1.0, "1", d)])
    changes = {r["station_id"]: r["change_type"] for r in
               snapshot_changes(before, after, ["station_id", "ts"]).collect()}
    assert changes == {1: "update", 4: "delete", 5: "insert"}
