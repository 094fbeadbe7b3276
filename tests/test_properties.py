"""Properties checked on generated inputs: order independence, idempotence, batching laws."""

from datetime import datetime, timedelta

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from dockcast.operators import monitor, registry, series

BASE = datetime(2024, 3, 1)

readings = st.lists(
    st.tuples(st.integers(1, 3), st.integers(0, 3600 * 3), st.one_of(st.none(), st.integers(-1, 30)),
              st.one_of(st.none(), st.booleans())),
    min_size=1, max_size=40)


def _brute_gold(rows):
    best = {}
    for sid, sec, bikes, spot in rows:
        if not spot or bikes is None:
            continue
        slot = BASE + timedelta(seconds=sec - sec % 600)
        key = (sid, slot)
        cand = (BASE + timedelta(seconds=sec), bikes)
        if key not in best or cand < best[key]:
            best[key] = cand
    return sorted((k[0], k[1], v[1]) for k, v in best.items())


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=readings)
def test_gold_equals_brute_force_and_ignores_repeats_and_order(spark, rows):
    schema = "station_id bigint, observed_at timestamp, bikes bigint, spot boolean"
    data = [(s, BASE + timedelta(seconds=sec), b, p) for s, sec, b, p in rows]
    once = spark.createDataFrame(data, schema)
    twice = spark.createDataFrame(list(reversed(data)) + data, schema)
    got = sorted(tuple(r) for r in series.gold_from_readings(once).collect())
    assert got == _brute_gold(rows)
    assert sorted(tuple(r) for r in series.gold_from_readings(twice).collect()) == got


runs = st.lists(st.lists(st.tuples(st.integers(1, 2), st.integers(0, 5), st.integers(0, 20)),
                         min_size=0, max_size=6), min_size=1, max_size=4)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(batches=runs)
def test_upserting_runs_in_order_equals_latest_per_key(spark, batches):
    schema = "station_id bigint, ts timestamp, bikes double, model_version string, prediction_date timestamp"
    log = []
    for i, batch in enumerate(batches):
        scored = BASE + timedelta(hours=i)
        keyed = {(s, slot): float(v) for s, slot, v in batch}
        log += [(s, BASE + timedelta(minutes=10 * slot), v, str(i), scored) for (s, slot), v in keyed.items()]
    table = spark.createDataFrame([], schema)
    for i in range(len(batches)):
        update = spark.createDataFrame([r for r in log if r[3] == str(i)], schema)
        table = registry.merge_rows(table, update, ["station_id", "ts"])
        table = registry.merge_rows(table, update, ["station_id", "ts"])
    expected = monitor.latest_predictions(spark.createDataFrame(log, schema))
    assert sorted(tuple(r) for r in table.collect()) == sorted(tuple(r) for r in expected.collect())
