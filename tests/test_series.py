"""Slot deduplication and the training split on small made-up readings."""

from datetime import datetime

from dockcast.operators import series

SCHEMA = "station_id bigint, observed_at timestamp, bikes bigint, spot boolean"


def test_one_value_per_slot_for_any_bigint(spark):
    rows = [(8, datetime(2024, 4, 9, 11, 0, 5), 2**63 - 1, True), (8, datetime(2024, 4, 9, 11, 9, 59), 3, True),
            (8, datetime(2024, 4, 9, 11, 10), -2**63, True), (8, datetime(2024, 4, 9, 11, 10), 0, True)]
    gold = series.gold_from_readings(spark.createDataFrame(rows, SCHEMA))
    assert sorted(tuple(r) for r in gold.collect()) == [
        (8, datetime(2024, 4, 9, 11, 0), 2**63 - 1), (8, datetime(2024, 4, 9, 11, 10), -2**63)]


def test_earliest_reading_wins_and_ties_go_to_smallest_bikes(spark):
    t = datetime(2024, 3, 13, 2, 51)
    rows = [(1, t, 9, True), (1, t, 4, True), (1, datetime(2024, 3, 13, 2, 52), 1, True),
            (1, datetime(2024, 3, 13, 2, 50, 30), None, True),
            (None, t, 1, True), (2, t, 5, None), (2, t, 6, False), (3, t, 7, True), (3, t, 7, True)]
    gold = series.gold_from_readings(spark.createDataFrame(rows, SCHEMA))
    assert sorted(tuple(r) for r in gold.collect()) == [
        (1, datetime(2024, 3, 13, 2, 50), 4), (3, datetime(2024, 3, 13, 2, 50), 7)]


def test_split_puts_the_cutoff_row_in_train(spark):
    cutoff = datetime(2024, 3, 17)
    gold = spark.createDataFrame([(1, cutoff, 1), (1, datetime(2024, 3, 17, 0, 10), 2),
                                  (2, datetime(2024, 3, 18), 3), (3, datetime(2024, 3, 1), 4)],
                                 "station_id bigint, ts timestamp, bikes bigint")
    counts = {r["station_id"]: (r["n_train"], r["n_test"]) for r in series.split_counts(gold, cutoff).collect()}
    assert counts == {1: (1, 1), 2: (0, 1), 3: (1, 0)}
    errors = {r["station_id"]: r for r in series.mean_baseline_errors(gold, cutoff).collect()}
    assert errors[2]["train_mean"] is None and errors[2]["test_mae"] is None
    assert errors[3]["test_mae"] is None and errors[3]["train_mae"] == 0.0
    assert errors[1]["test_mae"] == 1.0


def test_an_end_closes_the_held_out_period(spark):
    cutoff, end = datetime(2024, 3, 17), datetime(2024, 3, 20)
    gold = spark.createDataFrame([(1, datetime(2024, 3, 16), 2), (1, datetime(2024, 3, 18), 4),
                                  (1, datetime(2024, 3, 25), 100)], "station_id bigint, ts timestamp, bikes bigint")
    row = series.mean_baseline_errors(gold, cutoff, end).first()
    assert (row["n_train"], row["n_test"], row["test_mae"]) == (1, 1, 2.0)
    assert series.split_counts(gold, cutoff).first()["n_test"] == 2


def test_values_too_large_to_pack_take_the_struct_path(spark):
    t = datetime(2024, 3, 13, 2, 51)
    huge = 2 ** 40
    rows = [(1, t, huge, True), (1, t, huge + 1, True), (2, t, -huge, True), (2, t, 3, True),
            (3, t, 5, True), (3, t, 4, True)]
    gold = series.gold_from_readings(spark.createDataFrame(rows, SCHEMA))
    slot = datetime(2024, 3, 13, 2, 50)
    assert sorted(tuple(r) for r in gold.collect()) == [(1, slot, huge), (2, slot, -huge), (3, slot, 4)]


def test_calendar_features_in_a_local_zone(spark):
    from dockcast.operators.features import with_calendar_features

    gold = spark.createDataFrame([(1, datetime(2024, 3, 14, 23, 30), 5)], "station_id bigint, ts timestamp, bikes bigint")
    cal = spark.createDataFrame([("HU", datetime(2024, 3, 15).date(), "made-up holiday")],
                                "country string, holiday_date date, holiday_name string")
    utc = with_calendar_features(gold, cal).first()
    local = with_calendar_features(gold, cal, zone="Europe/Budapest").first()
    assert (utc["hour"], utc["day_of_week"], utc["is_holiday"]) == (23, 3, 0)
    assert (local["hour"], local["day_of_week"], local["is_holiday"]) == (0, 4, 1)


def test_refresh_rewrites_only_touched_days_and_is_idempotent(spark, scratch):
    import os

    from dockcast.plans.series_reports import refresh_gold_dates, write_gold

    day1, day2 = datetime(2024, 3, 1, 8, 1), datetime(2024, 3, 2, 8, 1)
    old = spark.createDataFrame([(1, day1, 5, True), (1, day2, 6, True)], SCHEMA)
    new = spark.createDataFrame([(1, datetime(2024, 3, 2, 8, 0, 30), 9, True)], SCHEMA)
    path = os.path.join(scratch, "gold")
    write_gold(series.gold_from_readings(old), path)
    untouched = sorted(os.listdir(os.path.join(path, "day=2024-03-01")))
    both = old.unionByName(new)
    first = sorted(tuple(r) for r in refresh_gold_dates(spark, both, new, path).collect())
    again = sorted(tuple(r) for r in refresh_gold_dates(spark, both, new, path).collect())
    assert first == again == sorted(tuple(r) for r in series.gold_from_readings(both).collect())
    assert (1, datetime(2024, 3, 2, 8, 0), 9) in first
    assert sorted(os.listdir(os.path.join(path, "day=2024-03-01"))) == untouched
