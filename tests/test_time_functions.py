"""File-name event time, slot flooring, training cutoff and grid start."""

from datetime import datetime, timedelta, timezone

from pyspark.sql import functions as F

from dockcast.functions.time import (filename_form, filename_timestamp, floor_to_slot, grid_start,
                                     parse_train_cutoff)

UTC = timezone.utc


def test_names_give_back_the_time_they_were_made_from(spark):
    times = [datetime(2023, 12, 31, 23, 59, 59), datetime(2024, 2, 29), datetime(2024, 10, 27, 1, 30, 7)]
    forms = {"dash": "%Y-%m-%dT%H-%M-%SZ.json", "colon": "%Y-%m-%dT%H:%M:%SZ.json"}
    good = {t.strftime(pattern): (t, form) for t in times for form, pattern in forms.items()}
    name = next(iter(good))
    bad = [None, "", "latest.json", name.lower(), name + ".bak", name + "\n", " " + name, name.replace("-12-", "-13-"),
           "2023-02-29T00-00-00Z.json", "20231231_2359.json"]
    df = spark.createDataFrame([(n,) for n in [*good, *bad]], "filename string")
    found = df.select("filename", filename_timestamp(F.col("filename")), filename_form(F.col("filename"))).collect()
    assert {r[0]: (r[1], r[2]) for r in found} == good | {n: (None, None) for n in bad}


def test_slots_begin_at_multiples_of_their_width(spark):
    """Every microsecond next to the ends of slots, across midnight, a leap day and the epoch."""
    starts = [datetime(1969, 12, 31, 23, 50), datetime(1970, 1, 1), datetime(2024, 2, 29, 23, 50), datetime(2024, 3, 1)]
    rows = [(start, start + timedelta(microseconds=m)) for start in starts for m in (0, 1, 299_999_999, 599_999_999)]
    df = spark.createDataFrame(rows, "start timestamp, t timestamp")
    assert df.where(floor_to_slot(F.col("t")) != F.col("start")).isEmpty()


def test_cutoff_parsing_and_fallback():
    now = datetime(2024, 5, 20, 7, 45, tzinfo=UTC)
    assert parse_train_cutoff("2024-05-01T06:15:00", now) == datetime(2024, 5, 1, 6, 15, tzinfo=UTC)
    assert parse_train_cutoff("2024-05-01T08:15:00+02:00", now) == datetime(2024, 5, 1, 6, 15, tzinfo=UTC)
    for unusable in ("", "yesterday"):
        assert parse_train_cutoff(unusable, now) == datetime(2024, 5, 6, 7, 45, tzinfo=UTC)


def test_grid_start_floors_to_ten_minutes():
    assert grid_start(datetime(2024, 2, 29, 23, 59, 59, tzinfo=UTC)) == datetime(2024, 2, 29, 23, 50, tzinfo=UTC)
    assert grid_start(datetime(2024, 7, 4, 9, 10, tzinfo=UTC)) == datetime(2024, 7, 4, 9, 10, tzinfo=UTC)
