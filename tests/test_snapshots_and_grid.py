"""Flattening a snapshot document, the forecast grid and stamped predictions."""

import json
import os
from datetime import datetime, timezone

from pyspark.sql import functions as F

from dockcast.operators import snapshots
from dockcast.operators.forecast import stamp_predictions
from dockcast.plans.registry_jobs import grid_for
from dockcast.sources.snapshots import read_json_documents

UTC = timezone.utc


def test_flatten_a_landed_document(spark, scratch):
    # A made-up document: the first city holds two docked stations, a loose bike and a place with null spot;
    # a second city and a second country must be ignored.
    places = [
        {"number": 4101, "bikes": 7, "spot": True, "bike": False, "maintenance": False,
         "name": "0507-Lindenhof Süd", "lat": 51.2044, "lng": 3.7718},
        {"number": 4102, "bikes": 15, "spot": True, "bike": False, "maintenance": False,
         "name": "0911-Quay North", "lat": 51.1893, "lng": 3.8025},
        {"number": 900001, "bikes": 1, "spot": False, "bike": True, "name": "BIKE 900001"},
        {"number": 4103, "bikes": 3, "spot": None},
    ]
    doc = {"countries": [{"cities": [{"places": places}, {"places": [{"number": 1, "spot": True}]}]},
                         {"cities": [{"places": [{"number": 2, "spot": True}]}]}]}
    folder = f"{scratch}/landing"
    os.makedirs(folder)
    with open(f"{folder}/2024-02-19T17:30:00Z.json", "w", encoding="utf-8") as fh:
        json.dump(doc, fh, ensure_ascii=False)
    bronze = read_json_documents(spark, folder, datetime(2024, 3, 14, tzinfo=UTC))
    flat = snapshots.flatten_snapshots(bronze)
    assert [f.name for f in flat.schema.fields] == [
        "ts", "station_id", "bikes", "maintenance", "station_name", "lat", "lng"]
    assert [f.dataType.simpleString() for f in flat.schema.fields] == [
        "timestamp", "bigint", "bigint", "boolean", "string", "double", "double"]
    assert sorted(tuple(r) for r in flat.collect()) == [
        (datetime(2024, 2, 19, 17, 30), 4101, 7, False, "0507-Lindenhof Süd", 51.2044, 3.7718),
        (datetime(2024, 2, 19, 17, 30), 4102, 15, False, "0911-Quay North", 51.1893, 3.8025)]


def test_grid_has_144_ten_minute_slots_from_the_floored_time(spark):
    stations = spark.createDataFrame([(1,), (2,)], "station_id bigint")
    for now, first, last in [
        (datetime(2024, 2, 28, 23, 59, 59, tzinfo=UTC), datetime(2024, 2, 28, 23, 50), datetime(2024, 2, 29, 23, 40)),
        (datetime(2024, 6, 1, 6, 10, tzinfo=UTC), datetime(2024, 6, 1, 6, 10), datetime(2024, 6, 2, 6, 0)),
    ]:
        ts = sorted(r["ts"] for r in grid_for(stations, now).where(F.col("station_id") == 1).collect())
        assert len(ts) == 144 and ts[0] == first and ts[-1] == last
        assert all((b - a).total_seconds() == 600 for a, b in zip(ts, ts[1:]))
        assert grid_for(stations, now).count() == 288


def test_predictions_are_stamped_with_their_champion_and_scoring_time(spark):
    scored = spark.createDataFrame([(5, datetime(2024, 5, 2, 8, 0), 3.25), (5, datetime(2024, 5, 2, 8, 10), -0.5),
                                    (6, datetime(2024, 5, 2, 8, 0), 11.0)], "station_id bigint, ts timestamp, bikes double")
    holders = spark.createDataFrame([(5, "12"), (6, "3")], "station_id bigint, version string")
    stamped = stamp_predictions(scored, holders, datetime(2024, 5, 2, 8, 4, 30, tzinfo=UTC))
    rows = {(r["station_id"], r["ts"].minute): r for r in stamped.collect()}
    assert len(rows) == 3
    assert {k: (r["bikes"], r["model_version"]) for k, r in rows.items()} == {
        (5, 0): (3.25, "12"), (5, 10): (-0.5, "12"), (6, 0): (11.0, "3")}
    assert {r["prediction_date"] for r in rows.values()} == {datetime(2024, 5, 2, 8, 4, 30)}


def test_quarantine_reasons_in_order(spark):
    # Made-up documents, one per failed check, plus one that passes.
    place = ("struct<number:bigint,bikes:bigint,maintenance:boolean,name:string,lat:double,lng:double,"
             "spot:boolean,bike:boolean>")
    schema = (f"countries array<struct<cities:array<struct<places:array<{place}>>>>>, filename string, "
              "ingestion_time timestamp")
    t = datetime(2024, 3, 14)
    good = "2024-03-13T02-50-00Z.json"
    docked = [{"places": [{"number": 1, "bikes": 2, "spot": True, "bike": False}]}]
    rows = [
        ([{"cities": docked}], "latest.json", t),
        (None, good, t),
        ([], good, t),
        ([{"cities": []}], good, t),
        ([{"cities": None}], good, t),
        ([{"cities": [{"places": []}]}], good, t),
        ([{"cities": [{"places": [{"number": 1, "bikes": 2, "spot": False}, None]}]}], good, t),
        ([{"cities": docked}], good, t),
    ]
    bronze = spark.createDataFrame(rows, schema)
    reasons = [r["reason"] for r in snapshots.quarantine(bronze).collect()]
    assert sorted(reasons) == sorted(["bad_filename", "null_document", "no_country", "no_city", "no_city",
                                      "no_places", "no_stations"])
    assert snapshots.flatten_snapshots(bronze).count() == 1


def test_bikes_and_their_types_survive_landing(spark, scratch):
    # A made-up document with the fields that only raw documents keep.
    place = {"number": 41, "special_racks": 2, "bike_types": {"9": 1, "undefined": 3},
             "bike_list": [{"number": "70012", "bike_type": 9, "lock_types": ["frame"], "active": True}]}
    os.makedirs(f"{scratch}/raw")
    with open(f"{scratch}/raw/2024-02-05T06-07-00Z.json", "w") as fh:
        json.dump({"countries": [{"currency": "XTS", "cities": [{"break": False, "places": [place]}]}]}, fh)
    country = read_json_documents(spark, f"{scratch}/raw").first()["countries"][0]
    city = country["cities"][0]
    landed = city["places"][0]
    assert (country["currency"], city["break"], landed["special_racks"]) == ("XTS", False, 2)
    assert landed["bike_types"] == {"9": 1, "undefined": 3}
    bike = landed["bike_list"][0]
    assert (bike["number"], bike["bike_type"], bike["lock_types"], bike["active"]) == ("70012", 9, ["frame"], True)


def test_more_sightings_of_bikes_are_dealt_over_more_tasks(spark, monkeypatch):
    places = "array(named_struct('number', 1L, 'spot', true, 'bike_numbers', array('a', 'b', 'c')))"
    countries = f"array(named_struct('cities', array(named_struct('places', {places})))) AS countries"
    bronze = spark.range(10).selectExpr(countries, "concat('2024-03-01T00-0', id, '-00Z.json') AS filename")
    monkeypatch.setattr(snapshots, "SIGHTINGS_PER_TASK", 2)
    sightings = snapshots.bike_sightings(bronze)
    assert sightings.count() == 30 and sightings.rdd.getNumPartitions() == 15
