"""Gate truth tables and version arithmetic on a small made-up registry."""

from datetime import datetime

from dockcast.operators import registry
from dockcast.plans import registry_jobs

RUNS = "run_id string, station_id bigint, kind string, started_at timestamp, test_mae double, status string"
VERSIONS = "station_id bigint, version string, run_id string, can_predict boolean"
ALIASES = "station_id bigint, alias string, version string"
T0, T1 = datetime(2024, 3, 1), datetime(2024, 3, 2)


def _tables(spark, runs, versions, aliases):
    runs = [(*r, "FINISHED") for r in runs]
    return (spark.createDataFrame(runs, RUNS), spark.createDataFrame(versions, VERSIONS),
            spark.createDataFrame(aliases, ALIASES))


def test_challenger_gate_truth_table(spark):
    runs = [("b1", 1, "baseline", T0, 2.0), ("g1", 1, "gbt", T1, 1.0),
            ("b2", 2, "baseline", T0, 2.0), ("g2", 2, "gbt", T1, 2.0),
            ("b3", 3, "baseline", T0, 2.0), ("g3", 3, "gbt", T1, 3.0),
            ("g4", 4, "gbt", T1, 1.0),
            ("b5", 5, "baseline", T0, 2.0), ("g5b", 5, "gbt", T1, 9.0), ("g5a", 5, "seasonal", T1, 1.0)]
    versions = [(s, "1", f"b{s}", None) for s in (1, 2, 3, 5)]
    aliases = [(s, "Baseline", "1") for s in (1, 2, 3, 5)]
    t = _tables(spark, runs, versions, aliases)
    prod = {r["station_id"]: (r["run_id"], r["promoted"]) for r in registry.challenger_gate(*t).collect()}
    assert prod == {1: ("g1", True), 2: ("g2", True), 3: ("g3", False), 5: ("g5a", True)}
    dev = {r["station_id"]: r["promoted"] for r in registry.challenger_gate(*t, target="dev-x").collect()}
    assert dev == {1: True, 2: True, 3: True, 5: True}


def test_champion_gate_truth_table(spark):
    runs = [(f"c{s}", s, "gbt", T1, m) for s, m in ((1, 1.0), (2, 2.0), (3, 3.0), (4, 1.0), (5, 1.0))]
    runs += [(f"p{s}", s, "gbt", T0, 2.0) for s in (1, 2, 3, 5)]
    versions = [(s, "2", f"c{s}", s != 5) for s in (1, 2, 3, 4, 5)] + [(s, "1", f"p{s}", True) for s in (1, 2, 3, 5)]
    aliases = [(s, "Challenger", "2") for s in (1, 2, 3, 4, 5)] + [(s, "Champion", "1") for s in (1, 2, 3, 5)]
    aliases += [(6, "Champion", "1")]
    t = _tables(spark, runs, versions, aliases)
    got = {r["station_id"]: (r["metric_mae_passed"], r["can_predict"], r["promote"])
           for r in registry.champion_gate(*t).collect()}
    assert got == {1: (True, True, True), 2: (False, True, False), 3: (False, True, False),
                   4: (True, True, True), 5: (True, False, False)}
    forced = {r["station_id"]: r["promote"] for r in registry.champion_gate(*t, force=True).collect()}
    assert all(forced.values()) and 6 not in forced


def test_versions_compare_as_numbers(spark):
    versions = spark.createDataFrame([(1, "9", "a", None), (1, "10", "b", None), (2, "07", "c", None),
                                      (2, "7", "d", None), (3, "x", "e", None)], VERSIONS)
    got = {r["station_id"]: (r["version"], r["next_version"]) for r in registry.latest_version(versions).collect()}
    assert got == {1: ("10", "11"), 2: ("7", "8")}


def test_fresh_checks_take_precedence_over_recorded_flags(spark):
    runs = [(f"c{s}", s, "gbt", T1, 1.0) for s in (1, 2, 3)]
    versions = [(1, "1", "c1", True), (2, "1", "c2", False), (3, "1", "c3", None)]
    aliases = [(s, "Challenger", "1") for s in (1, 2, 3)]
    fresh = spark.createDataFrame([(1, False), (2, True)], "station_id bigint, can_predict boolean")
    got = {r["station_id"]: r["can_predict"] for r in
           registry.champion_gate(*_tables(spark, runs, versions, aliases), can_predict=fresh).collect()}
    assert got == {1: False, 2: True, 3: False}


def test_promotion_points_the_alias_at_a_run_registered_before(spark, data_root, scratch):
    data_dir, folder = f"{data_root}/sf0.01", f"{scratch}/registry"
    new = registry_jobs.promote_challengers(spark, data_dir, registry_dir=folder)
    runs, versions, aliases = (spark.read.parquet(f"{folder}/{name}") for name in ("model_runs", "model_versions", "model_aliases"))
    passing = registry.challenger_gate(runs, versions, aliases).where("promoted").select("station_id", "run_id")
    assert passing.count() > new.count()
    pointed = aliases.where("alias = 'Challenger'").join(versions, ["station_id", "version"]).select("station_id", "run_id")
    assert passing.exceptAll(pointed).isEmpty()
