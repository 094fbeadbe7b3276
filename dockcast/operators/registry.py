"""Model registry decisions as joins over three plain tables.

runs(run_id, station_id, kind, started_at, ..., test_mae), versions(station_id,
version, run_id, ..., can_predict) and aliases(station_id, alias, version,
set_at). Every decision is made for all stations at once; one station is a
filter. Versions are numeric text and compare as numbers.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockcast import settings

RUN_COLUMNS = ["run_id", "station_id", "kind", "started_at", "cutoff", "train_mae", "test_mae",
               "n_train", "n_test", "status", "artifact"]
SCHEMAS = {
    "model_runs": "run_id string, station_id bigint, kind string, started_at timestamp, cutoff timestamp, train_mae double, "
                  "test_mae double, n_train bigint, n_test bigint, status string, artifact string",
    "model_versions": "station_id bigint, version string, run_id string, created_at timestamp, metric_mae_passed boolean, "
                      "can_predict boolean",
    "model_aliases": "station_id bigint, alias string, version string, set_at timestamp",
}
VERSION_COLUMNS = ["station_id", "version", "run_id", "created_at", "metric_mae_passed", "can_predict"]
ALIAS_COLUMNS = ["station_id", "alias", "version", "set_at"]


def _neg_micros(ts: Column) -> Column:
    return -F.unix_micros(ts)


def latest_run(runs: DataFrame) -> DataFrame:
    """Per station, the non-baseline run started last; ties go to the smallest run_id."""
    best = F.min(F.struct(_neg_micros(F.col("started_at")).alias("k"), "run_id", "kind", "started_at",
                          "status", "test_mae")).alias("_r")
    return (runs.where(F.col("kind") != F.lit("baseline")).groupBy("station_id").agg(best)
            .select("station_id", *[F.col(f"_r.{c}").alias(c) for c in
                                    ["run_id", "kind", "started_at", "status", "test_mae"]]))


def version_number(version: Column) -> Column:
    """The numeric value of a version text, or null when it is not a non-negative integer."""
    t = F.trim(version)
    return F.when(t.rlike(r"^[0-9]+$"), t.try_cast("decimal(38,0)"))


def latest_version(versions: DataFrame) -> DataFrame:
    """Per station, the highest version by number, as stored, and the next number as text.

    Equal numbers written differently go to the shorter text.
    """
    num = version_number(F.col("version"))
    best = F.min(F.struct((-num).alias("neg"), F.length("version").alias("len"), F.col("version"))).alias("_v")
    return (versions.where(num.isNotNull()).groupBy("station_id").agg(best)
            .select("station_id", F.col("_v.version").alias("version"),
                    (-F.col("_v.neg") + F.lit(1)).cast("decimal(38,0)").cast("string").alias("next_version")))


def next_versions(versions: DataFrame, stations: DataFrame) -> DataFrame:
    """The version number each station in ``stations`` registers next: '1' when it has none."""
    latest = latest_version(versions).select("station_id", "next_version")
    return (stations.select("station_id").join(latest, "station_id", "left")
            .select("station_id", F.coalesce("next_version", F.lit("1")).alias("version")))


def stations_with_data(gold_or_rows: DataFrame) -> DataFrame:
    """Distinct known station ids of a frame."""
    return gold_or_rows.select("station_id").where(F.col("station_id").isNotNull()).distinct()


def alias_rows(aliases: DataFrame, alias: str) -> DataFrame:
    """One row per station holding ``alias`` (copies of a row count once)."""
    return aliases.where(F.col("alias") == F.lit(alias)).dropDuplicates(["station_id", "alias"])


def stations_without_alias(stations: DataFrame, aliases: DataFrame, alias: str = settings.BASELINE,
                           force: bool = False) -> DataFrame:
    """Stations lacking ``alias``; with ``force`` every station is listed."""
    if force:
        return stations
    return stations.join(alias_rows(aliases, alias).select("station_id"), "station_id", "left_anti")


def alias_metrics(aliases: DataFrame, versions: DataFrame, runs: DataFrame, alias: str, prefix: str) -> DataFrame:
    """station_id, <prefix>_version, <prefix>_mae (test_mae of the run behind the version), <prefix>_can_predict."""
    v = versions.dropDuplicates(["station_id", "version"]).select(
        "station_id", "version", "run_id", "can_predict")
    r = runs.select("run_id", "test_mae")
    return (alias_rows(aliases, alias).select("station_id", "version")
            .join(v, ["station_id", "version"], "left").join(r, "run_id", "left")
            .select("station_id", F.col("version").alias(f"{prefix}_version"),
                    F.col("test_mae").alias(f"{prefix}_mae"), F.col("can_predict").alias(f"{prefix}_can_predict")))


def challenger_gate(runs: DataFrame, versions: DataFrame, aliases: DataFrame, target: str = "prod") -> DataFrame:
    """May the latest run become Challenger? Its test error must not exceed the Baseline's.

    A tie passes. A development target passes every station that has a
    Baseline; stations without one get no row at all.
    """
    latest = latest_run(runs).select("station_id", "run_id", "test_mae")
    base = alias_metrics(aliases, versions, runs, settings.BASELINE, "baseline").drop("baseline_can_predict")
    dev = F.lit(target.startswith("dev"))
    passed = F.coalesce(F.col("test_mae") <= F.col("baseline_mae"), F.lit(False))
    return latest.join(base, "station_id").select(
        "station_id", "run_id", "test_mae", "baseline_version", "baseline_mae", (passed | dev).alias("promoted"))


def champion_gate(runs: DataFrame, versions: DataFrame, aliases: DataFrame, force: bool = False,
                  can_predict: DataFrame | None = None) -> DataFrame:
    """Does the Challenger replace the Champion? Strictly lower error and able to predict, or forced.

    Without a Champion the error check passes. ``can_predict`` (station_id,
    can_predict) gives fresh scoring checks that take precedence over the flag
    recorded on the Challenger's version; missing flags read as false.
    """
    ch = alias_metrics(aliases, versions, runs, settings.CHALLENGER, "challenger")
    cp = alias_metrics(aliases, versions, runs, settings.CHAMPION, "champion").drop("champion_can_predict")
    out = ch.join(cp, "station_id", "left")
    if can_predict is not None:
        out = out.join(can_predict.select("station_id", F.col("can_predict").alias("_fresh")), "station_id", "left")
        flag = F.coalesce(F.col("_fresh"), F.col("challenger_can_predict"), F.lit(False))
    else:
        flag = F.coalesce(F.col("challenger_can_predict"), F.lit(False))
    passed = F.when(F.col("champion_version").isNull(), F.lit(True)).otherwise(
        F.coalesce(F.col("challenger_mae") < F.col("champion_mae"), F.lit(False)))
    return out.select(
        "station_id", "challenger_version", "champion_version", "challenger_mae", "champion_mae",
        passed.alias("metric_mae_passed"), flag.alias("can_predict"),
        ((passed & flag) | F.lit(force)).alias("promote"))


def merge_rows(target: DataFrame, updates: DataFrame, keys: list[str]) -> DataFrame:
    """Upsert as a relation: rows of ``updates`` replace target rows with the same key."""
    cols = target.columns
    return target.join(updates.select(*keys), keys, "left_anti").unionByName(updates.select(*cols))


def champion_moves(gate: DataFrame, now: datetime) -> DataFrame:
    """New Champion alias rows for the stations the gate promotes."""
    return gate.where(F.col("promote")).select(
        "station_id", F.lit(settings.CHAMPION).alias("alias"), F.col("challenger_version").alias("version"),
        F.lit(now).cast("timestamp").alias("set_at"))


def challenger_tags(gate: DataFrame, versions: DataFrame) -> DataFrame:
    """The versions table with the Challengers' metric_mae_passed and can_predict recorded."""
    tags = gate.select("station_id", F.col("challenger_version").alias("version"),
                       F.col("metric_mae_passed").alias("_passed"), F.col("can_predict").alias("_can"))
    v = versions.join(tags, ["station_id", "version"], "left")
    return v.select(
        "station_id", "version", "run_id", "created_at",
        F.when(F.col("_passed").isNotNull(), F.col("_passed")).otherwise(F.col("metric_mae_passed"))
        .alias("metric_mae_passed"),
        F.when(F.col("_can").isNotNull(), F.col("_can")).otherwise(F.col("can_predict")).alias("can_predict"))


def registrations(gate: DataFrame, versions: DataFrame) -> DataFrame:
    """New versions for runs the Challenger gate promotes that are not registered yet."""
    promoted = gate.where(F.col("promoted")).select("station_id", "run_id")
    fresh = promoted.join(versions.select("station_id", "run_id").distinct(), ["station_id", "run_id"], "left_anti")
    return fresh.join(next_versions(versions, fresh), "station_id").select("station_id", "run_id", "version")


def registered(gate: DataFrame, versions: DataFrame) -> DataFrame:
    """The highest version of each run that the Challenger gate promotes and that has one: station_id, version."""
    return (gate.where(F.col("promoted")).select("station_id", "run_id").join(versions, ["station_id", "run_id"])
            .groupBy("station_id").agg(F.max_by("version", F.col("version").cast("bigint")).alias("version")))


def with_errors(runs: DataFrame, errors: DataFrame) -> DataFrame:
    """Runs with the test errors of ``errors`` (run_id, test_mae) in place of those recorded, null where it has none."""
    return runs.drop("test_mae").join(errors.select("run_id", "test_mae"), "run_id", "left")


def run_id_for(station_id: Column, kind: str, started_at: Column) -> Column:
    """A deterministic 16-hex-digit run id from station, kind and start time."""
    h = F.xxhash64(station_id, F.lit(kind), started_at)
    return F.lpad(F.lower(F.hex(h)), 16, "0")
