"""Model selection reports and jobs over the registry tables.

The registry is three Parquet tables (runs, versions, aliases). Jobs that
change it work on a copy under the shared folder, so the tables they were
given stay as they are.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockcast import settings
from dockcast.functions.time import grid_start, parse_train_cutoff
from dockcast.operators import registry, series
from dockcast.operators.tables import create_if_absent, overwrite_table, table_exists
from dockcast.plans.series_reports import READING_COLUMNS, gold
from dockcast.session import ensure_checkpoint_dir, new_work_dir, use_utc
from dockcast.sources.tables import read_table


@dataclass
class Registry:
    """Locations of the three registry tables."""

    runs: str
    versions: str
    aliases: str

    @classmethod
    def copy_of(cls, spark: SparkSession, data_dir: str, work_dir: str | None = None) -> "Registry":
        """A writable registry that starts as a copy of the tables of ``data_dir``.

        A registry that ``work_dir`` already holds from an earlier run is
        continued, not replaced.
        """
        work = work_dir or new_work_dir(spark, "registry")
        reg = cls(f"{work}/model_runs", f"{work}/model_versions", f"{work}/model_aliases")
        for name, path in (("model_runs", reg.runs), ("model_versions", reg.versions),
                           ("model_aliases", reg.aliases)):
            if not table_exists(spark, f"{path}/_SUCCESS"):
                read_table(spark, data_dir, name).write.mode("overwrite").parquet(path)
        return reg

    @classmethod
    def in_folder(cls, spark: SparkSession, folder: str) -> "Registry":
        """The registry kept in ``folder``, created empty if there is none."""
        reg = cls(*(f"{folder}/{name}" for name in registry.SCHEMAS))
        for path, schema in zip((reg.runs, reg.versions, reg.aliases), registry.SCHEMAS.values()):
            create_if_absent(spark, spark.createDataFrame([], schema), path)
        return reg

    def read(self, spark: SparkSession) -> tuple[DataFrame, DataFrame, DataFrame]:
        return (spark.read.parquet(self.runs), spark.read.parquet(self.versions), spark.read.parquet(self.aliases))

    def append_runs(self, runs: DataFrame) -> None:
        """Record runs; those recorded before stay as they are, so a repeated job adds none twice."""
        known = runs.sparkSession.read.parquet(self.runs).select("run_id")
        runs.select(*registry.RUN_COLUMNS).join(known, "run_id", "left_anti").write.mode("append").parquet(self.runs)

    def append_versions(self, versions: DataFrame) -> None:
        versions.select(*registry.VERSION_COLUMNS).write.mode("append").parquet(self.versions)

    def replace(self, spark: SparkSession, path: str, table: DataFrame) -> DataFrame:
        """Overwrite one registry table with a frame computed from it (lineage cut first)."""
        ensure_checkpoint_dir(spark)
        return overwrite_table(table.checkpoint(eager=True), path)

    def upsert_aliases(self, spark: SparkSession, updates: DataFrame) -> DataFrame:
        aliases = spark.read.parquet(self.aliases).dropDuplicates(["station_id", "alias"])
        return self.replace(spark, self.aliases, registry.merge_rows(aliases, updates, ["station_id", "alias"]))


def _tables(spark: SparkSession, data_dir: str):
    use_utc(spark)
    return (read_table(spark, data_dir, "model_runs"), read_table(spark, data_dir, "model_versions"),
            read_table(spark, data_dir, "model_aliases"))


def latest_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each station's latest non-baseline run, the candidate for promotion."""
    runs, _, _ = _tables(spark, data_dir)
    return registry.latest_run(runs)


def latest_model_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each station's highest version by number and the next number to register."""
    _, versions, _ = _tables(spark, data_dir)
    return registry.latest_version(versions)


def baselines_to_train(spark: SparkSession, data_dir: str, force: bool = False) -> DataFrame:
    """Stations with data that still lack a Baseline (all of them with ``force``)."""
    use_utc(spark)
    rows = series.station_rows(read_table(spark, data_dir, "readings").select(*READING_COLUMNS))
    stations = registry.stations_with_data(rows.where(F.col("bikes").isNotNull()))
    return registry.stations_without_alias(stations, read_table(spark, data_dir, "model_aliases"),
                                           settings.BASELINE, force)


def challenger_gate(spark: SparkSession, data_dir: str, target: str = "prod") -> DataFrame:
    """The Challenger gate: may each station's latest run become Challenger?"""
    return registry.challenger_gate(*_tables(spark, data_dir), target=target)


def champion_gate(spark: SparkSession, data_dir: str, force: bool = False, now: datetime = settings.REPORT_NOW,
                  registry_dir: str | None = None) -> DataFrame:
    """The Champion gate with recorded scoring checks, applied to a copy of the registry.

    The Challenger's version is tagged with both checks and the Champion alias
    moves where the gate promotes; the decisions are returned.
    """
    use_utc(spark)
    reg = Registry.copy_of(spark, data_dir, registry_dir)
    runs, versions, aliases = reg.read(spark)
    ensure_checkpoint_dir(spark)
    gate = registry.champion_gate(runs, versions, aliases, force=force).checkpoint(eager=True)
    reg.replace(spark, reg.versions, registry.challenger_tags(gate, versions))
    reg.upsert_aliases(spark, registry.champion_moves(gate, now))
    return gate


def alias_state_after_gates(spark: SparkSession, data_dir: str, now: datetime = settings.REPORT_NOW,
                            registry_dir: str | None = None) -> DataFrame:
    """The alias table after the Champion gate, upserted on (station_id, alias)."""
    reg = Registry.copy_of(spark, data_dir, registry_dir)
    runs, versions, aliases = reg.read(spark)
    gate = registry.champion_gate(runs, versions, aliases, force=False)
    return reg.upsert_aliases(spark, registry.champion_moves(gate, now)).select(*registry.ALIAS_COLUMNS)


def promote(spark: SparkSession, reg: Registry, target: str = "prod",
            now: datetime | None = None, errors: DataFrame | None = None) -> DataFrame:
    """The promotion job: register passing latest runs as versions and move the Challenger alias.

    A passing run that is registered already gets the alias at its version;
    only the new versions are returned. ``errors`` (run_id, test_mae), measured
    on one common period, take the place of the recorded ones.
    """
    now = now or datetime.now(tz=settings.REPORT_NOW.tzinfo)
    runs, versions, aliases = reg.read(spark)
    ensure_checkpoint_dir(spark)
    compared = runs if errors is None else registry.with_errors(runs, errors)
    gate = registry.challenger_gate(compared, versions, aliases, target=target).checkpoint(eager=True)
    known = registry.registered(gate, versions).join(aliases.where(F.col("alias") == settings.CHALLENGER),
                                                     ["station_id", "version"], "left_anti").checkpoint(eager=True)
    new = registry.registrations(gate, versions).checkpoint(eager=True)
    stamp = F.lit(now).cast("timestamp")
    reg.append_versions(new.select("station_id", "version", "run_id", stamp.alias("created_at"),
                                   F.lit(None).cast("boolean").alias("metric_mae_passed"),
                                   F.lit(None).cast("boolean").alias("can_predict")))
    moved = new.select("station_id", "version").unionByName(known)
    reg.upsert_aliases(spark, moved.select("station_id", F.lit(settings.CHALLENGER).alias("alias"), "version",
                                           stamp.alias("set_at")))
    return new


def promote_challengers(spark: SparkSession, data_dir: str, now: datetime = settings.REPORT_NOW,
                        registry_dir: str | None = None) -> DataFrame:
    """The promotion job on a copy of the registry: new versions and Challenger aliases."""
    use_utc(spark)
    return promote(spark, Registry.copy_of(spark, data_dir, registry_dir), "prod", now)


def train_baselines(spark: SparkSession, gold_df: DataFrame, reg: Registry, cutoff: datetime,
                    now: datetime, force: bool = False) -> DataFrame:
    """Train a mean baseline for each station without one, record run, version and Baseline alias."""
    runs, versions, aliases = reg.read(spark)
    stations = registry.stations_without_alias(registry.stations_with_data(gold_df), aliases,
                                               settings.BASELINE, force)
    errors = series.mean_baseline_errors(gold_df.join(stations, "station_id", "left_semi"), cutoff)
    ensure_checkpoint_dir(spark)
    stamp = F.lit(now).cast("timestamp")
    run_id = registry.run_id_for(F.col("station_id"), "baseline", stamp)
    out = (errors.join(registry.next_versions(versions, errors), "station_id").withColumn("run_id", run_id)
           .select("station_id", "run_id", "version", "n_train", "n_test", "train_mean", "train_mae", "test_mae")
           .checkpoint(eager=True))
    reg.append_runs(out.select(
        "run_id", "station_id", F.lit("baseline").alias("kind"), stamp.alias("started_at"),
        F.lit(cutoff).cast("timestamp").alias("cutoff"), "train_mae",
        "test_mae", "n_train", "n_test", F.lit("FINISHED").alias("status"),
        F.concat(F.lit("runs:/"), "run_id", F.lit("/model")).alias("artifact")))
    reg.append_versions(out.select("station_id", "version", "run_id", stamp.alias("created_at"),
                                   F.lit(None).cast("boolean").alias("metric_mae_passed"),
                                   F.lit(None).cast("boolean").alias("can_predict")))
    reg.upsert_aliases(spark, out.select("station_id", F.lit(settings.BASELINE).alias("alias"), "version",
                                         stamp.alias("set_at")))
    return out


def train_baseline_models(spark: SparkSession, data_dir: str, now: datetime = settings.REPORT_NOW,
                          force: bool = False, registry_dir: str | None = None) -> DataFrame:
    """The baseline job on a copy of the registry: a mean model per station lacking one."""
    reg = Registry.copy_of(spark, data_dir, registry_dir)
    cutoff = parse_train_cutoff("", now=now)
    return train_baselines(spark, gold(spark, data_dir), reg, cutoff, now, force).drop("run_id")


def forecast_grid(spark: SparkSession, data_dir: str, now: datetime = settings.GRID_NOW,
                  slots: int = settings.HORIZON_SLOTS) -> DataFrame:
    """144 ten-minute slots from ``now`` floored, for every station with a Champion."""
    _, _, aliases = _tables(spark, data_dir)
    stations = registry.alias_rows(aliases, settings.CHAMPION).select("station_id").distinct()
    return grid_for(stations, now, slots)


def grid_for(stations: DataFrame, now: datetime, slots: int = settings.HORIZON_SLOTS) -> DataFrame:
    """The forecast grid of ``stations``: ``slots`` ten-minute slots from ``now`` floored."""
    start = grid_start(now)
    step = settings.SLOT_SECONDS
    seq = F.sequence(F.lit(start).cast("timestamp"),
                     F.lit(start).cast("timestamp") + F.make_interval(secs=F.lit(step * (slots - 1))),
                     F.make_interval(secs=F.lit(step)))
    return stations.select("station_id", F.explode(seq).alias("ts"))
