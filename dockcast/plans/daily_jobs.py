"""The daily jobs over one set of tables: ingestion, training, inference, monitoring.

Each job reads what the others wrote, today or on earlier days, and continues
from it: training reads the gold table and the registry, inference the stored
models of the Champions, monitoring gold and predictions. All stations go
through every job at once.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockcast import settings
from dockcast.functions.time import parse_train_cutoff
from dockcast.operators import forecast, registry, series
from dockcast.operators.features import with_calendar_features
from dockcast.operators.tables import create_if_absent
from dockcast.plans.model_jobs import report_missing, train_and_record, validate
from dockcast.plans.monitoring_reports import PREDICTION_COLUMNS, upsert_predictions, write_monitoring
from dockcast.plans.registry_jobs import Registry, grid_for, promote, train_baselines
from dockcast.plans.series_reports import READING_COLUMNS, write_gold
from dockcast.session import ensure_checkpoint_dir, new_work_dir, use_utc
from dockcast.sources.tables import read_table

GOLD_COLUMNS = ["station_id", "ts", "bikes"]
# Days of the packaged three-day run.
RUNS = tuple(datetime(2024, 3, day, tzinfo=timezone.utc) for day in (29, 30, 31))


@dataclass(frozen=True)
class JobTables:
    """The tables that the daily jobs share, all in the folder ``root``."""

    root: str

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"

    def gold(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(self.path("gold")).select(*GOLD_COLUMNS)

    def predictions(self, spark: SparkSession) -> DataFrame:
        """The predictions table, created empty if no forecast was stored yet."""
        empty = spark.createDataFrame([], "station_id bigint, ts timestamp, bikes double, model_version string, "
                                          "prediction_date timestamp, slot_date date")
        create_if_absent(spark, empty, self.path("predictions"), ["slot_date"])
        return spark.read.schema(empty.schema).parquet(self.path("predictions")).select(*PREDICTION_COLUMNS)

    def registry(self, spark: SparkSession) -> Registry:
        return Registry.in_folder(spark, self.path("registry"))


def ingest_readings(spark: SparkSession, readings: DataFrame, tables: JobTables, now: datetime | None = None) -> DataFrame:
    """Rebuild gold from the readings that arrived before ``now`` (all of them without it)."""
    use_utc(spark)
    arrived = readings if now is None else readings.where(F.col("ingestion_time") < F.lit(now))
    return write_gold(series.gold_from_readings(arrived.select(*READING_COLUMNS)), tables.path("gold"))


def contender_errors(featured: DataFrame, reg: Registry, models: DataFrame) -> DataFrame:
    """Error of every alias holder's and every latest run's stored model on the held-out rows: run_id, test_mae, can_predict.

    Recorded errors come from the test period of their own day. These are
    comparable, because all models are measured on the same rows. The same
    pass checks that each model scores all of its station's rows.
    """
    runs, versions, aliases = reg.read(featured.sparkSession)
    held = (aliases.join(versions.dropDuplicates(["station_id", "version"]), ["station_id", "version"]).select("station_id", "run_id"))
    contenders = held.unionByName(registry.latest_run(runs).select("station_id", "run_id")).distinct()
    stored = models.select("run_id", "model").join(contenders, "run_id").dropDuplicates(["run_id", "station_id"])
    return forecast.stored_errors(featured, stored, ~F.col("is_train"))


def train(spark: SparkSession, calendar: DataFrame, tables: JobTables, now: datetime, cutoff_text: str = "",
          stations: Sequence[int] | None = None, target: str = "prod", force_promotion: bool = False,
          force_baseline: bool = False) -> DataFrame:
    """Train each station with rows up to the cutoff, then let both gates decide; returns the Champion gate's decisions.

    Missing baselines are trained first (all of them with ``force_baseline``).
    The gates compare errors on the held-out rows of this run, and every new
    Challenger's stored model has to score all of gold.
    """
    use_utc(spark)
    ensure_checkpoint_dir(spark)
    cutoff = parse_train_cutoff(cutoff_text, now=now)
    gold = tables.gold(spark)
    if stations is not None:
        gold = gold.where(F.col("station_id").isin(*stations))
    # Only the short list of stations is kept; the steps below read the stored gold table itself.
    trainable = gold.where(F.col("ts") <= F.lit(cutoff)).select("station_id").distinct().checkpoint(eager=True)
    gold = gold.join(F.broadcast(trainable), "station_id", "left_semi")
    reg, models_path = tables.registry(spark), tables.path("models")
    baselines = train_baselines(spark, gold, reg, cutoff, now, force_baseline)
    forecast.constant_models(baselines.select("run_id", "station_id", "train_mean")).write.mode("append").parquet(models_path)
    featured = with_calendar_features(gold, calendar).withColumn("is_train", F.col("ts") <= F.lit(cutoff))
    train_and_record(spark, featured, reg, models_path, now, cutoff)
    models = spark.read.parquet(models_path)
    errors = contender_errors(featured, reg, models).checkpoint(eager=True)
    promote(spark, reg, target, now, errors)
    _, versions, aliases = reg.read(spark)
    challengers = (registry.alias_rows(aliases, settings.CHALLENGER).join(trainable, "station_id", "left_semi")
                   .join(versions.select("station_id", "version", "run_id"), ["station_id", "version"]))
    # A Challenger is an earlier alias holder or a latest run, so its model has been checked above, if it is stored.
    checked = (challengers.join(errors.select("run_id", "can_predict"), "run_id", "left")
               .select("station_id", F.coalesce("can_predict", F.lit(False)).alias("can_predict")))
    return validate(spark, reg, checked, now, force_promotion, errors, trainable)


def score(spark: SparkSession, calendar: DataFrame, tables: JobTables, now: datetime) -> DataFrame:
    """Forecast 24 hours from ``now`` with every Champion's stored model; returns the Champions that have none."""
    use_utc(spark)
    ensure_checkpoint_dir(spark)
    _, versions, aliases = tables.registry(spark).read(spark)
    models = spark.read.parquet(tables.path("models")).dropDuplicates(["run_id"]).select("run_id", "model")
    holders = (registry.alias_rows(aliases, settings.CHAMPION).select("station_id", "version")
               .join(versions.dropDuplicates(["station_id", "version"]).select("station_id", "version", "run_id"),
                     ["station_id", "version"], "left").join(models, "run_id", "left").checkpoint(eager=True))
    grid = grid_for(registry.alias_rows(aliases, settings.CHAMPION), now)
    known = holders.where(F.col("model").isNotNull())
    scored = forecast.score_boosted(with_calendar_features(grid, calendar), known)
    tables.predictions(spark)
    upsert_predictions(spark, forecast.stamp_predictions(scored, known, now), tables.path("predictions"))
    missing = holders.where(F.col("model").isNull()).select("station_id", "version")
    report_missing(missing)
    return missing


def monitor(spark: SparkSession, tables: JobTables) -> DataFrame:
    """Join gold to the predictions table and write the next version of the monitoring table."""
    use_utc(spark)
    return write_monitoring(spark, tables.gold(spark), tables.predictions(spark), tables.path("monitoring"))


def run_day(spark: SparkSession, readings: DataFrame, calendar: DataFrame, tables: JobTables, now: datetime,
            **training: object) -> DataFrame:
    """All four jobs of one day in order."""
    ingest_readings(spark, readings, tables, now)
    train(spark, calendar, tables, now, **training)
    score(spark, calendar, tables, now)
    return monitor(spark, tables)


def daily_cycle(spark: SparkSession, data_dir: str, runs: Sequence[datetime] = RUNS, table_dir: str | None = None,
                target: str = "development", force_promotion: bool = True) -> DataFrame:
    """Run the jobs on successive days from empty tables, then join the forecasts to what really happened.

    Returns every gold row with the forecast of its slot, if there was one.
    """
    tables = JobTables(table_dir or new_work_dir(spark, "daily"))
    readings, calendar = read_table(spark, data_dir, "readings"), read_table(spark, data_dir, "holiday_calendar")
    for now in sorted(runs):
        run_day(spark, readings, calendar, tables, now, target=target, force_promotion=force_promotion)
    ingest_readings(spark, readings, tables)
    return monitor(spark, tables).select("station_id", "ts", "bikes", "prediction", "model_version", "prediction_date")
