"""Training, scoring and validation jobs for every station at once.

Models are trained per station on the gold series with calendar features,
evaluated on the held-out period and stored as bytes in a models table keyed
by run id, next to the registry's runs table, so later jobs can score them.
"""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.ml import Pipeline
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockcast import settings
from dockcast.functions.time import parse_train_cutoff
from dockcast.operators import forecast, registry, series
from dockcast.operators.boosting import BoostParams
from dockcast.operators.features import FEATURES, with_calendar_features
from dockcast.operators.tables import create_if_absent
from dockcast.plans.monitoring_reports import PREDICTION_COLUMNS, upsert_predictions
from dockcast.plans.registry_jobs import Registry, grid_for, promote, train_baselines
from dockcast.plans.series_reports import gold
from dockcast.session import ensure_checkpoint_dir, new_work_dir, use_utc
from dockcast.sources.tables import read_table

log = logging.getLogger(__name__)

# Default time the grouped forecast predicts.
FORECAST_TARGET = datetime(2024, 4, 1, 12, 0, tzinfo=settings.REPORT_NOW.tzinfo)
# Rows of the pooled model's training table that one task reads.
ROWS_PER_TASK = 500_000
# Station the configured single-station training uses.
DEFAULT_STATION = 7100


def featured_gold(spark: SparkSession, data_dir: str, cutoff: datetime, gold_df: DataFrame | None = None,
                  test_end: datetime | None = None) -> DataFrame:
    """Gold rows with calendar features and ``is_train`` (slot at or before the cutoff).

    Rows after ``test_end``, when given, are left out of the held-out period.
    """
    g = series.held_out_until(gold_df if gold_df is not None else gold(spark, data_dir), test_end)
    cal = read_table(spark, data_dir, "holiday_calendar")
    return with_calendar_features(g, cal).withColumn("is_train", F.col("ts") <= F.lit(cutoff))


def run_rows(trained: DataFrame, kind: str, started: datetime, cutoff: datetime) -> DataFrame:
    """Rows of the runs table for models trained in one job."""
    stamp = F.lit(started).cast("timestamp")
    run_id = registry.run_id_for(F.col("station_id"), kind, stamp)
    return trained.select(
        run_id.alias("run_id"), "station_id", F.lit(kind).alias("kind"), stamp.alias("started_at"),
        F.lit(cutoff).cast("timestamp").alias("cutoff"), "train_mae",
        "test_mae", "n_train", "n_test",
        F.when(F.col("test_mae").isNull(), F.lit("FAILED")).otherwise(F.lit("FINISHED")).alias("status"),
        F.concat(F.lit("runs:/"), run_id, F.lit("/model")).alias("artifact"))


def train_and_record(spark: SparkSession, featured: DataFrame, reg: Registry, models_path: str,
                     started: datetime, cutoff: datetime, params: BoostParams | None = None) -> DataFrame:
    """Train one boosted model per station, append its run and store the model for scoring."""
    ensure_checkpoint_dir(spark)
    trained = forecast.train_boosted(featured, params).checkpoint(eager=True)
    runs = run_rows(trained, "gbt", started, cutoff)
    reg.append_runs(runs)
    models = trained.join(runs.select("station_id", "run_id"), "station_id").select("run_id", "station_id", "model")
    models.write.mode("append").parquet(models_path)
    return trained


def train_boosted_models(spark: SparkSession, data_dir: str, now: datetime = settings.REPORT_NOW,
                         work_dir: str | None = None, test_end: datetime | None = None) -> DataFrame:
    """One boosted calendar-feature forecaster per station, with its errors; runs and models recorded."""
    work = work_dir or new_work_dir(spark, "training")
    cutoff = parse_train_cutoff("", now=now)
    reg = Registry.copy_of(spark, data_dir, f"{work}/registry")
    featured = featured_gold(spark, data_dir, cutoff, test_end=test_end)
    trained = train_and_record(spark, featured, reg, f"{work}/models", now, cutoff)
    return trained.select("station_id", "n_train", "n_test", "train_mae", "test_mae")


def train_single_station_model(spark: SparkSession, data_dir: str, station_id: int = DEFAULT_STATION,
                               now: datetime = settings.REPORT_NOW, work_dir: str | None = None) -> DataFrame:
    """The boosted forecaster for one station; an unknown station gives zero counts and null errors.

    The station filter is pushed below the slot aggregation into the scan.
    """
    work = work_dir or new_work_dir(spark, "training")
    cutoff = parse_train_cutoff("", now=now)
    g = gold(spark, data_dir).where(F.col("station_id") == F.lit(station_id))
    reg = Registry.copy_of(spark, data_dir, f"{work}/registry")
    trained = train_and_record(spark, featured_gold(spark, data_dir, cutoff, g), reg, f"{work}/models", now, cutoff)
    counts = series.split_counts(g, cutoff).select("station_id", "n_train", "n_test")
    one = spark.range(1).select(F.lit(station_id).cast("bigint").alias("station_id"))
    return one.join(counts, "station_id", "left").join(trained.drop("n_train", "n_test"), "station_id", "left").select(
        "station_id", F.coalesce("n_train", F.lit(0)).cast("bigint").alias("n_train"),
        F.coalesce("n_test", F.lit(0)).cast("bigint").alias("n_test"), "train_mae", "test_mae")


def train_pooled_boosted_model(spark: SparkSession, data_dir: str, now: datetime = settings.REPORT_NOW,
                               max_iter: int = 20, max_depth: int = 5) -> DataFrame:
    """A single MLlib boosted model over all stations, station as a categorical feature.

    The station's training mean is a numeric feature as well, so trees start
    from each station's level and spend their depth on the daily and weekly
    shape. Returns per-station errors on both splits.
    """
    cutoff = parse_train_cutoff("", now=now)
    featured = featured_gold(spark, data_dir, cutoff)
    means = featured.where("is_train").groupBy("station_id").agg(F.avg("bikes").alias("station_mean"))
    data = (featured.join(means, "station_id", "left")
            .withColumn("station_mean", F.coalesce("station_mean", F.lit(0.0)))
            .withColumn("station_key", F.col("station_id").cast("string"))
            .withColumn("label", F.col("bikes").cast("double")))
    n_stations, n_rows = data.agg(F.count_distinct("station_id"), F.count("*")).first()
    indexer = StringIndexer(inputCol="station_key", outputCol="station_index", handleInvalid="keep")
    assembler = VectorAssembler(inputCols=["station_index", "station_mean", *FEATURES], outputCol="features")
    gbt = GBTRegressor(featuresCol="features", labelCol="label", maxIter=max_iter, maxDepth=max_depth,
                       maxBins=max(32, n_stations + 2), seed=7)
    ensure_checkpoint_dir(spark)
    # Every boosting iteration passes over the training rows; spread them over all cores
    # (adaptive execution may have coalesced a small input into very few partitions), and over
    # more tasks as they grow, so that what one task reads stays bounded.
    parts = max(spark.sparkContext.defaultParallelism, 2, -(-n_rows // ROWS_PER_TASK))
    train = data.where("is_train").repartition(parts).checkpoint(eager=True)
    model = Pipeline(stages=[indexer, assembler, gbt]).fit(train)
    scored = model.transform(data).withColumn("err", F.abs(F.col("prediction") - F.col("label")))
    return scored.groupBy("station_id").agg(
        F.count_if("is_train").alias("n_train"), F.count_if(~F.col("is_train")).alias("n_test"),
        F.avg(F.when(F.col("is_train"), F.col("err"))).alias("train_mae"),
        F.avg(F.when(~F.col("is_train"), F.col("err"))).alias("test_mae"))


def grouped_station_forecast(spark: SparkSession, data_dir: str, targets: list[datetime] | None = None,
                             now: datetime = settings.REPORT_NOW, work_dir: str | None = None) -> DataFrame:
    """Trend-plus-seasonality forecast per station at the target times, with 80% intervals.

    Each station's fit is recorded as a run of kind 'seasonal'.
    """
    g = gold(spark, data_dir)
    out = forecast.seasonal_forecast(g, targets or [FORECAST_TARGET])
    ensure_checkpoint_dir(spark)
    out = out.checkpoint(eager=True)
    work = work_dir or new_work_dir(spark, "forecast")
    reg = Registry.copy_of(spark, data_dir, f"{work}/registry")
    stamp = F.lit(now).cast("timestamp")
    run_id = registry.run_id_for(F.col("station_id"), "seasonal", stamp)
    fitted = g.groupBy("station_id").agg(F.count("*").alias("n_train"))
    reg.append_runs(fitted.join(out, "station_id", "left_semi").select(
        run_id.alias("run_id"), "station_id", F.lit("seasonal").alias("kind"), stamp.alias("started_at"),
        F.lit(None).cast("timestamp").alias("cutoff"), F.lit(None).cast("double").alias("train_mae"),
        F.lit(None).cast("double").alias("test_mae"), "n_train",
        F.lit(0).cast("bigint").alias("n_test"), F.lit("FINISHED").alias("status"),
        F.concat(F.lit("runs:/"), run_id, F.lit("/model")).alias("artifact")))
    return out.orderBy("station_id", "ds")


def _alias_models(spark: SparkSession, data_dir: str, alias: str, now: datetime,
                  gold_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Stations holding ``alias`` with its version, and a stand-in model for each.

    The registry's artifacts are not stored with the tables, so each holder's
    model is the station's boosted calendar-feature model trained on gold up
    to the default cutoff.
    """
    aliases = read_table(spark, data_dir, "model_aliases")
    holders = registry.alias_rows(aliases, alias).select("station_id", "version")
    cutoff = parse_train_cutoff("", now=now)
    featured = featured_gold(spark, data_dir, cutoff, gold_df.join(holders.select("station_id"), "station_id",
                                                                   "left_semi"))
    return holders, forecast.train_boosted(featured)


def stored_alias_models(spark: SparkSession, data_dir: str, models_path: str, alias: str,
                        registry_dir: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Holders of ``alias`` and their stored models: alias -> version -> run -> model bytes.

    The registry tables come from ``registry_dir`` when given (as a job's
    registry copy), else from ``data_dir``.
    """
    if registry_dir:
        aliases = spark.read.parquet(f"{registry_dir}/model_aliases")
        versions = spark.read.parquet(f"{registry_dir}/model_versions")
    else:
        aliases = read_table(spark, data_dir, "model_aliases")
        versions = read_table(spark, data_dir, "model_versions")
    holders = registry.alias_rows(aliases, alias).select("station_id", "version")
    runs = versions.dropDuplicates(["station_id", "version"]).select("station_id", "version", "run_id")
    stored = spark.read.parquet(models_path).select("run_id", "model").dropDuplicates(["run_id"])
    models = holders.join(runs, ["station_id", "version"]).join(stored, "run_id").select("station_id", "model")
    return holders, models


def report_missing(missing: DataFrame, most: int = 20) -> None:
    """Log how many Champions have no stored model, and the first of them by name."""
    count = missing.count()
    if count:
        first = [r["station_id"] for r in missing.orderBy("station_id").limit(most).collect()]
        log.warning("%d Champions have no stored model of their own, first: %s", count, first)


def score_champions(spark: SparkSession, data_dir: str, now: datetime = settings.GRID_NOW,
                    table_dir: str | None = None, models_path: str | None = None,
                    registry_dir: str | None = None, trained_at: datetime = settings.REPORT_NOW) -> DataFrame:
    """Score the next 24 hours for every Champion and upsert them into the predictions table.

    With ``models_path`` (the models table a training run wrote) each
    Champion's stored model scores its grid. Champions without a stored model
    are stood in for by the station's boosted model, trained up to the default
    cutoff of a training run at ``trained_at``.
    """
    use_utc(spark)
    ensure_checkpoint_dir(spark)
    path = table_dir or new_work_dir(spark, "predictions")
    if models_path:
        holders, models = stored_alias_models(spark, data_dir, models_path, settings.CHAMPION, registry_dir)
        models = models.checkpoint(eager=True)
        missing = holders.select("station_id").join(models, "station_id", "left_anti")
        report_missing(missing)
        series_left = gold(spark, data_dir).join(missing, "station_id", "left_semi")
        cutoff = parse_train_cutoff("", now=trained_at)
        stand_ins = forecast.train_boosted(featured_gold(spark, data_dir, cutoff, series_left))
        models = models.unionByName(stand_ins.select("station_id", "model"))
    else:
        holders, models = _alias_models(spark, data_dir, settings.CHAMPION, trained_at, gold(spark, data_dir))
    models = models.checkpoint(eager=True)
    grid = grid_for(holders.select("station_id"), now)
    cal = read_table(spark, data_dir, "holiday_calendar")
    scored = forecast.score_boosted(with_calendar_features(grid, cal), models)
    written = forecast.stamp_predictions(scored, holders, now).checkpoint(eager=True)
    empty = written.limit(0).withColumn("slot_date", F.to_date("ts"))
    create_if_absent(spark, empty, path, ["slot_date"])
    n = written.count()
    if n:
        upsert_predictions(spark, written, path)
    log.info("predictions written: %d", n)
    return written.select(*PREDICTION_COLUMNS)


def can_predict_check(spark: SparkSession, data_dir: str, now: datetime = settings.REPORT_NOW,
                      models_path: str | None = None, registry_dir: str | None = None) -> DataFrame:
    """Per station with a Challenger: does its model score every gold row to a finite number?

    Stored models are used when ``models_path`` is given; a Challenger
    without a stored model cannot predict.
    """
    g = gold(spark, data_dir)
    if models_path:
        holders, models = stored_alias_models(spark, data_dir, models_path, settings.CHALLENGER, registry_dir)
    else:
        holders, models = _alias_models(spark, data_dir, settings.CHALLENGER, now, g)
    cutoff = parse_train_cutoff("", now=now)
    rows = featured_gold(spark, data_dir, cutoff, g.join(holders.select("station_id"), "station_id", "left_semi"))
    checked = forecast.prediction_check(rows, models)
    return holders.join(checked, "station_id", "left").select(
        "station_id", F.col("version").alias("challenger_version"),
        F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows"),
        F.coalesce("n_scored", F.lit(0)).cast("bigint").alias("n_scored"),
        F.coalesce("can_predict", F.lit(False)).alias("can_predict"))


def validate(spark: SparkSession, reg: Registry, can_predict: DataFrame | None, now: datetime,
             force: bool = False, errors: DataFrame | None = None, stations: DataFrame | None = None) -> DataFrame:
    """The Champion gate: tag the Challengers, move Champion where promoted.

    ``can_predict`` is a fresh scoring check per station; without one the
    flag recorded on the Challenger's version is used. ``errors`` (run_id,
    test_mae), measured on one common period, take the place of the recorded
    ones. Only ``stations`` are decided, when given.
    """
    runs, versions, aliases = reg.read(spark)
    ensure_checkpoint_dir(spark)
    compared = runs if errors is None else registry.with_errors(runs, errors)
    gate = registry.champion_gate(compared, versions, aliases, force=force, can_predict=can_predict)
    if stations is not None:
        gate = gate.join(stations.select("station_id").distinct(), "station_id", "left_semi")
    gate = gate.checkpoint(eager=True)
    reg.replace(spark, reg.versions, registry.challenger_tags(gate, versions))
    reg.upsert_aliases(spark, registry.champion_moves(gate, now))
    return gate


def validate_challengers(spark: SparkSession, data_dir: str, now: datetime = settings.REPORT_NOW,
                         force: bool = False, registry_dir: str | None = None,
                         models_path: str | None = None) -> DataFrame:
    """The validation job: scoring check, tags and Champion moves on a registry copy.

    With ``models_path`` the Challengers' stored models are checked, as
    :func:`can_predict_check` does.
    """
    reg = Registry.copy_of(spark, data_dir, registry_dir)
    checked = can_predict_check(spark, data_dir, now, models_path, registry_dir).select("station_id", "can_predict")
    return validate(spark, reg, checked, now, force)


def training_job(spark: SparkSession, data_dir: str, now: datetime = settings.REPORT_NOW,
                 target: str = "prod", force_promotion: bool = False, work_dir: str | None = None) -> DataFrame:
    """Baselines where missing, a boosted model per station, the Challenger gate, then the Champion gate.

    Returns the final alias table of the registry copy the job worked on.
    """
    work = work_dir or new_work_dir(spark, "training_job")
    cutoff = parse_train_cutoff("", now=now)
    reg = Registry.copy_of(spark, data_dir, f"{work}/registry")
    g = gold(spark, data_dir)
    ensure_checkpoint_dir(spark)
    g = g.checkpoint(eager=True)
    train_baselines(spark, g, reg, cutoff, now)
    featured = featured_gold(spark, data_dir, cutoff, g)
    trained = train_and_record(spark, featured, reg, f"{work}/models", now, cutoff)
    promoted = promote(spark, reg, target, now)
    # The fit scored every gold row of its station; that check stands for Challengers promoted now,
    # older Challengers keep the flag recorded on their version.
    checked = trained.join(promoted.select("station_id"), "station_id", "left_semi").select(
        "station_id", "can_predict")
    validate(spark, reg, checked, now, force_promotion)
    return spark.read.parquet(reg.aliases).select(*registry.ALIAS_COLUMNS)


def rescore_contenders_same_period(spark: SparkSession, data_dir: str, now: datetime = settings.REPORT_NOW) -> DataFrame:
    """Baseline, Challenger and Champion of each station scored on one common test period.

    Each contender is refitted as its run's kind (mean for baselines, the
    seasonal forecaster for seasonal runs, boosted trees otherwise) on gold
    up to its own run's cutoff, capped at the common cutoff, and scored on
    every gold row after the common cutoff. Stored errors come from
    different periods; these are comparable.
    """
    common = parse_train_cutoff("", now=now)
    runs = read_table(spark, data_dir, "model_runs")
    versions = read_table(spark, data_dir, "model_versions").dropDuplicates(["station_id", "version"])
    aliases = read_table(spark, data_dir, "model_aliases").dropDuplicates(["station_id", "alias"])
    contenders = (aliases.where(F.col("alias").isin(settings.BASELINE, settings.CHALLENGER, settings.CHAMPION))
                  .join(versions.select("station_id", "version", "run_id"), ["station_id", "version"], "left")
                  .join(runs.select("run_id", "kind", "cutoff", F.col("test_mae").alias("stored_test_mae")),
                        "run_id", "left")
                  .select("station_id", "alias", "version", "kind", "cutoff", "stored_test_mae"))
    featured = featured_gold(spark, data_dir, common).join(contenders.select("station_id").distinct(),
                                                          "station_id", "left_semi")
    scored = forecast.rescore(featured, contenders, common)
    return scored
