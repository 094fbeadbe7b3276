"""Does retraining pay, and which settings suit which station?"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta, timezone
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockcast import settings
from dockcast.operators import evaluation, forecast
from dockcast.operators.boosting import BoostParams
from dockcast.operators.features import FEATURES, with_calendar_features
from dockcast.plans import station_reports
from dockcast.plans.model_jobs import run_rows
from dockcast.plans.registry_jobs import Registry
from dockcast.plans.series_reports import gold, report_cutoff
from dockcast.session import ensure_checkpoint_dir, new_work_dir
from dockcast.sources.tables import read_table

# Midnights from the training cutoff to the reporting clock.
ORIGINS = tuple(datetime(2024, 3, 17, tzinfo=timezone.utc) + timedelta(days=k) for k in range(15))
UNTUNED = BoostParams(max_depth=6, learning_rate=0.3, n_trees=100)
CANDIDATES = tuple(BoostParams(max_depth=depth, learning_rate=rate, n_trees=trees)
                   for depth, rate, trees in product((3, 6), (0.1, 0.3), (50, 100)))
VALIDATION_DAYS = 14


def calendar_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gold with calendar features."""
    return with_calendar_features(gold(spark, data_dir), read_table(spark, data_dir, "holiday_calendar"))


def walk_forward_backtest(spark: SparkSession, data_dir: str, origins: Sequence[datetime] = ORIGINS) -> DataFrame:
    """Next-day error per station and day of a daily retrained forecaster, one frozen at the first day, and the mean."""
    errors = evaluation.walk_forward(calendar_gold(spark, data_dir), origins)
    return errors.select(F.to_date("origin").alias("day"), *[c for c in errors.columns if c != "origin"])


def tune_boosted_models(spark: SparkSession, data_dir: str, candidates: Sequence[BoostParams] = CANDIDATES,
                        now: datetime = settings.REPORT_NOW, work_dir: str | None = None) -> DataFrame:
    """Settings of each station's forecaster, chosen on a validation period and tested on a later one.

    The refitted models and a run for each, whose artifact names the settings,
    are kept in ``work_dir``.
    """
    ensure_checkpoint_dir(spark)
    cutoff = report_cutoff(now)
    part = (F.when(F.col("ts") <= F.lit(cutoff - timedelta(days=VALIDATION_DAYS)), "fit")
            .when(F.col("ts") <= F.lit(cutoff), "valid").otherwise("test"))
    chosen = evaluation.tuned(calendar_gold(spark, data_dir).withColumn("part", part), candidates, UNTUNED).checkpoint(eager=True)
    work = work_dir or new_work_dir(spark, "tuning")
    settings_text = F.format_string("?depth=%d&learning_rate=%s&trees=%d", "depth", F.col("learning_rate").cast("string"), "trees")
    runs = run_rows(chosen.withColumn("n_train", F.col("n_fit") + F.col("n_valid")), "gbt", now, cutoff).join(
        chosen.select("station_id", settings_text.alias("chosen")), "station_id").withColumn("artifact", F.concat("artifact", "chosen"))
    Registry.copy_of(spark, data_dir, f"{work}/registry").append_runs(runs)
    runs.select("run_id", "station_id").join(chosen.select("station_id", "model"), "station_id").write.mode("append").parquet(f"{work}/models")
    return chosen.select("station_id", "n_fit", "n_valid", "n_test", "depth", "learning_rate", "trees", "valid_mae",
                         "untuned_valid_mae", "test_mae")


def neighbour_boosted_models(spark: SparkSession, data_dir: str, now: datetime = settings.REPORT_NOW,
                             work_dir: str | None = None) -> DataFrame:
    """Do the bikes at the five nearest stations help? Each station's model with and without them, on the same rows.

    Both fits of a station are recorded as runs. A station with fewer than five
    neighbours has a constant in place of those it lacks.
    """
    ensure_checkpoint_dir(spark)
    cutoff = report_cutoff(now)
    close = [f"close_bikes_{k}" for k in range(1, settings.NEIGHBOURS + 1)]
    rows = station_reports.neighbour_features(spark, data_dir).fillna(0, close)
    featured = with_calendar_features(rows, read_table(spark, data_dir, "holiday_calendar")).withColumn("is_train", F.col("ts") <= F.lit(cutoff))
    reg = Registry.copy_of(spark, data_dir, f"{work_dir or new_work_dir(spark, 'neighbours')}/registry")
    errors = []
    for kind, features in (("calendar", FEATURES), ("neighbour", [*FEATURES, *close])):
        trained = forecast.train_boosted(featured, features=features).drop("model").checkpoint(eager=True)
        reg.append_runs(run_rows(trained, f"gbt-{kind}", now, cutoff))
        errors.append(trained.select("station_id", "n_train", "n_test", F.col("test_mae").alias(f"{kind}_test_mae")))
    return errors[0].join(errors[1].drop("n_train", "n_test"), "station_id")
