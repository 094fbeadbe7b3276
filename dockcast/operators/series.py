"""From observations to the station series.

silver keeps one observation per station and 10-minute slot; gold keeps only
the value. Both pick the earliest observation of the slot and break ties on
the values themselves, so repeated deliveries and arrival order never change
the result. The reduction is one hash-partitioned aggregate on
(station_id, ts) with a map-side partial step; slots spread even a very busy
station over many keys.
"""

from __future__ import annotations

from decimal import Decimal

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from dockcast import settings
from dockcast.functions.time import floor_to_slot

SILVER_COLUMNS = ("ts", "station_id", "bikes", "maintenance", "station_name", "lat", "lng")


def station_rows(readings: DataFrame) -> DataFrame:
    """Readings of docking stations: spot true (null dropped) and a known station id."""
    return readings.where(F.col("spot") & F.col("station_id").isNotNull())


def with_slot(df: DataFrame, time_col: str = "observed_at", seconds: int = settings.SLOT_SECONDS) -> DataFrame:
    """Adds ``ts``, the observation time floored to its slot."""
    return df.withColumn("ts", floor_to_slot(F.col(time_col), seconds))


def earliest_per_slot(df: DataFrame, order: list[str], keep: list[str],
                      keys: tuple[str, ...] = ("station_id", "ts")) -> DataFrame:
    """One row per key: the smallest ``order`` tuple (nulls first) wins; returns keys + keep."""
    fields = list(dict.fromkeys(order + keep))
    best = F.min(F.struct(*[F.col(c) for c in fields])).alias("_best")
    return df.groupBy(*keys).agg(best).select(*keys, *[F.col(f"_best.{c}").alias(c) for c in keep])


# Gold orders observations by one decimal: microseconds within the slot above 64 bits of
# bikes, shifted to be positive. It holds any bigint and keeps the aggregate a hash aggregate.
PACK_FACTOR = Decimal(2 ** 64)
VALUE_OFFSET = Decimal(2 ** 63)


def gold_series(observations: DataFrame, time_col: str = "observed_at",
                seconds: int = settings.SLOT_SECONDS) -> DataFrame:
    """Gold: one bikes value per station and slot, from the earliest observation, ties to the smallest bikes.

    ``observations`` are station rows; rows without bikes are left out. Slots
    without observations stay absent: gaps are not filled. The choice is
    made by the minimum of one decimal per row, (microseconds into the slot,
    bikes) packed in order, which Spark aggregates by hashing with a
    map-side partial step.
    """
    rows = with_slot(observations.where(F.col("bikes").isNotNull()), time_col, seconds)
    offset = (F.unix_micros(F.col(time_col)) - F.unix_micros(F.col("ts"))).cast("decimal(16,0)")
    key = offset * F.lit(PACK_FACTOR) + (F.col("bikes").cast("decimal(19,0)") + F.lit(VALUE_OFFSET))
    return (rows.groupBy("station_id", "ts").agg(F.min(key).alias("_k"))
            .select("station_id", "ts",
                    (F.col("_k") % F.lit(PACK_FACTOR) - F.lit(VALUE_OFFSET)).cast("bigint").alias("bikes")))


def gold_from_readings(readings: DataFrame) -> DataFrame:
    """Gold built from the flat readings feed."""
    return gold_series(station_rows(readings).select("station_id", "observed_at", "bikes"))


def silver_batch(observations: DataFrame, time_col: str = "observed_at",
                 seconds: int = settings.SLOT_SECONDS) -> DataFrame:
    """Silver in batch: the earliest observation per station and slot, with its original time.

    Remaining ties go to the smallest (bikes, maintenance, station_name, lat,
    lng), nulls first, so repeated rows change nothing.
    """
    rows = with_slot(observations, time_col, seconds)
    order = [time_col, "bikes", "maintenance", "station_name", "lat", "lng"]
    out = earliest_per_slot(rows, order, ["bikes", "maintenance", "station_name", "lat", "lng", time_col])
    return out.select(*SILVER_COLUMNS, F.col(time_col).alias("observed_at"))


def readings_silver(readings: DataFrame) -> DataFrame:
    """Silver from the flat readings feed: station rows with bikes, earliest per slot."""
    rows = station_rows(readings).where(F.col("bikes").isNotNull())
    return silver_batch(rows.select("station_id", "observed_at", "bikes", "maintenance",
                                    "station_name", "lat", "lng"))


def split_flag(ts: Column, cutoff: datetime) -> Column:
    """'train' up to and including the cutoff, 'test' after it."""
    return F.when(ts <= F.lit(cutoff), F.lit("train")).otherwise(F.lit("test"))


def held_out_until(gold: DataFrame, test_end: datetime | None) -> DataFrame:
    """Gold without rows after ``test_end``, so every model is evaluated on the same closed period."""
    return gold if test_end is None else gold.where(F.col("ts") <= F.lit(test_end))


def split_counts(gold: DataFrame, cutoff: datetime, test_end: datetime | None = None) -> DataFrame:
    """Rows on each side of the cutoff per station, in one pass over gold."""
    gold = held_out_until(gold, test_end)
    is_train = F.col("ts") <= F.lit(cutoff)
    return gold.groupBy("station_id").agg(
        F.count_if(is_train).alias("n_train"),
        F.count_if(~is_train).alias("n_test"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )


def mean_baseline_errors(gold: DataFrame, cutoff: datetime, test_end: datetime | None = None) -> DataFrame:
    """The training-mean forecast per station and its mean absolute error on each split.

    The training mean is a window over the station's rows, so gold is read
    once and shuffled once by station; the final aggregate reuses that
    partitioning. A station's gold has at most one row per slot, which
    bounds the window partition.
    """
    gold = held_out_until(gold, test_end)
    is_train = F.col("ts") <= F.lit(cutoff)
    station = Window.partitionBy("station_id")
    with_mean = gold.withColumn("train_mean", F.avg(F.when(is_train, F.col("bikes"))).over(station))
    err = F.abs(F.col("bikes") - F.col("train_mean"))
    return (with_mean.groupBy("station_id")
            .agg(F.count_if(is_train).alias("n_train"),
                 F.count_if(~is_train).alias("n_test"),
                 F.max("train_mean").alias("train_mean"),
                 F.avg(F.when(is_train, err)).alias("train_mae"),
                 F.avg(F.when(~is_train, err)).alias("test_mae")))


def slot_coverage(gold: DataFrame, slots_per_day: int = settings.SLOTS_PER_DAY) -> DataFrame:
    """Filled slots per station and UTC day, out of ``slots_per_day``."""
    return (gold.groupBy("station_id", F.to_date("ts").alias("day"))
            .agg(F.count(F.lit(1)).alias("slots"), F.min("ts").alias("first_slot"),
                 F.max("ts").alias("last_slot"))
            .select("station_id", "day", "slots",
                    (F.col("slots") / F.lit(float(slots_per_day))).alias("coverage"),
                    "first_slot", "last_slot"))


def trim_warmup(readings: DataFrame, start: datetime) -> DataFrame:
    """The older ingestion: docked, not-bike rows, times truncated to the minute, warm-up dropped."""
    ts = F.date_trunc("minute", F.col("observed_at"))
    return (readings.where(F.col("spot") & ~F.col("bike"))
            .select(ts.alias("ts"), "station_id", "bikes", "maintenance", "station_name", "lat", "lng")
            .where(F.col("ts") >= F.lit(start)))


def arrival_lag_profile(readings: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Arrival delay (ingestion_time - observed_at, seconds) per UTC day of arrival.

    Percentiles come from Spark's mergeable quantile sketch: partial sketches
    per task, merged per day, with rank error at most n / ``accuracy``.
    """
    lag = (F.unix_micros("ingestion_time") - F.unix_micros("observed_at")) / F.lit(1e6)
    pct = F.percentile_approx("lag", [0.5, 0.95, 0.99], accuracy)
    return (readings.select(F.to_date("ingestion_time").alias("day"), lag.alias("lag"))
            .groupBy("day")
            .agg(F.count(F.lit(1)).alias("n"), pct.alias("p"), F.max("lag").alias("max_lag"),
                 F.count_if(F.col("lag") > settings.LATENESS_SECONDS).alias("late_30m"))
            .select("day", "n", F.col("p")[0].alias("p50"), F.col("p")[1].alias("p95"),
                    F.col("p")[2].alias("p99"), "max_lag", "late_30m"))


def weekly_profile(gold: DataFrame) -> DataFrame:
    """Occupancy by station, weekday (Monday = 0) and hour of the UTC slot: slots, mean, min and max bikes."""
    return (gold.groupBy("station_id", F.weekday("ts").alias("day_of_week"), F.hour("ts").alias("hour"))
            .agg(F.count(F.lit(1)).alias("slots"), F.avg("bikes").alias("mean_bikes"),
                 F.min("bikes").alias("min_bikes"), F.max("bikes").alias("max_bikes")))
