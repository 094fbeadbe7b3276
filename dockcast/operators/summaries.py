"""Daily summaries that merge into any period: error sums and quantile sketches.

A day's rows are read once. Reports over longer periods, and over periods of
new lengths, add up what is stored.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Size of a quantile sketch; its ranks are then off by about 0.2 %.
SKETCH_SIZE = 1600
SHARES = [(k + 0.5) / 200 for k in range(200)]


def error_sums(joined: DataFrame) -> DataFrame:
    """What the quality of forecasts is computed from, by slot date, day of scoring and model version.

    ``joined`` has actual and latest prediction of each slot. Bikes are whole
    numbers, so their sums are exact and constant series are recognised.
    """
    scored = F.col("prediction").isNotNull() & ~F.isnan("prediction")
    error = F.when(scored, F.col("prediction") - F.col("bikes"))
    actual = F.when(scored, F.col("bikes").cast("decimal(19,0)"))
    return (joined.groupBy(F.to_date("ts").alias("slot_date"), F.to_date("prediction_date").alias("day"), "model_version")
            .agg(F.count("*").alias("n"), F.count(error).alias("scored"), F.sum(F.abs(error)).alias("absolute"),
                 F.sum(error).alias("signed"), F.sum(error * error).alias("squared"),
                 F.sum(actual).cast("decimal(38,0)").alias("actual"),
                 F.sum(actual * actual).cast("decimal(38,0)").alias("actual_squared")))


def trailing_quality(sums: DataFrame, lengths: Sequence[int]) -> DataFrame:
    """Quality per model version over the last ``lengths`` days up to each day on which it has rows.

    A model version has one row per day here, which bounds the window.
    """
    parts = ["n", "scored", "absolute", "signed", "squared", "actual", "actual_squared"]
    daily = sums.groupBy("model_version", "day").agg(*[F.sum(c).alias(c) for c in parts])
    order = Window.partitionBy("model_version").orderBy(F.unix_date("day"))
    reports = []
    for length in lengths:
        period = order.rangeBetween(1 - length, 0)
        w = daily.select("model_version", F.col("day").alias("last_day"), F.lit(length).alias("days"),
                         *[F.sum(c).over(period).alias(c) for c in parts])
        spread = F.col("scored") * F.col("actual_squared").cast("decimal(28,0)") - F.col("actual").cast("decimal(19,0)") * F.col("actual").cast("decimal(19,0)")
        total = spread.cast("double") / F.col("scored")
        some = F.col("scored") > 0
        reports.append(w.select(
            "days", "last_day", "model_version", F.col("n").cast("long").alias("n"), F.col("scored").cast("long").alias("scored"),
            F.when(some, F.col("absolute") / F.col("scored")).alias("mae"),
            F.when(some, F.sqrt(F.col("squared") / F.col("scored"))).alias("rmse"),
            F.when(some, F.col("signed") / F.col("scored")).alias("mean_error"),
            F.when((F.col("scored") >= 2) & (spread > 0), 1 - F.col("squared") / total).alias("r2")))
    found = reports[0]
    for report in reports[1:]:
        found = found.unionByName(report)
    return found


def value_sketches(rows: DataFrame, columns: Sequence[str], *keys: Column | str) -> DataFrame:
    """A quantile sketch of the values of each column per key: keys, column_name, n, sketch. Nulls and NaN are no values."""
    values = F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value")) for c in columns]))
    return (rows.select(*keys, values).where(F.col("value").isNotNull() & ~F.isnan("value"))
            .groupBy(*[c for c in rows.select(*keys).columns], "column_name")
            .agg(F.count("*").alias("n"), F.kll_sketch_agg_double("value", F.lit(SKETCH_SIZE)).alias("sketch")))


def greatest_gap(a: Column, b: Column) -> Column:
    """The greatest difference between the shares of values up to any point in two sketches (Kolmogorov-Smirnov).

    Evenly spaced quantiles stand for the values, so each share is off by half a step at most.
    """
    samples = [F.kll_sketch_get_quantile_double(side, F.array(*map(F.lit, SHARES))) for side in (a, b)]

    def up_to(sample: Column, x: Column) -> Column:
        return F.size(F.filter(sample, lambda v: v <= x))

    gaps = F.transform(F.array_union(*samples), lambda x: F.abs(up_to(samples[0], x) - up_to(samples[1], x)))
    return F.array_max(gaps) / len(SHARES)


def drift(daily: DataFrame, baseline: DataFrame) -> DataFrame:
    """Quantiles of each day and Monday-based week, and their distance from the baseline.

    ``daily`` holds the sketches of each ``day``, ``baseline`` one per column.
    The distance is null for columns in which the baseline has no values.
    """
    start = F.col("day").cast("timestamp")
    windows = F.inline(F.array(F.struct(F.lit("1 day").alias("granularity"), start.alias("window_start")),
                               F.struct(F.lit("1 week").alias("granularity"), F.date_trunc("week", start).alias("window_start"))))
    merged = (daily.select("column_name", "n", "sketch", windows).groupBy("granularity", "window_start", "column_name")
              .agg(F.sum("n").alias("n"), F.kll_merge_agg_double("sketch", F.lit(SKETCH_SIZE)).alias("sketch")))
    quantiles = {f"p{share}": F.kll_sketch_get_quantile_double("sketch", F.lit(share / 100)) for share in (10, 50, 90)}
    against = baseline.select("column_name", F.col("sketch").alias("base"))
    gap = F.when(F.col("base").isNotNull(), greatest_gap(F.col("sketch"), F.col("base")))
    return merged.join(against, "column_name", "left").select(
        "granularity", "window_start", "column_name", "n", *[q.alias(name) for name, q in quantiles.items()], gap.alias("ks"))
