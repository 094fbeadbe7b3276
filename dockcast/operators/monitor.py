"""Monitoring: actual series against stored predictions, quality metrics and drift."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

KEYS = ["station_id", "ts"]


def latest_predictions(log: DataFrame) -> DataFrame:
    """The predictions table that upserting every logged run in time order leaves behind.

    Per (station_id, ts) the row of the latest prediction_date; applying runs
    one by one or all at once gives the same table. Rows equal in key and
    prediction_date are copies, so the choice is exact.
    """
    best = F.max(F.struct("prediction_date", "bikes", "model_version")).alias("_p")
    return log.groupBy(*KEYS).agg(best).select(
        *KEYS, F.col("_p.bikes").alias("bikes"), F.col("_p.model_version").alias("model_version"),
        F.col("_p.prediction_date").alias("prediction_date"))


def monitoring_rows(gold: DataFrame, predictions: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Every gold row with the prediction of its slot; unscored rows keep nulls."""
    keys = keys or KEYS
    pred = predictions.select(*keys, F.col("bikes").alias("prediction"), "model_version", "prediction_date")
    return gold.join(pred, keys, "left").select(
        "ts", "station_id", "bikes", "prediction", "model_version", "prediction_date")


def _is_scored(prediction: str = "prediction") -> F.Column:
    return F.col(prediction).isNotNull() & ~F.isnan(F.col(prediction))


def regression_metrics(scored: F.Column, label: str = "bikes", prediction: str = "prediction") -> list:
    """Aggregates over scored rows: mae, mse, rmse, mean_error, mape, r2 (null when undefined)."""
    err = F.when(scored, F.col(prediction) - F.col(label))
    lab = F.when(scored, F.col(label).cast("double"))
    ape = F.when(scored & (F.col(label) != 0), F.abs(F.col(prediction) - F.col(label)) / F.abs(F.col(label)))
    n_scored = F.count(err)
    sst = F.var_pop(lab) * n_scored
    sse = F.sum(err * err)
    return [
        F.avg(F.abs(err)).alias("mae"),
        F.avg(err * err).alias("mse"),
        F.sqrt(F.avg(err * err)).alias("rmse"),
        F.avg(err).alias("mean_error"),
        F.avg(ape).alias("mape"),
        F.when((n_scored >= 2) & (sst > 0), F.lit(1.0) - sse / sst).alias("r2"),
    ]


def quality_by_window(rows: DataFrame, time_col: str = "prediction_date",
                      model_col: str = "model_version") -> DataFrame:
    """Quality per model version over daily and Monday-based weekly windows of ``time_col``.

    Each row is routed to its day and its week in one pass, so both
    granularities come out of a single aggregate over the input.
    """
    windows = F.array(
        F.struct(F.lit("1 day").alias("granularity"), F.date_trunc("day", F.col(time_col)).alias("window_start")),
        F.struct(F.lit("1 week").alias("granularity"), F.date_trunc("week", F.col(time_col)).alias("window_start")),
    )
    scored = _is_scored()
    return (rows.withColumn("_w", F.explode(windows))
            .groupBy(F.col("_w.granularity").alias("granularity"),
                     F.col("_w.window_start").alias("window_start"), F.col(model_col).alias("model_version"))
            .agg(F.count(F.lit(1)).alias("n"), F.count_if(scored).alias("scored"), *regression_metrics(scored)))


def quality_by_station_day(rows: DataFrame) -> DataFrame:
    """Per station and UTC date of the slot: rows, scored and unscored counts, mae and mean error."""
    scored = _is_scored()
    err = F.when(scored, F.col("prediction") - F.col("bikes"))
    return (rows.groupBy("station_id", F.to_date("ts").alias("day"))
            .agg(F.count(F.lit(1)).alias("n"), F.count_if(scored).alias("scored"),
                 F.avg(F.abs(err)).alias("mae"), F.avg(err).alias("mean_error"))
            .select("station_id", "day", "n", "scored", (F.col("n") - F.col("scored")).alias("unscored"),
                    "mae", "mean_error"))


def daily_drift(gold: DataFrame, cutoff: datetime, bin_width: int = 5, bins: int = 13) -> DataFrame:
    """Drift of each day's bikes after ``cutoff`` from the pooled training rows.

    Values fall in ``bins`` bins of ``bin_width`` (outer bins take the rest);
    proportions use add-one smoothing. Output per day: n, mean difference and
    the population stability index. Histograms are fixed-length count arrays,
    so each side is one aggregate and the baseline is a single row.
    """
    b = F.least(F.greatest(F.floor(F.col("bikes") / F.lit(bin_width)), F.lit(0)), F.lit(bins - 1))
    counts = F.array(*[F.count_if(F.col("_bin") == k) for k in range(bins)])
    is_train = F.col("ts") <= F.lit(cutoff)
    binned = gold.select("ts", "bikes", b.alias("_bin"))
    base = (binned.where(is_train)
            .agg(F.count(F.lit(1)).alias("base_n"), F.avg("bikes").alias("base_mean"), counts.alias("base_h"))
            .withColumn("_one", F.lit(1)))
    days = (binned.where(~is_train).groupBy(F.to_date("ts").alias("day"))
            .agg(F.count(F.lit(1)).alias("n"), F.avg("bikes").alias("mean"), counts.alias("h"))
            .withColumn("_one", F.lit(1)))

    def smoothed(c, n):
        return (c + F.lit(1.0)) / (n + F.lit(float(bins)))

    terms = F.zip_with("h", "base_h", lambda cw, cb: (smoothed(cw, F.col("n")) - smoothed(cb, F.col("base_n")))
                       * F.log(smoothed(cw, F.col("n")) / smoothed(cb, F.col("base_n"))))
    psi = F.aggregate(terms, F.lit(0.0), lambda acc, x: acc + x)
    return (days.join(F.broadcast(base), "_one")
            .select("day", "n", (F.col("mean") - F.col("base_mean")).alias("mean_diff"), psi.alias("psi")))


def horizon_error(log: DataFrame, gold: DataFrame, slot_seconds: int = 600) -> DataFrame:
    """Error of every logged scoring run by model version and hours ahead of the run's first slot.

    Exact copies in the log count once. Each logged prediction meets the
    actual of its slot by an equi-join on (station_id, ts); predictions of
    slots without an actual are left out.
    """
    runs = log.dropDuplicates(["station_id", "ts", "prediction_date"])
    start = F.unix_micros("prediction_date") - F.pmod(F.unix_micros("prediction_date"), F.lit(slot_seconds * 10**6))
    ahead = F.floor((F.unix_micros("ts") - start) / F.lit(3600 * 10**6)).cast("int")
    joined = runs.select("station_id", "ts", F.col("bikes").alias("prediction"), "model_version",
                         ahead.alias("horizon_hour")).join(gold, KEYS)
    scored = _is_scored()
    err = F.when(scored, F.col("prediction") - F.col("bikes"))
    return joined.groupBy("model_version", "horizon_hour").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(scored).alias("scored"),
        F.avg(F.abs(err)).alias("mae"), F.avg(err).alias("mean_error"))


def station_horizon_error(log: DataFrame, gold: DataFrame) -> DataFrame:
    """Error of every logged scoring run by station and hours after the run's first slot.

    ``decay`` is the slope of a station's mean absolute error over the hours
    ahead: how much worse its forecasts get with every hour.
    """
    runs = log.dropDuplicates(["station_id", "ts", "prediction_date"])
    first = F.min("ts").over(Window.partitionBy("station_id", "prediction_date"))
    ahead = F.floor((F.unix_micros("ts") - F.unix_micros(first)) / F.lit(3600 * 10**6)).cast("int")
    joined = runs.select("station_id", "ts", F.col("bikes").alias("prediction"), ahead.alias("hours_ahead")).join(gold, KEYS)
    err = F.col("prediction") - F.col("bikes")
    by_hour = joined.where(_is_scored()).groupBy("station_id", "hours_ahead").agg(
        F.count(F.lit(1)).alias("n"), F.avg(F.abs(err)).alias("mae"), F.avg(err).alias("mean_error"))
    return by_hour.withColumn("decay", F.regr_slope("mae", "hours_ahead").over(Window.partitionBy("station_id")))


def _window_start(time: F.Column, granularity: str) -> F.Column:
    """Start of the window of ``time``, such as '1 day', '6 hours' or '1 week'; weeks begin on Monday."""
    number, unit = granularity.split()
    size = int(number) * {"hour": 3600, "day": 86400, "week": 604800}[unit.rstrip("s")]
    monday = 4 * 86400
    return F.timestamp_seconds(F.floor((F.unix_seconds(time) - monday) / size) * size + monday)


def quality_by_slice(rows: DataFrame, granularities: list[str], slices: dict[str, F.Column]) -> DataFrame:
    """Quality per window of scoring time and model version within each value of each slice.

    ``slices`` names expressions over ``rows``. Windows and slices are
    combined row by row, so one aggregate with a map-side step gives them all.
    """
    windows = F.array(*[F.struct(F.lit(g).alias("granularity"), _window_start(F.col("prediction_date"), g).alias("window_start"))
                        for g in granularities])
    parts = F.array(*[F.struct(F.lit(name).alias("slice_key"), value.cast("string").alias("slice_value"))
                      for name, value in slices.items()])
    scored = _is_scored()
    err = F.when(scored, F.col("prediction") - F.col("bikes"))
    return (rows.select("model_version", "prediction", "bikes", F.explode(windows).alias("_w"), parts.alias("_parts"))
            .select("model_version", "prediction", "bikes", "_w.*", F.inline("_parts"))
            .groupBy("granularity", "window_start", "model_version", "slice_key", "slice_value")
            .agg(F.count(F.lit(1)).alias("n"), F.count_if(scored).alias("scored"), F.avg(F.abs(err)).alias("mae"),
                 F.sqrt(F.avg(err * err)).alias("rmse"), F.avg(err).alias("mean_error")))
