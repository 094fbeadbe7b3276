"""When a station had no bike to take, or no free dock to return one to."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

KINDS = {"empty": "bikes", "full": "free_racks"}


def station_outages(readings: DataFrame) -> DataFrame:
    """Unbroken runs of readings with the value 0 per station and kind, with the times they began and ended.

    Of several readings at one time the smallest value counts; nulls are left
    out. A run ends at the station's next reading with another value and is
    open if there is none. Readings are compared within their day, and days by
    their first and last reading, so a busy station is split over its days;
    only the ends of runs meet in one window.
    """
    values = F.inline(F.array(*[F.struct(F.lit(kind).alias("kind"), F.col(c).alias("value")) for kind, c in KINDS.items()]))
    observed = (readings.where(F.col("spot") & F.col("station_id").isNotNull() & F.col("observed_at").isNotNull())
                .select("station_id", "observed_at", values).where(F.col("value").isNotNull())
                .groupBy("station_id", "kind", F.to_date("observed_at").alias("day"), "observed_at").agg((F.min("value") == 0).alias("out")))
    keys = ["station_id", "kind"]
    within = Window.partitionBy(*keys, "day").orderBy("observed_at")
    days = Window.partitionBy(*keys).orderBy("day")
    by_day = observed.groupBy(*keys, "day").agg(F.max_by("out", "observed_at").alias("last"), F.count("*").alias("count"))
    before = by_day.select(*keys, "day", F.lag("last").over(days).alias("last_before"),
                           F.coalesce(F.sum("count").over(days.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("count_before"),
                           F.sum("count").over(Window.partitionBy(*keys)).alias("total"))
    placed = (observed.withColumns({"previous": F.lag("out").over(within), "place": F.row_number().over(within)})
              .join(before, [*keys, "day"])
              .select(*keys, "observed_at", "out", "total", (F.col("place") + F.col("count_before")).alias("place"),
                      F.coalesce("previous", "last_before", F.lit(False)).alias("was_out")))
    turns = Window.partitionBy(*keys).orderBy("observed_at")
    ends = placed.where(F.col("out") != F.col("was_out")).withColumns(
        {"ended_at": F.lead("observed_at").over(turns), "until": F.coalesce(F.lead("place").over(turns), F.col("total") + 1)})
    minutes = (F.unix_micros("ended_at") - F.unix_micros("observed_at")) / F.lit(60e6)
    return ends.where("out").select(*keys, F.col("observed_at").alias("started_at"), "ended_at", minutes.alias("minutes"),
                                    (F.col("until") - F.col("place")).cast("long").alias("readings"))
