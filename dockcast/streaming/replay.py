"""What the live silver stream does, computed in one batch job over a run-labelled feed.

The live stream processes the feed run by run: a run's watermark is the
largest slot seen in earlier runs minus the allowed lateness, rows at or
below it are dropped, and each (station_id, ts) key is written by the first
run that has a row for it that is not late. Given a column naming each row's
run, the same outcome follows from one aggregate per run (a table with one
row per run), a running maximum over that small table, a broadcast join
back, and one aggregate per key. This is how backfills and audits reproduce
the live table, and how its dropped rows can be listed at all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from dockcast import settings


def run_watermarks(kept: DataFrame, run_col: str = "run", ts_col: str = "ts",
                   lateness_seconds: int = settings.LATENESS_SECONDS) -> DataFrame:
    """One row per run: its watermark (null for the first run), from the slots of earlier runs."""
    per_run = kept.groupBy(run_col).agg(F.max(ts_col).alias("_max_ts"))
    earlier = Window.orderBy(run_col).rowsBetween(Window.unboundedPreceding, -1)
    shift = F.make_interval(secs=F.lit(lateness_seconds))
    return per_run.select(run_col, (F.max("_max_ts").over(earlier) - shift).alias("watermark"))


def label_late(kept: DataFrame, run_col: str = "run", ts_col: str = "ts",
               lateness_seconds: int = settings.LATENESS_SECONDS) -> DataFrame:
    """Adds the run's watermark and a ``late`` flag (slot at or below the watermark)."""
    marks = run_watermarks(kept, run_col, ts_col, lateness_seconds)
    out = kept.join(marks, run_col)
    return out.withColumn("late", F.coalesce(F.col(ts_col) <= F.col("watermark"), F.lit(False)))


def first_writes(labelled: DataFrame, keep: list[str], run_col: str = "run",
                 order: list[str] | None = None, keys: tuple[str, ...] = ("station_id", "ts")) -> DataFrame:
    """One row per key among rows that are not late, from the first run that had one.

    Within that run the row with the smallest ``order`` values represents the
    key (the live stream keeps whichever arrives first).
    """
    order = order or []
    fields = list(dict.fromkeys([run_col, *order, *keep]))
    best = F.min(F.struct(*[F.col(c) for c in fields])).alias("_w")
    return (labelled.where(~F.col("late")).groupBy(*keys).agg(best)
            .select(*keys, *[F.col(f"_w.{c}").alias(c) for c in dict.fromkeys([run_col, *keep]) if c not in keys]))


def run_counts(all_rows: DataFrame, labelled: DataFrame, written: DataFrame, run_col: str = "run") -> DataFrame:
    """Per run: input rows, station rows, late rows and keys first written."""
    inputs = all_rows.groupBy(run_col).agg(F.count(F.lit(1)).alias("input_rows"))
    kept = labelled.groupBy(run_col).agg(F.count(F.lit(1)).alias("station_rows"),
                                         F.count_if("late").alias("late_rows"))
    wrote = written.groupBy(run_col).agg(F.count(F.lit(1)).alias("written_rows"))
    return (inputs.join(kept, run_col, "left").join(wrote, run_col, "left")
            .select(run_col, "input_rows", F.coalesce("station_rows", F.lit(0)).alias("station_rows"),
                    F.coalesce("late_rows", F.lit(0)).alias("late_rows"),
                    F.coalesce("written_rows", F.lit(0)).alias("written_rows")))
