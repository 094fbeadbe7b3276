"""Model features derived from the slot time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockcast import settings
from dockcast.functions.time import calendar_columns

FEATURES = ["hour", "minute", "day_of_week", "month", "is_holiday"]


def holiday_dates(calendar: DataFrame, country: str = settings.HOLIDAY_COUNTRY) -> DataFrame:
    """Distinct holiday dates of one country; codes are trimmed and compared case-insensitively."""
    return (calendar.where(F.upper(F.trim(F.col("country"))) == F.lit(country.upper()))
            .select(F.col("holiday_date").alias("_hdate")).distinct())


def with_calendar_features(df: DataFrame, calendar: DataFrame,
                           country: str = settings.HOLIDAY_COUNTRY, ts_col: str = "ts",
                           zone: str | None = None) -> DataFrame:
    """Adds hour, minute, day_of_week (Monday = 0), month and is_holiday from a slot time.

    Features are read in UTC, or in the IANA ``zone`` when given (daily
    patterns follow local time). The holiday dates are distinct, so the left
    join never duplicates a row.
    """
    hol = holiday_dates(calendar, country).withColumn("_hol", F.lit(1))
    local = F.from_utc_timestamp(F.col(ts_col), zone) if zone else F.col(ts_col)
    out = df.withColumns(calendar_columns(local))
    out = out.join(hol, F.to_date(local) == F.col("_hdate"), "left")
    return out.withColumn("is_holiday", F.coalesce(F.col("_hol"), F.lit(0))).drop("_hdate", "_hol")
