"""Time expressions: file-name event time, slot flooring, calendar features."""

from __future__ import annotations

import logging
from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

from dockcast import settings

log = logging.getLogger(__name__)

# Landing file names carry the event time in one of two forms, the dash form
# 2024-03-13T02-50-00Z.json and the colon form 2024-03-13T02:50:00Z.json.
DASH_NAME = r"^\d{4}-\d{2}-\d{2}T\d{2}-\d{2}-\d{2}Z\.json\z"
COLON_NAME = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z\.json\z"
DASH_FORMAT = "yyyy-MM-dd'T'HH-mm-ss"
COLON_FORMAT = "yyyy-MM-dd'T'HH:mm:ss"


def _lit_format(fmt: str) -> Column:
    return F.lit(fmt)


def filename_form(name: Column) -> Column:
    """'dash', 'colon' or null, for the whole file name; invalid dates give null."""
    stem = F.substring(name, 1, 19)
    dash = name.rlike(DASH_NAME) & F.try_to_timestamp(stem, _lit_format(DASH_FORMAT)).isNotNull()
    colon = name.rlike(COLON_NAME) & F.try_to_timestamp(stem, _lit_format(COLON_FORMAT)).isNotNull()
    return F.when(dash, F.lit("dash")).when(colon, F.lit("colon"))


def filename_timestamp(name: Column) -> Column:
    """Event time encoded in a landing file name, read as UTC; null when neither form matches."""
    stem = F.substring(name, 1, 19)
    return F.when(
        name.rlike(DASH_NAME), F.try_to_timestamp(stem, _lit_format(DASH_FORMAT))
    ).when(name.rlike(COLON_NAME), F.try_to_timestamp(stem, _lit_format(COLON_FORMAT)))


def dash_prefix_timestamp(name: Column) -> Column:
    """The older reader: the first 19 characters in dash form, anything after ignored."""
    return F.try_to_timestamp(F.substring(name, 1, 19), _lit_format(DASH_FORMAT))


def floor_to_slot(ts: Column, seconds: int = settings.SLOT_SECONDS) -> Column:
    """Floor a timestamp to a multiple of ``seconds`` since the epoch, exactly, in integers."""
    micros = F.unix_micros(ts)
    width = F.lit(seconds * 1_000_000)
    return F.timestamp_micros(micros - F.pmod(micros, width))


def calendar_columns(ts: Column) -> dict[str, Column]:
    """hour, minute, day_of_week (Monday = 0) and month of a UTC timestamp."""
    return {
        "hour": F.hour(ts),
        "minute": F.minute(ts),
        "day_of_week": F.weekday(ts),
        "month": F.month(ts),
    }


def parse_train_cutoff(text: str | None, now: datetime | None = None,
                       test_days: int = settings.DEFAULT_TEST_DAYS) -> datetime:
    """The training cutoff: an ISO time, or ``now`` minus ``test_days`` when empty or invalid.

    A time without an offset is read as UTC. Rows at the cutoff belong to training.
    """
    now = now or datetime.now(timezone.utc)
    if now.tzinfo is None:
        now = now.replace(tzinfo=timezone.utc)
    if text:
        try:
            parsed = datetime.fromisoformat(text)
        except ValueError:
            log.warning("cutoff %r is not an ISO time; using the last %d days", text, test_days)
        else:
            return parsed if parsed.tzinfo else parsed.replace(tzinfo=timezone.utc)
    return now - timedelta(days=test_days)


def grid_start(now: datetime, seconds: int = settings.SLOT_SECONDS) -> datetime:
    """``now`` floored to the slot width: 14:23:45 gives 14:20."""
    if now.tzinfo is None:
        now = now.replace(tzinfo=timezone.utc)
    epoch = int(now.timestamp())
    return datetime.fromtimestamp(epoch - epoch % seconds, tz=timezone.utc)
