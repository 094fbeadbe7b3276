"""Defaults shared by the jobs.

Every value here is also a parameter of the function that uses it.
"""

from __future__ import annotations

from datetime import datetime, timezone

# Width of one series slot: 10 minutes, so at most 144 slots per station per day.
SLOT_SECONDS = 600
SLOTS_PER_DAY = 24 * 3600 // SLOT_SECONDS

# Allowed lateness of the live silver stream, applied to the floored slot time.
LATENESS = "30 minutes"
LATENESS_SECONDS = 30 * 60

# Default held-out period when no valid training cutoff is given.
DEFAULT_TEST_DAYS = 14

# Forecast horizon: 24 hours of 10-minute slots.
HORIZON_SLOTS = 144

# Country whose public holidays feed the holiday flag.
HOLIDAY_COUNTRY = "HU"

# Alias names of the model registry.
BASELINE = "Baseline"
CHALLENGER = "Challenger"
CHAMPION = "Champion"

# Mean Earth radius used by the great-circle distance, in metres.
EARTH_RADIUS_M = 6_371_000.0

# Number of nearest stations kept per station.
NEIGHBOURS = 5

# Reporting clock used by the packaged reports so that their results are reproducible.
REPORT_NOW = datetime(2024, 3, 31, 0, 0, tzinfo=timezone.utc)
GRID_NOW = datetime(2024, 3, 31, 14, 23, 45, tzinfo=timezone.utc)
