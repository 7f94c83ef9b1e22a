"""Validation and conversion of spreadsheet serial dates."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

# The epoch used for previously loaded dates. The spreadsheet epoch is two days earlier, so the
# default shifts modern dates two days later.
DEFAULT_EPOCH = date(1900, 1, 1)
SPREADSHEET_EPOCH = date(1899, 12, 30)

_MIN_DATE = date(1000, 1, 1)
_MAX_DATE = date(9999, 12, 31)
_SECONDS_PER_DAY = 86_400


def is_valid_date_serial(days: Column, epoch: date = DEFAULT_EPOCH) -> Column:
    """Check whether ``days`` after ``epoch`` falls in the years 1000 to 9999. Never returns null."""
    lower_bound = (_MIN_DATE - epoch).days
    upper_bound = (_MAX_DATE - epoch).days + 1
    # Unlike a pair of comparisons, width_bucket references ``days`` only once.
    return F.width_bucket(days, F.lit(lower_bound), F.lit(upper_bound), 1).eqNullSafe(1)


def serial_to_timestamp(days: Column, epoch: date = DEFAULT_EPOCH) -> Column:
    """Convert ``days`` since ``epoch`` to a timestamp without time zone, or null if invalid.

    The time is rounded to the microsecond and then truncated to the second.
    """
    # A double lacks the precision for a century in microseconds, so scale only the fractional day.
    microseconds = F.rint(days % 1 * (_SECONDS_PER_DAY * 1e6))
    seconds = days.try_cast("int").cast("long") * _SECONDS_PER_DAY + F.floor(
        microseconds / 1e6
    )
    epoch_ts = F.expr(f"TIMESTAMP_NTZ '{epoch.isoformat()} 00:00:00'")
    return F.when(
        is_valid_date_serial(days, epoch), F.timestamp_add("SECOND", seconds, epoch_ts)
    )
