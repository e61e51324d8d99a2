"""UTC calendar arithmetic that does not depend on the session's time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400
MICROS_PER_HOUR = 3_600_000_000
MAX_EPOCH_SECONDS = 253_402_300_799


def valid_epoch_seconds(col_name: str) -> Column:
    """Return the column's epoch seconds, or null outside the years 1970 to 9999."""
    return F.when(F.col(col_name).between(0, MAX_EPOCH_SECONDS), F.col(col_name))


def epoch_seconds_to_date(col_name: str) -> Column:
    """Convert epoch seconds to a UTC date, or null outside the years 1970 to 9999."""
    seconds = F.col(col_name)
    days = F.floor(seconds / SECONDS_PER_DAY).try_cast("int")
    return F.when(seconds.between(0, MAX_EPOCH_SECONDS), F.date_from_unix_date(days))


def period_index(micros: Column, period_micros: int) -> Column:
    """Return the index of the fixed-length period containing ``micros``, counted from the epoch."""
    return F.call_function(
        "div", micros - F.pmod(micros, F.lit(period_micros)), F.lit(period_micros)
    )


def timestamp_to_date(col_name: str) -> Column:
    """Convert a timestamp column to a UTC date."""
    days = period_index(F.unix_micros(col_name), 24 * MICROS_PER_HOUR)
    return F.date_from_unix_date(days.cast("int"))


def rating_day() -> Column:
    """Return an event's UTC rating date from ``rated_at``, falling back to ``logged_at``."""
    day = F.coalesce(epoch_seconds_to_date("rated_at"), timestamp_to_date("logged_at"))
    return day.alias("rating_day")
