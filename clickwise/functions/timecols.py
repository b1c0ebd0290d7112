"""UTC calendar fields of timestamps, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_seconds(ts: Column | str) -> Column:
    return F.floor(F.unix_micros(_col(ts)) / F.lit(MICROS_PER_SECOND))


def utc_hour(ts: Column | str) -> Column:
    return F.pmod(F.floor(epoch_seconds(ts) / F.lit(3600)), F.lit(24)).cast("int")


def utc_date(ts: Column | str) -> Column:
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_hms(ts: Column | str) -> Column:
    """``HH:MM:SS`` of the UTC time of day, 24-hour and zero-padded."""
    s = F.pmod(epoch_seconds(ts), F.lit(86_400))
    return F.format_string(
        "%02d:%02d:%02d",
        F.floor(s / 3600).cast("int"),
        F.floor(F.pmod(s, F.lit(3600)) / 60).cast("int"),
        F.pmod(s, F.lit(60)).cast("int"),
    )


def seconds_between(later: Column | str, earlier: Column | str) -> Column:
    return (F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))) / F.lit(float(MICROS_PER_SECOND))


def time_bucket(ts: Column | str, width_seconds: int) -> Column:
    """Index of the ``width_seconds``-wide slice of time that ``ts`` falls in."""
    return F.floor(F.unix_micros(_col(ts)) / F.lit(width_seconds * MICROS_PER_SECOND)).cast("long")
