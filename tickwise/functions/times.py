"""Time parsing and bucketing as built-in column expressions.

Every parser returns null for text it cannot read instead of failing the job,
and every bucket is computed with exact integer arithmetic on epoch values, so
results do not depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS = 1_000_000

# ISO-8601 instant with a mandatory 'Z' or +hh:mm / -hh:mm offset.
_ISO_PATTERN = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX"
# Text written by the scoring job: 'yyyy-MM-dd HH:mm:ss' and an optional fraction.
_RESULT_PATTERN = "yyyy-MM-dd HH:mm:ss[.SSSSSS] Z"
# Heartbeat clock after its ' UTC' and ' m=+...' decorations are removed.
_HEARTBEAT_PATTERN = "yyyy-MM-dd HH:mm:ss[.SSSSSS] Z"


def _cut_fraction(text: Column) -> Column:
    """Truncate a seconds fraction to microseconds (nanosecond input)."""
    return F.regexp_replace(text, r"(\.[0-9]{6})[0-9]+", "$1")


def parse_iso_time(text: Column) -> Column:
    """ISO-8601 text with 'Z' or an offset -> UTC timestamp, else null."""
    return F.try_to_timestamp(_cut_fraction(text), F.lit(_ISO_PATTERN))


def parse_result_time(text: Column) -> Column:
    """'yyyy-MM-dd HH:mm:ss[.f]' (1 to 6 fraction digits) read as UTC."""
    return F.try_to_timestamp(F.concat(text, F.lit(" +0000")), F.lit(_RESULT_PATTERN))


def parse_heartbeat_time(text: Column) -> Column:
    """Heartbeat clock such as '2026-03-02 00:01:00.123456789 +0000 UTC m=+91.5'.

    Drops ' UTC' and the monotonic ' m=+...' suffix, cuts the fraction to six
    digits and converts the numeric offset to UTC.
    """
    cleaned = F.regexp_replace(F.regexp_replace(text, " UTC", ""), r" m=\+.*$", "")
    return F.try_to_timestamp(_cut_fraction(cleaned), F.lit(_HEARTBEAT_PATTERN))


def floor_epoch_seconds(ts: Column, width_seconds: int) -> Column:
    """Timestamp -> start of its bucket of ``width_seconds``, in epoch seconds."""
    width = width_seconds * MICROS
    micros = F.unix_micros(ts)
    return ((micros - F.pmod(micros, F.lit(width))) / F.lit(MICROS)).cast("long")


def floor_seconds(seconds: Column, width_seconds: int) -> Column:
    """Epoch seconds -> start of the bucket, in epoch seconds."""
    return (seconds - F.pmod(seconds, F.lit(width_seconds))).cast("long")


def epoch_day(seconds: Column) -> Column:
    """Epoch seconds -> UTC day number (days since 1970-01-01)."""
    return ((seconds - F.pmod(seconds, F.lit(86400))) / F.lit(86400)).cast("int")


def utc_date(seconds: Column) -> Column:
    """Epoch seconds -> UTC calendar date."""
    return F.date_from_unix_date(epoch_day(seconds))


def hour_start(ts: Column) -> Column:
    """Timestamp -> start of its UTC hour."""
    micros = F.unix_micros(ts)
    hour = 3600 * MICROS
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(hour)))


def seconds_between(later: Column, earlier: Column) -> Column:
    """Fractional seconds from ``earlier`` to ``later``, to the microsecond."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(float(MICROS))


def format_result_time(ts: Column) -> Column:
    """Timestamp -> 'yyyy-MM-dd HH:mm:ss.SSSSSS' text in UTC, the
    interchange form read back by ``parse_result_time``."""
    return F.date_format(ts, "yyyy-MM-dd HH:mm:ss.SSSSSS")
