"""Time arithmetic that does not depend on the session time zone.

Batches, days and windows are computed from microseconds since the epoch, so
the results are the same whatever ``spark.sql.session.timeZone`` is.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
BATCH_SECONDS = 15


def floor_div(micros: Column, width_micros: int) -> Column:
    """Floor division of a bigint by a positive width (correct below zero too)."""
    w = F.lit(width_micros)
    return ((micros - F.pmod(micros, w)) / w).cast("long")


def batch_of(ts: Column, seconds: int = BATCH_SECONDS) -> Column:
    """Micro-batch number B of an instant: it lies in [B*seconds, (B+1)*seconds) since the epoch."""
    return floor_div(F.unix_micros(ts), seconds * MICROS_PER_SECOND)


def utc_day(ts: Column) -> Column:
    """Calendar day of an instant in UTC, as a date."""
    return F.date_from_unix_date(floor_div(F.unix_micros(ts), 86_400 * MICROS_PER_SECOND).cast("int"))


def window_start(ts: Column, seconds: int) -> Column:
    """Start of the epoch-aligned window of ``seconds`` holding the instant."""
    width = seconds * MICROS_PER_SECOND
    return F.timestamp_micros(floor_div(F.unix_micros(ts), width) * F.lit(width))


def utc_text(ts: Column, pattern: str) -> Column:
    """Format an instant as UTC wall-clock text, whatever the session time zone."""
    return F.date_format(F.to_utc_timestamp(ts, F.current_timezone()), pattern)


def clock_reading(now: dt.datetime | None = None) -> dt.datetime:
    """One reading of the wall clock in UTC (injectable for replays and tests)."""
    return now if now is not None else dt.datetime.now(dt.timezone.utc)


def plain_clock_text(now: dt.datetime) -> str:
    """``yyyy-MM-dd HH:mm:ss.ffffff`` in UTC, the processing-time format of lineage and dead letters."""
    return now.astimezone(dt.timezone.utc).strftime("%Y-%m-%d %H:%M:%S.%f")


def iso_clock_text(now: dt.datetime) -> str:
    """``yyyy-MM-ddTHH:mm:ss.ffffff+00:00`` in UTC, the ingest-time format of stamped records."""
    return now.astimezone(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%S.%f+00:00")


# Readable instant texts: ISO-8601 with 'T', 0-6 fraction digits and Z or a
# +HH:MM / -HH:MM offset; or 'yyyy-MM-dd HH:mm:ss' with optional fraction,
# no offset, taken as UTC.
_ISO_OFFSET = r"^(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2}):(\d{2})(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})\z"
_PLAIN_UTC = r"^(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):(\d{2})(\.\d{1,6})?()\z"


def parse_instant(text: Column) -> Column:
    """Read event or ingest time text as an instant; null when unreadable."""

    def build(pattern: str) -> Column:
        def part(i: int) -> Column:
            return F.regexp_extract(text, pattern, i)

        fraction = F.when(part(7) == "", F.lit("0")).otherwise(F.concat(F.lit("0"), part(7)))
        seconds = (part(6).cast("decimal(8,0)") + fraction.cast("decimal(8,6)")).cast("decimal(8,6)")
        zone = F.when(part(8) == "", F.lit("UTC")).otherwise(part(8))
        return F.try_make_timestamp(
            part(1).cast("int"), part(2).cast("int"), part(3).cast("int"),
            part(4).cast("int"), part(5).cast("int"), seconds, zone,
        )

    return (
        F.when(text.rlike(_ISO_OFFSET), build(_ISO_OFFSET))
        .when(text.rlike(_PLAIN_UTC), build(_PLAIN_UTC))
        .otherwise(F.lit(None).cast("timestamp"))
    )
