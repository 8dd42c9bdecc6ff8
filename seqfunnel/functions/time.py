"""Time expressions on epoch-microsecond event times.

All of them are pure functions of the stored microseconds, so results never depend on
``spark.sql.session.timeZone``: days are cut with integer arithmetic and wall-clock times
are built as ``TIMESTAMP_NTZ`` from shifted microseconds.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def micros_to_ts(micros: str | Column) -> Column:
    """Epoch microseconds as a TIMESTAMP instant."""
    return F.timestamp_micros(_c(micros))


def utc_day(micros: str | Column) -> Column:
    """UTC calendar date of an epoch-microsecond instant."""
    return F.date_from_unix_date(F.floor(_c(micros) / F.lit(MICROS_PER_DAY)).cast("int"))


def seconds_between(start_micros: str | Column, end_micros: str | Column) -> Column:
    """Whole elapsed seconds from start to end: the microsecond difference divided by
    one million, rounded down."""
    return F.floor((_c(end_micros) - _c(start_micros)) / F.lit(MICROS_PER_SECOND)).cast("bigint")


def time_bucket(micros: str | Column, bucket_seconds: int) -> Column:
    """Index of the fixed-width time slice holding an instant.

    Ordered scans split every sequence into these slices so that one very busy client
    never has to be sorted by a single task. The column is declared non-nullable (a row
    without a time, which scans leave out beforehand, would fall in slice 0), so joins
    on it infer no extra filter and both branches of a scan share one shuffle.
    """
    width = int(bucket_seconds) * MICROS_PER_SECOND
    return F.coalesce(F.floor(_c(micros) / F.lit(width)).cast("bigint"),
                      F.lit(0).cast("bigint"))


def local_wall_clock(micros: str | Column, zone: Column) -> Column:
    """Wall-clock time of an instant in an IANA zone (daylight saving applied), as
    TIMESTAMP_NTZ. ``zone`` is a column holding the zone name."""
    local = F.unix_micros(F.from_utc_timestamp(micros_to_ts(micros), zone))
    return F.timestamp_add("MICROSECOND", local, F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'"))


def local_day(micros: str | Column, zone: Column) -> Column:
    """Local calendar date of an instant in the zone held by ``zone``."""
    local = F.unix_micros(F.from_utc_timestamp(micros_to_ts(micros), zone))
    return F.date_from_unix_date(F.floor(local / F.lit(MICROS_PER_DAY)).cast("int"))


def parse_event_time(text: str | Column) -> Column:
    """Instant named by text such as ``2020-12-17 04:28:08.049080 UTC``; the fraction is
    optional and the zone suffix is honoured, so the session zone plays no part."""
    return F.to_timestamp(_c(text))
