"""Scalar column expressions."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ts_lit(value: datetime) -> Column:
    """A wall-clock timestamp literal (no zone)."""
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def seconds_between(start, end) -> Column:
    """Fractional seconds from ``start`` to ``end``; null if either is null.
    Zone-less timestamps are subtracted as they are: functions that count
    units between timestamps would convert them to the session's time zone,
    where a daylight-saving change moves them."""
    span = col(end) - col(start)
    part = lambda unit: F.extract(F.lit(unit), span)
    whole = part("DAY").cast("long") * 86400 + part("HOUR") * 3600 + part("MINUTE") * 60
    return (whole + part("SECOND")).cast("double")


def hour_start(c) -> Column:
    """The full hour at or before a zone-less timestamp, zone-less too."""
    return col(c) - F.make_dt_interval(F.lit(0), F.lit(0), F.minute(col(c)), F.extract(F.lit("SECOND"), col(c)))


def floor_seconds_between(start, end) -> Column:
    """Seconds from ``start`` to ``end`` rounded toward minus infinity."""
    return F.floor(seconds_between(start, end)).cast("double")


def blank(c) -> Column:
    """True when a text value is null or empty."""
    return col(c).isNull() | (col(c) == F.lit(""))


def seeded_unit_hash(seed_text: str, key) -> Column:
    """Uniform value in [0, 1) from the first 8 hex digits of
    md5(seed_text || key): depends only on the key and the seed, never on
    row order or partitioning."""
    digest = F.md5(F.concat(F.lit(seed_text), col(key).cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") / F.lit(4294967296.0)


def within_relative(a, b, tolerance: float = 0.01) -> Column:
    """|a - b| <= tolerance * max(|a|, |b|)."""
    return F.abs(col(a) - col(b)) <= F.lit(tolerance) * F.greatest(F.abs(col(a)), F.abs(col(b)))


def bankers_round(c) -> Column:
    """Round to a whole number, halves to even; stays double."""
    return F.bround(col(c), 0).cast("double")
