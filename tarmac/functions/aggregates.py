"""Aggregate builders: top-1 per key and exact quantiles.

``first_per_key`` / ``last_per_key`` express "the row with the smallest /
largest ordering tuple per key" as a ``min`` / ``max`` over a struct.  This
is an ordinary aggregate, so Spark combines it map-side before the shuffle:
a key holding a third of all rows still ships one partial row per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _struct_key(order: Sequence[str], payload: Sequence[str], nulls_last_min: bool) -> Column:
    fields = []
    for i, name in enumerate(order):
        if nulls_last_min:
            # In a min, a null sorts first; a leading is-null flag sends it last.
            fields.append(F.col(name).isNull().alias(f"_n{i}"))
        fields.append(F.col(name).alias(f"_o{i}"))
    for name in payload:
        fields.append(F.col(name).alias(name))
    return F.struct(*fields)


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                  payload: Sequence[str] | None = None) -> DataFrame:
    """One row per key: the smallest ``order`` tuple, nulls last at each step.

    Remaining ties are broken by the payload columns, so the choice is
    deterministic and exact repeats collapse.
    """
    payload = [c for c in (payload if payload is not None else df.columns) if c not in keys]
    packed = _struct_key(order, payload, nulls_last_min=True)
    return df.groupBy(*keys).agg(F.min(packed).alias("_best")).select(
        *keys, *[F.col(f"_best.{c}").alias(c) for c in payload])


def last_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                 payload: Sequence[str] | None = None) -> DataFrame:
    """One row per key: the largest ``order`` tuple, nulls last at each step
    (in a max a null already sorts lowest)."""
    payload = [c for c in (payload if payload is not None else df.columns) if c not in keys]
    packed = _struct_key(order, payload, nulls_last_min=False)
    return df.groupBy(*keys).agg(F.max(packed).alias("_best")).select(
        *keys, *[F.col(f"_best.{c}").alias(c) for c in payload])


def exact_quantile(c, q: float) -> Column:
    """Exact quantile with linear interpolation between order statistics
    (position q * (n - 1)), nulls skipped; null over no values."""
    return F.percentile(F.col(c) if isinstance(c, str) else c, F.lit(q))
