"""Exact quantiles of groups of any size, without a task that holds a group.

A sketch brackets each wanted rank between two values.  Then only rows inside the
bracket matter: those below are counted, the others are counted by value, and a running
sum over these few values finds the one at the rank.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarmac.functions.skew import broadcast_if_small

ACCURACY = 10_000
"""The sketch misses a rank by at most the group's size over this; smaller groups need none."""


def _same(keys: Sequence[str], other: str) -> Column:
    """Join condition on keys, where null equals null."""
    return reduce(lambda a, b: a & b, (F.col(k).eqNullSafe(F.col(f"{other}{k}")) for k in keys), F.lit(True))


def exact_quantiles(rows: DataFrame, keys: Sequence[str], wanted: Mapping[str, tuple[str | Column, float]]) -> DataFrame:
    """For each group, one column per entry ``name: (value, quantile)``: the value at
    position ``quantile * (n - 1)`` of its sorted values, interpolated linearly; nulls
    are skipped, and a group of nulls gives null.  ``rows`` is read three times."""
    keys, names = list(keys), list(wanted)
    column = lambda c: (F.col(c) if isinstance(c, str) else c).cast("double")
    parts = [F.struct(F.lit(n).alias("_item"), column(wanted[name][0]).alias("_value")) for n, name in enumerate(names)]
    long = rows.select(*keys, F.explode(F.array(*parts)).alias("_one")).select(*keys, "_one.*")
    items = [*keys, "_item"]

    margin = 3 / ACCURACY
    edges = [edge for name in names for edge in (max(0.0, wanted[name][1] - margin), min(1.0, wanted[name][1] + margin))]
    at = lambda end: F.element_at("_edges", 2 * F.col("_item") + 1 + end)
    large = F.col("_n") > ACCURACY
    brackets = long.groupBy(*items).agg(F.count("_value").alias("_n"), F.percentile_approx("_value", edges, ACCURACY).alias("_edges"))
    brackets = brackets.select(
        *(F.col(k).alias(f"_of_{k}") for k in items),
        (F.element_at(F.array(*(F.lit(float(wanted[name][1])) for name in names)), F.col("_item") + 1) * (F.col("_n") - 1)).alias("_place"),
        F.when(large, at(0)).alias("_low"), F.when(large, at(1)).alias("_high"),
    )
    met = long.where("_value is not null").join(broadcast_if_small(brackets) or brackets, _same(items, "_of_"))
    met = met.where(F.col("_high").isNull() | (F.col("_value") <= F.col("_high")))
    # A null value stands for all rows below the bracket.
    inside = F.when(F.col("_low").isNull() | (F.col("_value") >= F.col("_low")), F.col("_value")).alias("_value")
    counts = met.groupBy(*items, "_place", inside).agg(F.count("*").alias("_n"))
    running = F.sum("_n").over(Window.partitionBy(*items).orderBy(F.col("_value").asc_nulls_first()))
    counts = counts.withColumn("_upto", running)
    first, second = (F.min(F.when(F.col("_upto") > place, F.col("_value"))) for place in (F.floor("_place"), F.ceil("_place")))
    share = F.any_value("_place") - F.floor(F.any_value("_place"))
    found = counts.groupBy(*items).agg((first * (1 - share) + second * share).alias("_value"))
    picked = found.groupBy(*keys).agg(*(F.max(F.when(F.col("_item") == n, F.col("_value"))).alias(name) for n, name in enumerate(names)))
    return picked


def with_quantiles(rows: DataFrame, keys: Sequence[str], sums: Sequence[Column], wanted: Mapping[str, tuple[str | Column, float]]) -> DataFrame:
    """``rows.groupBy(keys).agg(sums)`` with exact quantiles beside the other figures."""
    groups = rows.groupBy(*keys).agg(*sums)
    found = exact_quantiles(rows, keys, wanted).withColumnsRenamed({k: f"_of_{k}" for k in keys})
    return groups.join(broadcast_if_small(found) or found, _same(keys, "_of_"), "left").drop(*(f"_of_{k}" for k in keys))


def quantile_of(rows: DataFrame, value: str | Column, q: float) -> float | None:
    """One exact quantile of a whole table."""
    found = exact_quantiles(rows, [], {"found": (value, q)}).first()
    return found["found"] if found else None
