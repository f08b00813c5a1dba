"""Joins that stay balanced when one key is hot.

Surface surveillance has flights that report for the whole span (parked
aircraft); a single key can hold a large share of the positions.  A plain
shuffle join on the flight key would send all of it to one task.  Two
strategies, picked by a size check on the small side:

- the small side has a proven row bound -> broadcast it, no shuffle of the
  large side at all;
- otherwise -> find the hot keys (a partial-aggregated count per key), salt
  only those on the large side and replicate only their small-side rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows a broadcast side may hold.  Checked by counting before broadcasting.
BROADCAST_MAX_ROWS = 2_000_000
# A key with more rows than this on the large side is spread over buckets.
HOT_KEY_ROWS = 1_000_000
SALT_BUCKETS = 64


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame | None:
    """``F.broadcast(df)`` when it has at most ``max_rows`` rows, else None."""
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else None


def balanced_join(big: DataFrame, small: DataFrame, keys: Sequence[str], how: str = "inner", *,
                  max_broadcast_rows: int = BROADCAST_MAX_ROWS, hot_key_rows: int = HOT_KEY_ROWS,
                  salt_buckets: int = SALT_BUCKETS) -> DataFrame:
    """Equi-join ``big`` to ``small`` on ``keys`` without a hot-key straggler.

    ``how`` is "inner" or "left" (``big`` on the left).  The result is the
    same as ``big.join(small, keys, how)``.
    """
    keys = list(keys)
    small_b = broadcast_if_small(small, max_broadcast_rows) if max_broadcast_rows > 0 else None
    if small_b is not None:
        return big.join(small_b, keys, how)

    # At most rows/hot_key_rows keys: small, computed once and shared by
    # both sides of the join.
    hot = (big.groupBy(*keys).count().where(F.col("count") > hot_key_rows)
           .select(*keys, F.lit(True).alias("_hot"))).cache()
    hot_b = broadcast_if_small(hot, max_broadcast_rows)
    hot = hot_b if hot_b is not None else hot
    salt_cols = [c for c in big.columns if c not in keys] or keys
    big_s = (big.join(hot, keys, "left")
             .withColumn("_salt", F.when(F.col("_hot"), F.pmod(F.xxhash64(*salt_cols), F.lit(salt_buckets)))
                         .otherwise(F.lit(0)))
             .drop("_hot"))
    small_s = (small.join(hot, keys, "left")
               .withColumn("_salt", F.explode(F.when(F.col("_hot"), F.sequence(F.lit(0), F.lit(salt_buckets - 1)))
                                              .otherwise(F.array(F.lit(0)))))
               .drop("_hot"))
    return big_s.join(small_s, keys + ["_salt"], how).drop("_salt")
