"""Group baseline: the training target's quantile or mean per group key.

The fitted state is one small table (one row per key value) and one
default, the median of the group values, for unseen or null keys.  It is
applied with a size-checked broadcast join.
"""

from __future__ import annotations

import json
import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.functions.quantiles import exact_quantiles, quantile_of
from tarmac.functions.skew import broadcast_if_small


@dataclass
class GroupBaselineModel:
    keys: tuple[str, ...]
    table: DataFrame | None
    default: float | None
    output_col: str = "predicted_baseline"

    def transform(self, df: DataFrame) -> DataFrame:
        default = F.lit(self.default).cast("double")
        if not self.keys:
            return df.withColumn(self.output_col, default)
        table = self.table.withColumnRenamed("value", "_baseline_value")
        small = broadcast_if_small(table) or table
        joined = df.join(small, list(self.keys), "left")
        return joined.withColumn(self.output_col, F.coalesce(F.col("_baseline_value"), default)).drop(
            "_baseline_value")

    def save(self, path: str) -> None:
        spark = self.table.sparkSession if self.table is not None else SparkSession.builder.getOrCreate()
        meta = {"keys": list(self.keys), "default": self.default, "output_col": self.output_col}
        spark.createDataFrame([(json.dumps(meta),)], "meta string").write.mode("overwrite").text(
            os.path.join(path, "meta"))
        if self.table is not None:
            self.table.write.mode("overwrite").parquet(os.path.join(path, "table"))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "GroupBaselineModel":
        meta = json.loads(spark.read.text(os.path.join(path, "meta")).first()[0])
        keys = tuple(meta["keys"])
        table = spark.read.parquet(os.path.join(path, "table")) if keys else None
        return cls(keys, table, meta["default"], meta["output_col"])


@dataclass
class GroupBaseline:
    """Estimator of :class:`GroupBaselineModel`: fit on training rows."""

    keys: tuple[str, ...]
    target: str
    how: str = "quantile"
    quantile: float = 0.2

    def fit(self, train: DataFrame) -> GroupBaselineModel:
        if self.how not in ("mean", "quantile"):
            raise ValueError(f"unknown baseline aggregate {self.how!r}")
        mean = F.avg(self.target).cast("double").alias("value")
        if not self.keys:
            default = quantile_of(train, self.target, self.quantile) if self.how == "quantile" else train.agg(mean).first()["value"]
            return GroupBaselineModel((), None, default)
        known = F.lit(True)
        for k in self.keys:
            known = known & F.col(k).isNotNull()
        # The fitted table is tiny (one row per key value); keep it cached and
        # read the default from it in one more small job.
        rows = train.where(known)
        table = exact_quantiles(rows, self.keys, {"value": (self.target, self.quantile)}) if self.how == "quantile" else rows.groupBy(*self.keys).agg(mean)
        table = table.cache()
        default = quantile_of(table, "value", 0.5)
        return GroupBaselineModel(tuple(self.keys), table, default)
