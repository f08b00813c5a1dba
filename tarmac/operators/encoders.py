"""Feature encoders, all fitted on training rows only.

Stateless encoders are column expressions; stateful ones keep a small
fitted table (one row per category or key) applied by a size-checked
broadcast join.  One-hot encoding uses ``pyspark.ml``: ``StringIndexer``
(alphabetical, unseen values kept in an extra bucket) then
``OneHotEncoder(dropLast=True)``, which drops exactly that bucket, so an
unseen value encodes as all zeros.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, NumericType

from tarmac.config import MISSING_CATEGORY
from tarmac.functions.columns import blank
from tarmac.functions.skew import broadcast_if_small


def normalize_missing(df: DataFrame, core: tuple[str, ...], text: tuple[str, ...],
                      numeric: tuple[str, ...] = ()) -> DataFrame:
    """Core text: '' becomes null.  Non-core text: null or '' becomes the
    constant category.  Numbers: NaN becomes null."""
    out = {c: F.when(F.col(c) == F.lit(""), F.lit(None).cast("string")).otherwise(F.col(c)) for c in core}
    out.update({c: F.when(blank(c), F.lit(MISSING_CATEGORY)).otherwise(F.col(c)) for c in text if c not in core})
    out.update({c: F.nanvl(F.col(c).cast("double"), F.lit(None).cast("double")) for c in numeric})
    return df.withColumns(out) if out else df


def terminal_of(stand) -> Column:
    """Leading run of ASCII letters; else the first decimal digit; else null."""
    s = F.col(stand) if isinstance(stand, str) else stand
    letters = F.regexp_extract(s, r"^[A-Za-z]+", 0)
    digit = F.regexp_extract(s, r"[0-9]", 0)
    return (F.when(s.isNull(), F.lit(None).cast("string"))
            .when(letters != F.lit(""), letters)
            .when(digit != F.lit(""), digit)
            .otherwise(F.lit(None).cast("string")))


def with_terminal(df: DataFrame, stand: str = "arrival_stand_actual", out: str = "terminal") -> DataFrame:
    return df.withColumn(out, terminal_of(stand))


def with_aircraft_class(df: DataFrame, lookup: DataFrame, out: str = "aircraft_class") -> DataFrame:
    """Class through the type lookup, exact text; 'OTHER' when the type is
    null, empty or unknown.  The lookup has one row per type (a few hundred)."""
    small = lookup.select(F.col("aircraft_type").alias("_type"), F.col("category").alias("_class"))
    small = broadcast_if_small(small) or small
    joined = df.join(small, df["aircraft_type"] == small["_type"], "left")
    return joined.withColumn(out, F.coalesce(F.col("_class"), F.lit("OTHER"))).drop("_type", "_class")


@dataclass
class MeanEncoderModel:
    keys: tuple[str, ...]
    output_col: str
    table: DataFrame

    def transform(self, df: DataFrame) -> DataFrame:
        t = self.table.withColumnRenamed("value", "_mean_value")
        small = broadcast_if_small(t) or t
        out = df.join(small, list(self.keys), "left")
        return out.withColumn(self.output_col, F.coalesce(F.col("_mean_value"), F.lit(0.0))).drop("_mean_value")

    def save(self, path: str) -> None:
        self.table.write.mode("overwrite").parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str, keys, output_col) -> "MeanEncoderModel":
        return cls(tuple(keys), output_col, spark.read.parquet(path))


def fit_mean_encoder(train: DataFrame, keys: tuple[str, ...], target: str, output_col: str) -> MeanEncoderModel:
    """Mean training target per key (names compare exactly); unseen keys get 0."""
    table = train.groupBy(*keys).agg(F.avg(F.col(target)).cast("double").alias("value")).cache()
    return MeanEncoderModel(tuple(keys), output_col, table)


def vocabulary(train: DataFrame, features: tuple[str, ...]) -> DataFrame:
    """(feature, category, category_index): distinct non-null training values
    per feature, numbered from 0 in ascending UTF-8 byte order."""
    parts = [train.select(F.lit(f).alias("feature"), F.col(f).cast("string").alias("category")) for f in features]
    cats = parts[0]
    for p in parts[1:]:
        cats = cats.unionByName(p)
    cats = cats.where(F.col("category").isNotNull()).distinct()
    order = Window.partitionBy("feature").orderBy(F.col("category").cast("binary"))
    return cats.withColumn("category_index", (F.row_number().over(order) - 1).cast("int"))


def numeric_as_double(df: DataFrame, cols: tuple[str, ...]) -> DataFrame:
    """Numbers and booleans as doubles, missing as 0."""
    out = {}
    for c in cols:
        dtype = df.schema[c].dataType
        if isinstance(dtype, (BooleanType, NumericType)):
            out[c] = F.coalesce(F.col(c).cast("double"), F.lit(0.0))
    return df.withColumns(out) if out else df


def one_hot_pipeline(categorical: tuple[str, ...], numeric: tuple[str, ...],
                     features_col: str = "features") -> Pipeline:
    """Indexers, one-hot encoders and the assembler, in a fixed column
    order: categorical blocks first, then numeric columns."""
    indexers = [StringIndexer(inputCol=c, outputCol=f"{c}__idx", handleInvalid="keep",
                              stringOrderType="alphabetAsc") for c in categorical]
    encoder = OneHotEncoder(inputCols=[f"{c}__idx" for c in categorical],
                            outputCols=[f"{c}__oh" for c in categorical], dropLast=True, handleInvalid="keep")
    assembler = VectorAssembler(inputCols=[f"{c}__oh" for c in categorical] + list(numeric),
                                outputCol=features_col, handleInvalid="keep")
    return Pipeline(stages=[*indexers, encoder, assembler])
