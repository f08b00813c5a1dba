"""Typed readers for the sources.

Every source is read with its declared schema, so that a file that drifts
fails loudly instead of changing types.  Floating columns have NaN turned
into null on read: in Spark ``NaN > 0`` is true, so range filters would
otherwise keep missing values.  A missing optional source reads as an empty
table with the declared columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StructType

from tarmac.sources.schemas import SCHEMAS

OPTIONAL_SOURCES = {"surface_summary"}


def source_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN by null in every floating column."""
    cols = []
    for field in df.schema.fields:
        if isinstance(field.dataType, (DoubleType, FloatType)):
            cols.append(F.nanvl(F.col(field.name), F.lit(None).cast(field.dataType)).alias(field.name))
        else:
            cols.append(F.col(field.name))
    return df.select(*cols)


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists, on the local disk or any Hadoop filesystem
    (plain paths and URIs alike)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    return spark.createDataFrame([], schema)


def read_source(spark: SparkSession, data_dir: str, name: str, *, keep_nan: bool = False) -> DataFrame:
    """Read source ``name`` from ``data_dir`` with its declared schema."""
    schema = SCHEMAS[name]
    path = source_path(data_dir, name)
    if name in OPTIONAL_SOURCES and not path_exists(spark, path):
        return empty_table(spark, schema)
    df = spark.read.schema(schema).parquet(path)
    return df if keep_nan else nan_to_null(df)


def read_optional_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """A snapshot whose consumer accepts an empty table: a missing path reads
    as zero rows with the declared columns."""
    if not path_exists(spark, path):
        return empty_table(spark, schema)
    return spark.read.schema(schema).option("header", True).csv(path)
