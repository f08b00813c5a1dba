"""Tables that are updated part by part, and never half.

A part's rows lie in a folder that is written once.  A manifest names the present
folder of every part of every table in the store.  An update writes new folders for
the parts that it changes, then one new manifest: until that is complete, readers
see the state before, whatever else was written.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

PART = "part"


def flight_day(gufi: str | Column = "gufi") -> Column:
    """The day inside a flight key: rows of new flights fall into few parts."""
    day = F.regexp_extract(gufi, r"\.(\d{6})\.\d{4}\.", 1)
    return F.when(day == "", F.lit("none")).otherwise(F.coalesce(day, F.lit("none")))


class PartStore:
    """Tables under one folder that change together."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark, self.path = spark, path.rstrip("/")

    def _names(self, folder: str) -> list[str]:
        """Names in a folder, none if it does not exist."""
        jvm = self.spark.sparkContext._jvm
        place = jvm.org.apache.hadoop.fs.Path(folder)
        files = place.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        return [found.getPath().getName() for found in files.listStatus(place)] if files.exists(place) else []

    def _latest(self) -> tuple[int, dict[str, dict[str, str]]]:
        for name in sorted(self._names(f"{self.path}/manifests"), reverse=True):
            folder = f"{self.path}/manifests/{name}"
            if "_SUCCESS" in self._names(folder):
                return int(name), json.loads(self.spark.read.text(folder).first()[0])
        return 0, {}

    def parts(self, table: str) -> set[str]:
        """Names of all parts, also of those that are empty."""
        return set(self._latest()[1].get(table, {}))

    def read(self, table: str, parts: Iterable[str] | None = None, schema: StructType | None = None) -> DataFrame | None:
        """Rows of the given parts, or of all; None if there are none."""
        current = self._latest()[1].get(table, {})
        folders = [folder for part, folder in current.items() if folder and (parts is None or part in parts)]
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        return reader.parquet(*folders) if folders else None

    def update(self, changes: dict[str, tuple[DataFrame, Iterable[str]]]) -> None:
        """Replace parts of some tables: for each, its new rows with the text column
        ``part``, and the names of all parts replaced, also those left empty."""
        number, manifest = self._latest()
        for table, (rows, replaced) in changes.items():
            folder = f"{self.path}/{table}/{uuid.uuid4().hex}"
            rows.write.partitionBy(PART).parquet(folder)
            written = {unquote(name.removeprefix(f"{PART}=")): f"{folder}/{name}" for name in self._names(folder) if name.startswith(f"{PART}=")}
            manifest[table] = manifest.get(table, {}) | dict.fromkeys(replaced, "") | written
        self._publish(number + 1, manifest)

    def _publish(self, number: int, manifest: dict[str, dict[str, str]]) -> None:
        """Spark marks the folder complete only when all of it is written."""
        text = self.spark.createDataFrame([(json.dumps(manifest),)], "value string").coalesce(1)
        text.write.mode("overwrite").text(f"{self.path}/manifests/{number:012d}")
