"""Benchmark passages in the corpus: a prefix-filtered join of word windows.

A document is searched for every window of consecutive words of a benchmark
item.  A window can only occur where all its shingles do, so it is enough to
look for one of them, its prefix: the shingle that is rarest in the corpus.
Where a prefix occurs, the window's length and the prefix's position in it
fix one stretch of the document, which is compared word by word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.llm import sieve, text
from tarmac.session import materialize

SHINGLE = 3
SALTS = 16
"""Parts into which the occurrences of one shingle are dealt for the join."""


def _items(benchmark: DataFrame, width: int) -> DataFrame:
    """Words and shingle hashes of every item; shorter items than a shingle
    have one of all their words."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, shingles = [], []
            for block in text.blocks(batch.column("text")):
                starts, ends, bounds = block.words(text.ALPHANUMERIC)
                hashes = block.hasher(lower=True)(starts, ends)
                joined = text.joined_words(text.LOWER[block.data], starts, ends, bounds)
                words += [one.split(" ") if one else [] for one in joined]
                for low, high in zip(bounds[:-1], bounds[1:], strict=True):
                    shingles.append(text.windows(hashes[low:high], max(1, min(SHINGLE, high - low))).view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch.column("item_id"), pa.array(words, pa.list_(pa.string())), pa.array(shingles, pa.list_(pa.int64()))], ["item_id", "words", "shingles"]
            )

    items = benchmark.select(F.col("item_id").cast("string"), F.col("text").cast("string"))
    items = items.mapInArrow(cut, "item_id string, words array<string>, shingles array<long>").where("size(words) > 0")
    return items.withColumn("width", F.least(F.size("words"), F.lit(width))).withColumn("gram", F.least("width", F.lit(SHINGLE)))


def _spots(block: text.Block, wanted, grams: list[int]) -> Iterator[tuple]:
    """Word table of a block and the positions of wanted shingles."""
    starts, ends, bounds = block.words(text.ALPHANUMERIC)
    hashes = block.hasher(lower=True)(starts, ends)
    for gram in grams:
        shingles = text.windows(hashes, gram)
        at = np.flatnonzero(text.inside_rows(bounds, gram) & sieve.passes(wanted, shingles))
        yield starts, ends, bounds, shingles, at


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, width: int = 13) -> DataFrame:
    """Count the words of each document that lie in a passage of a benchmark.

    A passage is any ``width`` consecutive words of an item, or a whole item
    of fewer words.  Words are runs of ASCII letters, digits and non-ASCII
    characters, lower-cased (A to Z).  Returns one row per input row:
    ``doc_id, n_words, n_hit`` and ``items``, the sorted ids of the items
    found.  Null and empty texts have no words; items without words are never
    found, items without an id mark words but are not listed.  Repeated rows
    and other columns of either table make no difference.
    """
    docs = docs.select("doc_id", F.col("text").cast("string"))
    items = materialize(_items(benchmark, width).withColumn("row", F.monotonically_increasing_id()), "benchmark-items")
    grams = sorted(row["gram"] for row in items.select("gram").distinct().collect())
    all_shingles = items.select(F.explode("shingles").alias("shingle")).distinct()
    known = sieve.build(all_shingles, F.col("shingle"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.zeros(0, np.uint64)]
            for block in text.blocks(batch.column("text")):
                found += [shingles[at] for _, _, _, shingles, at in _spots(block, known, grams)]
            names, uses = np.unique(np.concatenate(found), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(names.view(np.int64)), pa.array(uses, pa.int64())], ["shingle", "uses"])

    uses = docs.select("text").mapInArrow(count, "shingle long, uses long").groupBy("shingle").agg(F.sum("uses").alias("uses"))

    # The rarest shingle of each window.  A window with a shingle that no document has cannot occur.
    placed = items.select("row", F.posexplode("shingles").alias("at", "shingle"))
    rare = placed.join(uses, "shingle", "left").groupBy("row").agg(
        F.array_sort(F.collect_list(F.struct("at", F.coalesce("uses", F.lit(0)).alias("uses"), "shingle"))).alias("marks")
    )
    marks = F.transform("marks", lambda m: F.struct(m["uses"].alias("uses"), m["shingle"].alias("shingle"), m["at"].alias("at")))
    prefixes = (
        items.join(rare, "row")
        .withColumn("marks", marks)
        .withColumn("begin", F.explode(F.sequence(F.lit(0), F.size("words") - F.col("width"))))
        .withColumn("prefix", F.array_min(F.slice("marks", F.col("begin") + 1, F.col("width") - F.col("gram") + 1)))
        .where("prefix.uses > 0")
        .select(
            "item_id",
            F.col("prefix.shingle").alias("shingle"),
            (F.col("prefix.at") - F.col("begin")).alias("back"),
            F.slice("words", F.col("begin") + 1, F.col("width")).alias("window"),
        )
    )
    prefixes = materialize(prefixes.groupBy("shingle", "back", "window").agg(F.collect_set("item_id").alias("items")), "prefixes")
    wanted = sieve.build(prefixes.select("shingle").distinct(), F.col("shingle"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Occurrences of prefixes, each with the words around it."""
        for batch in batches:
            sizes, spots = [], [[] for _ in range(batch.num_rows)]
            for block in text.blocks(batch.column("text")):
                lowered = None
                for gram, (starts, ends, bounds, shingles, at) in zip(grams, _spots(block, wanted, grams), strict=True):
                    if gram == grams[0]:
                        sizes.append(np.diff(bounds))
                    if not len(at):
                        continue
                    lowered = text.LOWER[block.data].tobytes() if lowered is None else lowered
                    rows = np.searchsorted(bounds, at, "right") - 1
                    lows = np.maximum(bounds[rows], at - width + gram)
                    highs = np.minimum(bounds[rows + 1], at + width)
                    for spot, row, low, high in zip(at.tolist(), rows.tolist(), lows.tolist(), highs.tolist(), strict=True):
                        around = [lowered[s:e].decode("utf-8", "replace") for s, e in zip(starts[low:high].tolist(), ends[low:high].tolist(), strict=True)]
                        spots[block.first + row].append(
                            {"shingle": int(shingles[spot].view(np.int64)), "at": spot - int(bounds[row]), "low": low - int(bounds[row]), "around": around}
                        )
            kind = pa.list_(pa.struct([("shingle", pa.int64()), ("at", pa.int32()), ("low", pa.int32()), ("around", pa.list_(pa.string()))]))
            counts = np.concatenate(sizes) if sizes else np.zeros(batch.num_rows, np.int64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(spots, kind)], ["doc_id", "n_words", "spots"])

    if not grams:
        grams = [1]
    kind = dict(docs.dtypes)["doc_id"]
    found = docs.mapInArrow(
        search, f"doc_id {kind}, n_words long, spots array<struct<shingle: long, at: int, low: int, around: array<string>>>"
    )
    found = materialize(found.withColumn("row", F.monotonically_increasing_id()), "prefix-spots")

    spots = found.select("row", F.explode("spots").alias("spot")).select("row", "spot.*")
    spots = spots.withColumn("salt", F.pmod("row", F.lit(SALTS)))
    salted = prefixes.withColumn("salt", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(SALTS - 1).cast("long"))))
    begin = F.col("at") - F.col("back")
    hits = (
        spots.join(salted, ["shingle", "salt"])
        .where((begin >= F.col("low")) & (F.slice("around", F.greatest(begin - F.col("low"), F.lit(0)) + 1, F.size("window")) == F.col("window")))
        .select("row", begin.alias("begin"), (begin + F.size("window")).alias("end"), "items")
    )
    before = Window.partitionBy("row").orderBy("begin", "end").rowsBetween(Window.unboundedPreceding, -1)
    fresh = F.greatest(F.lit(0), F.col("end") - F.greatest("begin", F.coalesce(F.max("end").over(before), F.lit(0))))
    by_row = (
        hits.withColumn("fresh", fresh)
        .groupBy("row")
        .agg(F.sum("fresh").alias("n_hit"), F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"))
    )
    return found.select("row", "doc_id", "n_words").join(by_row, "row", "left").select(
        "doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"), F.coalesce("items", F.array().cast("array<string>")).alias("items")
    )


def is_contaminated():
    """At least one word in twenty lies in a benchmark passage."""
    return (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))


def corpus_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark passages of 13 words in every document."""
    found = find_benchmark_passages(spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
        is_contaminated().alias("contaminated"),
    )
