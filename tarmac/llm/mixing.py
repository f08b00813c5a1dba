"""Mixing of sources by target weight, as a fair queue would serve them.

Every source is a queue of its documents in shuffled order, as often over as its
target needs.  A document's virtual finish time is the number of words of its
queue up to its own end, divided by the source's target.  The mix takes documents
by finish time, over all sources, until its budget of words is used up, so any
stretch of it holds the sources in about their target shares.

Running sums over a whole queue, or over the whole mix, are taken in slices of
bounded size: a sum within each slice, and one over the slices' totals.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.functions.skew import broadcast_if_small
from tarmac.session import materialize

WORD = r"[^\x20\x09-\x0D]+"
SLICE_ROWS = 10_000
"""Documents whose words one task sums up at a time."""


def _join_sources(rows: DataFrame, sources: DataFrame) -> DataFrame:
    """Add the columns of a table with one row per source; null matches null."""
    sources = sources.withColumnRenamed("source", "named")
    return rows.join(broadcast_if_small(sources) or sources, F.col("source").eqNullSafe(F.col("named"))).drop("named")


def _words_before(rows: DataFrame, keys: list[str], order: list[str | Column]) -> DataFrame:
    """Add ``before``: the words of all rows that come earlier under ``keys``,
    by ``slice`` and within it by ``order``."""
    within = Window.partitionBy(*keys, "slice").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    totals = rows.groupBy(*keys, "slice").agg(F.sum("words").alias("total"))
    # One row per slice; without keys these are all slices of the mix.
    earlier = Window.partitionBy(*(keys or [F.lit(0)])).orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.select(*(F.col(k).alias(f"its_{k}") for k in [*keys, "slice"]), F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("earlier"))
    same = F.lit(True)
    for key in [*keys, "slice"]:
        same = same & F.col(key).eqNullSafe(F.col(f"its_{key}"))
    found = rows.withColumn("inside", F.coalesce(F.sum("words").over(within), F.lit(0)))
    found = found.join(broadcast_if_small(totals) or totals, same).drop(*(f"its_{k}" for k in [*keys, "slice"]))
    return found.withColumn("before", F.col("earlier") + F.col("inside")).drop("earlier", "inside")


def share_budget(sources: DataFrame, budget: Column, most: int) -> DataFrame:
    """Add ``target`` to a table of ``source, source_size, weight``: the
    budget shared by weight, where no source gets over ``most`` times its size and
    what it can't take goes to the others, by weight.

    Sources that reach their limit are those with the least size for their
    weight.  So one pass in that order finds them: a source is free as soon as the
    rest of the budget, shared among it and all later ones, is within its limit.
    """
    order = Window.partitionBy(F.lit(0)).orderBy(F.col("source_size") / F.col("weight"), F.col("source").asc_nulls_first())
    before, onward = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    limit = F.lit(most) * F.col("source_size")
    level = (F.col("budget") - F.coalesce(F.sum(limit).over(before), F.lit(0))) / F.sum("weight").over(onward)
    level = F.when(level * F.col("weight") <= limit, level)
    found = sources.withColumn("budget", budget).withColumn("level", level)
    free = F.first("level", ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, 0))
    return found.withColumn("target", F.coalesce(free * F.col("weight"), limit).cast("double")).drop("level", "budget")


def mix_sources(sizes: DataFrame, targets: DataFrame, seed: int = 0) -> DataFrame:
    """The mix, in order: one row per document and time that it is taken.

    ``sizes`` is a stored table of ``row`` (a unique number), ``doc_id``,
    ``source`` and ``size`` in words; ``targets`` has ``source``, ``source_size``,
    ``documents`` and ``target``, and its targets add up to the budget.  Returns
    ``row, doc_id, source, round`` (how often the document came before), ``words``
    taken, ``finish`` (virtual time) and ``before``, the words of the mix before it.

    A document across its source's target is cut there, and one across the end
    of the budget is cut too, so a source of few long documents also meets its
    target.  Documents without words and sources without a target take no part.
    Documents of equal ``doc_id`` and size are interchangeable; all else depends on
    the rows and ``seed`` only.
    """
    rounds = F.ceil(F.col("target") / F.col("source_size")).cast("int")
    queue = _join_sources(sizes.where("size > 0").withColumnRenamed("size", "words"), targets.where("target > 0"))
    queue = queue.withColumn("round", F.explode(F.sequence(F.lit(0), rounds - 1)))
    queue = queue.withColumn("shuffled", F.xxhash64(F.lit(seed), "round", F.col("doc_id").cast("string")))
    place = F.shiftrightunsigned("shuffled", 11) / F.lit(float(1 << 53))
    slices = F.ceil(F.col("documents") / SLICE_ROWS)
    queue = queue.withColumn("slice", F.floor((F.col("round") + place) * slices))
    # Shifting out low bits keeps the order, but for the sign bit, which it puts last.
    order = [F.col("shuffled") < 0, F.col("shuffled"), F.col("doc_id"), F.col("words"), F.col("row")]
    queue = _words_before(queue, ["source"], order)

    # Cut the document that reaches across the target: its rest finishes after time 1.
    fits = F.floor("target") - F.col("before")
    parts = F.when((fits > 0) & (fits < F.col("words")), F.array(fits, F.col("words") - fits)).otherwise(F.array("words"))
    queue = queue.select("row", "doc_id", "source", "round", "target", "before", "documents", F.posexplode(parts).alias("part", "words"), F.col("words").alias("whole"))
    end = F.when(F.col("part") == 1, F.col("before") + F.col("whole")).otherwise(F.col("before") + F.col("words"))
    queue = queue.withColumn("finish", end / F.col("target")).drop("before", "whole")

    budget, documents = targets.agg(F.round(F.sum("target")).cast("long"), F.sum("documents")).first()
    if not budget:
        return queue.select("row", "doc_id", "source", "round", "words", "finish", F.lit(0).cast("long").alias("before")).limit(0)
    # Each stretch of virtual time holds about equally many words, so equal stretches make even slices.
    queue = queue.withColumn("slice", F.floor(F.col("finish") * -(-documents // SLICE_ROWS)))
    order = [F.col("finish"), F.col("source"), F.col("round"), F.col("doc_id"), F.col("part"), F.col("row")]
    served = _words_before(queue, [], order).where(F.col("before") < budget)
    served = served.withColumn("words", F.least(F.col("words"), F.lit(budget) - F.col("before")))
    return served.select("row", "doc_id", "source", "round", "words", "finish", "before").orderBy("before")


def measure(docs: DataFrame) -> DataFrame:
    """Stored table of every document's size in words; null text has none."""
    size = F.coalesce(F.regexp_count(F.col("text").cast("string"), F.lit(WORD)), F.lit(0)).cast("long")
    return materialize(docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "source", size.alias("size")), "document-sizes")


def source_sizes(sizes: DataFrame) -> DataFrame:
    """Words and documents of every source."""
    return sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("documents"))


def mix_documents(docs: DataFrame, weights: tuple[int, ...] = (5, 2, 1), most: int = 3) -> DataFrame:
    """How much of each document a mix takes that is as large as all of them.

    Sources in the order of their names (null last) weigh ``weights``, repeated
    as needed.  Returns one row per input row: ``doc_id``, ``size`` in words,
    ``source_size``, ``target`` (its source's) and ``taken``, the words that the mix
    takes from it, up to ``most`` times its size.  Rows that repeat count each by
    itself; other columns are ignored.
    """
    sizes = measure(docs)
    sources = source_sizes(sizes)
    turn = F.row_number().over(Window.partitionBy(F.lit(0)).orderBy(F.col("source").asc_nulls_last()))
    weight = F.element_at(F.array(*map(F.lit, weights)), (turn - 1) % len(weights) + 1)
    total = sizes.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0]
    targets = materialize(share_budget(sources.withColumn("weight", weight), F.lit(total), most), "source-targets")
    taken = mix_sources(sizes, targets).groupBy("row").agg(F.sum("words").alias("taken"))
    found = _join_sources(sizes, targets).join(taken, "row", "left")
    return found.select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken"))


def corpus_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix of all sources takes from every document."""
    return mix_documents(spark.read.parquet(f"{data_dir}/documents.parquet"))
