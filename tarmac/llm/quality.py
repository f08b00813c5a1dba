"""Quality rules: repetition within a text, and perplexity under an n-gram
model of the whole corpus.

The model is a modified Kneser-Ney model of characters, in any script.  Spark
counts the n-grams of all documents and works out their probabilities; their
number grows with the corpus.  The most frequent ones are sent to every task
as a sorted array of hashes, and each text's other n-grams are joined with the
rest of the model.  Per language, the spread of all documents' scores sets an
upper and a lower limit: text far less predictable than its language is noise,
text far more predictable is repetition, tables or capitals.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.llm import text
from tarmac.session import materialize

ORDER = 5
REPEAT_WIDTH = 5
COMMON = 1 << 20
"""Most n-grams that are sent to every task."""
HELD = 1 << 19
"""Different n-grams that a task adds up before it hands them on."""
NAT = 1_000_000
"""Log probabilities are whole millionths, so that sums don't depend on their order."""

SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))


def _letters(block: text.Block) -> tuple[np.ndarray, np.ndarray]:
    """Every character of a block as the number that its UTF-8 bytes form,
    and for each document the number of characters before it."""
    lead = (block.data & 0xC0) != 0x80
    lead[block.offsets[:-1][np.diff(block.offsets) > 0]] = True
    starts = np.flatnonzero(lead)
    sizes = np.diff(starts, append=len(block.data))
    letters = block.data[starts].astype(np.uint32)
    for k in range(1, 4):
        longer = np.flatnonzero(sizes > k)
        letters[longer] = letters[longer] << np.uint32(8) | block.data[starts[longer] + k]
    return letters, np.searchsorted(starts, block.offsets)


def _names(letters: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the n-grams within documents begin, and their hashes."""
    at = np.flatnonzero(text.inside_rows(bounds, ORDER))
    return at, text.windows(text.mix(letters.astype(np.uint64)), ORDER)[at].view(np.int64)


def _add_up(parts: list[tuple[np.ndarray, ...]]) -> tuple[np.ndarray, ...]:
    """One entry for each different n-gram of several counts."""
    names, grams, uses = (np.concatenate(column) for column in zip(*parts, strict=True))
    order = np.argsort(names)
    first = np.flatnonzero(np.diff(names[order], prepend=names[order[0]] - 1))
    return names[order[first]], grams[order[first]], np.add.reduceat(uses[order], first)


def _counted(parts: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
    names, grams, uses = _add_up(parts)
    grams = pa.FixedSizeBinaryArray.from_buffers(pa.binary(4 * ORDER), len(names), [None, pa.py_buffer(grams.tobytes())])
    return pa.RecordBatch.from_arrays([pa.array(names), grams.cast(pa.binary()), pa.array(uses)], ["name", "gram", "uses"])


def count_ngrams(docs: DataFrame) -> DataFrame:
    """``name, gram, uses`` over the whole texts of all documents: a hash, four
    bytes for each character, and how often the n-gram occurs."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, held = [], 0
        for batch in batches:
            for block in text.blocks(batch.column("text")):
                letters, bounds = _letters(block)
                at, names = _names(letters, bounds)
                if not len(at):
                    continue
                names, first, uses = np.unique(names, return_index=True, return_counts=True)
                parts.append((names, letters[at[first][:, None] + np.arange(ORDER)], uses))
                held += len(names)
                if held > HELD:
                    parts = [_add_up(parts)]
                    held = len(parts[0][0])
                if held > HELD // 2 and len(parts) == 1:
                    yield _counted(parts)
                    parts, held = [], 0
        if parts:
            yield _counted(parts)

    counted = docs.select(F.col("text").cast("string")).mapInArrow(count, "name long, gram binary, uses long")
    return counted.groupBy("name", "gram").agg(F.sum("uses").alias("uses"))


def _discounts(grams: DataFrame) -> list[float]:
    """What is taken from n-grams seen once, twice, and more often.

    A text is judged by a model that has read it.  What was seen once was seen
    in that text alone, so it says nothing about others and is taken whole.
    """
    n1, n2, n3, n4 = (max(1, n) for n in grams.agg(*(F.count_if(F.col("uses") == k) for k in (1, 2, 3, 4))).first())
    y = n1 / (n1 + 2 * n2)
    return [1.0, min(1.9, max(0.1, 2 - 3 * y * n3 / n2)), min(2.9, max(0.1, 3 - 4 * y * n4 / n3))]


def ngram_costs(counted: DataFrame) -> DataFrame:
    """``name, uses, cost`` of every n-gram: the negative log probability of
    its last character after the others, in millionths."""
    levels = [counted]
    for _ in range(ORDER - 1):
        # A lower order counts in how many different places an n-gram continues a text.
        shorter = F.expr("substring(gram, 5)").alias("gram")
        levels.append(materialize(levels[-1].select(shorter).groupBy("gram").agg(F.count("*").alias("uses")), "shorter-ngrams"))
    lower = None
    for size, level in enumerate(reversed(levels), 1):
        once, twice, more = _discounts(level)
        taken = F.when(F.col("uses") == 1, once).when(F.col("uses") == 2, twice).otherwise(more)
        context = Window.partitionBy(F.expr(f"substring(gram, 1, {4 * size - 4})"))
        total = F.sum("uses").over(context)
        level = level.withColumns({"share": (F.col("uses") - taken) / total, "left": F.sum(taken).over(context) / total})
        if lower is None:
            level = level.withColumn("below", 1 / F.lit(max(1, level.count())))
        else:
            below = lower.select(F.col("gram").alias("end"), F.col("chance").alias("below"))
            level = level.join(below, F.expr("substring(gram, 5)") == F.col("end"))
        lower = level.withColumn("chance", F.col("share") + F.col("left") * F.col("below"))
    return lower.select("name", "uses", F.round(-NAT * F.log("chance")).cast("long").alias("cost"))


def _split_common(costs: DataFrame) -> tuple[pa.Table, DataFrame]:
    """The most frequent n-grams, sorted by hash, and all others."""
    step = F.floor(8 * F.log2("uses"))
    lowest, total = 0, 0
    for row in sorted(costs.groupBy(step.alias("step")).count().collect(), reverse=True):  # at most 8 * 64 rows
        total += row["count"]
        if total > COMMON:
            lowest = row["step"] + 1
            break
    return costs.where(step >= lowest).select("name", "cost").toArrow().sort_by("name"), costs.where(step < lowest)


def _slots(names: np.ndarray, bits: int) -> np.ndarray:
    """The first ``bits`` bits of signed hashes, in the order of the hashes."""
    return (names >> np.int64(64 - bits)) + np.int64(1 << (bits - 1))


class _Places:
    """Where values belong among sorted hashes, as ``np.searchsorted`` says.

    Hashes are spread evenly, so their first bits lead to the place or close
    to it, with far fewer steps through memory than a binary search takes.
    """

    def __init__(self, hashes: np.ndarray):
        self.bits = len(hashes).bit_length() + 1
        self.hashes = np.append(hashes, np.iinfo(np.int64).max)
        self.first = np.zeros((1 << self.bits) + 1, np.int32)
        np.cumsum(np.bincount(_slots(hashes, self.bits), minlength=1 << self.bits), out=self.first[1:])

    def find(self, values: np.ndarray) -> np.ndarray:
        places = self.first[_slots(values, self.bits)]
        behind = np.flatnonzero(self.hashes[places] < values)
        while len(behind):
            places[behind] += 1
            behind = behind[self.hashes[places[behind]] < values[behind]]
        return places


def _measure(block: text.Block, common: np.ndarray, costs: np.ndarray, places: _Places) -> dict[str, np.ndarray]:
    """All figures of the documents of a block, given the sorted hashes of
    common n-grams, their costs and the way to find them."""
    starts, ends, bounds = block.words(text.NOT_SPACE)
    hashed = block.hasher()
    words = hashed(starts, ends)
    characters = (block.data & 0xC0) != 0x80
    in_word = text.NOT_SPACE[block.data]

    repeats = np.zeros(len(words), bool)
    at = np.flatnonzero(text.inside_rows(bounds, REPEAT_WIDTH))
    if len(at):
        row = np.searchsorted(bounds, at, "right").astype(np.uint64)
        names = text.mix(text.windows(words, REPEAT_WIDTH)[at] + text.mix(row))
        order = np.argsort(names)
        same = names[order][1:] == names[order][:-1]
        twice = np.zeros(len(at), bool)
        twice[order[1:][same]] = True
        twice[order[:-1][same]] = True
        repeats = text.covered(at[twice], REPEAT_WIDTH, len(words))

    # Lines begin after a line feed or with their document.
    first = np.unique(np.concatenate((np.flatnonzero(block.data == 10) + 1, block.offsets)))
    first, last = first[:-1], first[1:]
    last = last - (block.data[last - 1] == 10)
    filled = np.searchsorted(starts, last) > np.searchsorted(starts, first)
    first, last = first[filled], last[filled]
    owner = np.searchsorted(block.offsets, first, "right") - 1
    names = text.mix(hashed(first, last) + text.mix(owner.astype(np.uint64)))
    _, earliest = np.unique(names, return_index=True)
    again = np.ones(len(names), bool)
    again[earliest] = False

    letters, edges = _letters(block)
    at, names = _names(letters, edges)
    within = np.searchsorted(at, edges)
    place = np.minimum(places.find(names), max(0, len(common) - 1))
    known = common[place] == names if len(common) else np.zeros(len(names), bool)
    cost = np.where(known, costs[place], 0) if len(common) else np.zeros(len(names), np.int64)
    return {
        "n_words": np.diff(bounds),
        "word_chars": text.sums_by_row(characters & in_word, block.offsets),
        "n_symbols": text.sums_by_row(SYMBOL[block.data], block.offsets),
        "n_dup_lines": np.bincount(owner[again], minlength=block.rows),
        "n_repeat_words": text.sums_by_row(repeats, bounds),
        "n_letters": np.diff(within),
        "cost": text.sums_by_row(cost, within),
        "n_rare": text.sums_by_row(~known, within),
        "rare": names[~known],
    }


SALTS = 64
"""Parts into which the documents of one language are dealt for the join."""
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_letters", "cost"]


def judge_quality(docs: DataFrame, spread: float = 2.0, noise: float = 2.0, floor: float = 0.04) -> DataFrame:
    """Figures and verdict for every document.

    A text fails the base rules with fewer than 10 words, or with more than a
    fifth of its words in 5-word windows that it has twice or more.  Any other
    text is kept if ``surprise``, the model's mean negative log probability of
    a character (the log of the perplexity), is within its language's limits:
    the median, give or take ``spread`` times the distance between quartiles,
    ``floor`` at least, and ``noise`` divided by the root of the text's
    length, since short texts vary by chance.

    Returns one row per input row: ``doc_id, n_words, word_chars, n_symbols,
    n_dup_lines, n_repeat_words, surprise, base_failed, kept``.  Null, empty
    and blank texts have no words and fail.  Documents without a language are
    a language of their own.  Other columns are ignored.
    """
    docs = docs.select("doc_id", F.col("text").cast("string"), F.coalesce(F.col("lang").cast("string"), F.lit("")).alias("lang"))
    costs = materialize(ngram_costs(materialize(count_ngrams(docs), "ngram-counts")), "ngram-costs")
    common, others = _split_common(costs)
    shared = docs.sparkSession.sparkContext.broadcast((common["name"].to_numpy(), common["cost"].to_numpy()))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places = _Places(shared.value[0])
        for batch in batches:
            if not batch.num_rows:
                continue
            parts = [_measure(block, *shared.value, places) for block in text.blocks(batch.column("text"))]
            columns = {name: np.concatenate([part[name] for part in parts]) for name in [*COUNTS, "n_rare", "rare"]}
            ends = np.concatenate(([0], np.cumsum(columns["n_rare"]))).astype(np.int32)
            arrays = [pa.array(columns[name], pa.int64()) for name in COUNTS] + [pa.ListArray.from_arrays(pa.array(ends), pa.array(columns["rare"]))]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("lang"), *arrays], ["doc_id", "lang", *COUNTS, "rare"])

    kind = dict(docs.dtypes)["doc_id"]
    figures = docs.mapInArrow(score, f"doc_id {kind}, lang string, {', '.join(f'{name} long' for name in COUNTS)}, rare array<long>")
    figures = materialize(figures.withColumn("row", F.monotonically_increasing_id()), "quality-figures")
    rest = figures.select("row", F.explode("rare").alias("name")).join(others.select("name", F.col("cost").alias("more")), "name")
    scored = figures.drop("rare").join(rest.groupBy("row").agg(F.sum("more").alias("more")), "row", "left")
    surprise = F.try_divide(F.col("cost") + F.coalesce("more", F.lit(0)), NAT * F.col("n_letters"))
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    scored = materialize(scored.withColumns({"surprise": surprise, "base_failed": failed}), "quality-scores")
    quartiles = F.percentile_approx("surprise", [0.25, 0.5, 0.75], 10000)
    limits = scored.where("not base_failed").groupBy("lang").agg(quartiles.alias("q"))
    width = F.greatest(spread * (F.col("q")[2] - F.col("q")[0]), F.lit(floor)) + noise / F.sqrt("n_letters")
    inside = F.abs(F.col("surprise") - F.col("q")[1]) <= width
    salted = limits.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    dealt = scored.withColumn("salt", F.pmod(F.xxhash64("doc_id", "surprise"), F.lit(SALTS)).cast("int"))
    return dealt.join(salted, ["lang", "salt"], "left").select(
        "doc_id", *COUNTS[:5], "surprise", "base_failed", (~F.col("base_failed") & F.coalesce(inside, F.lit(True))).alias("kept")
    )


def corpus_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality figures and verdict of every document."""
    return judge_quality(spark.read.parquet(f"{data_dir}/documents.parquet"))
