"""Removal of passages that an earlier document already has, by recompression.

Every document is rewritten in rounds: runs of one symbol become one symbol,
then neighbouring symbols of different classes become pairs.  The name of a
new symbol is a 64-bit hash of its parts, so that all tasks give equal text
equal names without exchanging a dictionary.  Inside a repeated passage the
rewriting sees the same symbols and makes the same choices, whatever stands
around the passage.

For each window of words the largest symbol that depends on the window alone
is its anchor; equal windows have equal anchors, and one anchor serves
several windows.  Spark counts in which documents each anchor occurs.  Only
windows with an anchor in two or more documents are then compared, by the
hash of all their words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm import sieve, text

ROUNDS = 2
CONTEXT = 6
"""Words from the start of a symbol that identify it as an anchor: few words
in a row are often equal by chance."""


def _rewrite(names: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """The words, then the new symbols of every round: name, first word,
    number of words, and the range of words that the symbol depends on.  A
    document's border counts as text outside the document."""
    first = np.arange(len(names))
    low, high = first.copy(), first + 1
    size = np.ones(len(names), np.int64)
    row = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    yield names, first, size, low, high
    for turn in range(2 * ROUNDS):
        if len(names) < 2:
            return
        same_row = row[1:] == row[:-1]
        if turn % 2 == 0:
            joined = same_row & (names[1:] == names[:-1])
        else:
            left = (names >> np.uint64(turn)) & np.uint64(1) == 0
            joined = same_row & left[:-1] & ~left[1:]
        opens = np.concatenate(([True], ~joined))
        begin = np.flatnonzero(opens)
        end = np.append(begin[1:], len(names)) - 1
        count = end - begin + 1
        # A symbol left of the group decides with it whether the group begins there.
        before = np.where(same_row[begin - 1] & (begin > 0), low[begin - 1], first[begin] - 1)
        after_row = np.append(same_row, False)[end]
        after = np.where(after_row, high[np.minimum(end + 1, len(names) - 1)], first[end] + size[end] + 1)
        if turn % 2:
            # In a pair both sides are taken; a single symbol looks at one neighbour only.
            single = count == 1
            before = np.where(single & ~left[begin], before, low[begin])
            after = np.where(single & left[end], after, high[end])
        low = np.minimum(low[begin], before)
        high = np.maximum(high[end], after)
        grown = np.flatnonzero(count > 1)
        parts = names[end[grown]] if turn % 2 else count[grown].astype(np.uint64)
        parts = text.mix(names[begin[grown]] * np.uint64(3) + text.mix(parts + np.uint64(turn + 1)))
        names = names[begin]
        names[grown] = parts
        size = first[end] + size[end] - first[begin]
        first, row = first[begin], row[begin]
        yield parts, first[grown], size[grown], low[grown], high[grown]


def anchors(names: np.ndarray, bounds: np.ndarray, width: int) -> np.ndarray:
    """Anchor of the window that begins at each word."""
    context = min(CONTEXT, width)
    following = text.windows(names, context) >> np.uint64(4)
    values, lows, spans = [], [], []
    for symbols, first, size, low, high in _rewrite(names, bounds):
        high = np.maximum(high, first + context)
        fits = np.flatnonzero((high - low <= width) & (low >= 0) & (first < len(following)))
        values.append((np.minimum(size[fits], 15).astype(np.uint64) << np.uint64(60)) | following[first[fits]])
        lows.append(low[fits])
        spans.append((high - low)[fits].astype(np.uint8))
    values, lows, spans = np.concatenate(values), np.concatenate(lows), np.concatenate(spans)
    order = np.argsort(spans, kind="stable")
    values, lows, cuts = values[order], lows[order], np.searchsorted(spans[order], np.arange(1, width + 2))
    # The best symbol within k words is the best within either k - 1 of them, or one that spans all k.
    best = np.zeros(len(names), np.uint64)
    for low, high in zip(cuts[:-1], cuts[1:], strict=True):
        np.maximum(best[:-1], best[1:], out=best[:-1])
        at = lows[low:high]
        best[at] = np.maximum(best[at], values[low:high])
    return best


def _windows(batch: pa.RecordBatch, width: int) -> Iterator[tuple[np.ndarray, ...]]:
    """For each block: word hashes, word bounds, window starts and anchors."""
    for block in text.blocks(batch.column("text")):
        starts, ends, bounds = block.words(text.NOT_SPACE)
        words = block.hasher()(starts, ends)
        at = np.flatnonzero(text.inside_rows(bounds, width))
        if len(at):
            yield block, words, bounds, at, anchors(words, bounds, width)[at]


def _shared_windows(docs: DataFrame, width: int) -> DataFrame:
    """Word positions, by document, at which a window begins that a document
    with a smaller ``doc_id`` has too: ``doc_id, starts array<int>``."""

    def anchor_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Smallest and largest document of each anchor in a batch."""
        for batch in batches:
            found, owner = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
            ids = batch.column("doc_id").to_numpy()
            for block, _, bounds, at, own in _windows(batch, width):
                row = np.searchsorted(bounds, at, "right") - 1
                new = np.concatenate(([True], (own[1:] != own[:-1]) | (row[1:] != row[:-1])))
                found.append(own[new])
                owner.append(ids[block.first + row[new]])
            names, docs_of = np.concatenate(found), np.concatenate(owner)
            order = np.argsort(names)
            names, docs_of = names[order], docs_of[order]
            begin = np.flatnonzero(np.concatenate(([True], names[1:] != names[:-1]))) if len(names) else np.zeros(0, np.int64)
            low = np.minimum.reduceat(docs_of, begin) if len(begin) else docs_of
            high = np.maximum.reduceat(docs_of, begin) if len(begin) else docs_of
            yield pa.RecordBatch.from_arrays([pa.array(names[begin].view(np.int64)), pa.array(low), pa.array(high)], ["anchor", "low", "high"])

    spans = docs.mapInArrow(anchor_spans, "anchor long, low long, high long")
    shared = spans.groupBy("anchor").agg(F.min("low").alias("low"), F.max("high").alias("high")).where("low < high")
    wanted = sieve.build(shared, F.col("anchor"))

    def candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Windows to compare.  Of equal windows in a batch only those of the
        smallest document ask the others; the rest are known to repeat it."""
        for batch in batches:
            ids = batch.column("doc_id").to_numpy()
            parts = []
            for block, words, bounds, at, own in _windows(batch, width):
                at = at[sieve.passes(wanted, own)]
                row = np.searchsorted(bounds, at, "right") - 1
                parts.append((text.windows(words, width)[at], ids[block.first + row], at - bounds[row]))
            if not parts:
                continue
            names, owner, at = (np.concatenate(c) for c in zip(*parts, strict=True))
            order = np.lexsort((owner, names))
            names, owner, at = names[order], owner[order], at[order]
            begin = np.concatenate(([True], names[1:] != names[:-1])) if len(names) else np.zeros(0, bool)
            smallest = owner[np.flatnonzero(begin)][np.cumsum(begin) - 1] if len(names) else owner
            # A known repeat needs no answer: a name of its own keeps it out of the group, -1 - start marks it.
            known = owner > smallest
            names = np.where(known, text.mix(names + text.mix(owner.astype(np.uint64)) + at.astype(np.uint64)), names)
            yield pa.RecordBatch.from_arrays(
                [pa.array(names.view(np.int64)), pa.array(owner), pa.array(np.where(known, -1 - at, at), pa.int32())], ["window", "doc_id", "start"]
            )

    asked = docs.mapInArrow(candidates, "window long, doc_id long, start int")
    found = asked.withColumn("earliest", F.expr("min(doc_id) over (partition by window)")).where("start < 0 or doc_id > earliest")
    start = F.when(F.col("start") < 0, -1 - F.col("start")).otherwise(F.col("start"))
    return found.groupBy("doc_id").agg(F.collect_list(start).alias("starts"))


def remove_repeated_passages(docs: DataFrame, width: int = 13) -> DataFrame:
    """Drop each word covered by a window of ``width`` consecutive words that
    also begins in a document with a smaller ``doc_id``.

    Words are separated by ASCII white space and compared unchanged; all
    windows are judged on the given texts.  Returns one row per input row:
    ``doc_id, n_words, n_removed, text`` (the words kept, joined by one
    space).  Null, empty and blank texts have no words.  A row without
    ``doc_id`` is kept whole and doesn't count as earlier than any other; rows
    that repeat a ``doc_id`` are not compared with each other.  Other columns
    are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    starts = _shared_windows(docs.where("doc_id is not null"), width)

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            marks = batch.column("starts")
            counts, removed, kept = [], [], []
            for block in text.blocks(batch.column("text")):
                begin, end, bounds = block.words(text.NOT_SPACE)
                own = marks.slice(block.first, block.rows)
                sizes = np.array([len(x) if x.is_valid else 0 for x in own], np.int64)
                at = own.flatten().to_numpy(zero_copy_only=False).astype(np.int64) + np.repeat(bounds[:-1], sizes)
                # Rows that share a doc_id but not their text may be too short for a mark.
                at = at[at + width <= np.repeat(bounds[1:], sizes)]
                gone = text.covered(at, width, len(begin))
                counts.append(np.diff(bounds))
                removed.append(text.sums_by_row(gone, bounds))
                kept.extend(text.joined_words(block.data, begin[~gone], end[~gone], bounds - text.sums_before(gone, bounds)))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.concatenate(counts), pa.int64()), pa.array(np.concatenate(removed), pa.int64()), pa.array(kept, pa.string())],
                ["doc_id", "n_words", "n_removed", "text"],
            )

    return docs.join(starts, "doc_id", "left").mapInArrow(remove, "doc_id long, n_words long, n_removed long, text string")


def corpus_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the 13-word passages that earlier ones have."""
    cleaned = remove_repeated_passages(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
