"""Licence notices in documents, by likeness to known wordings.

Texts are compared as sets of word pairs, by the Dice coefficient: twice the
shared pairs over all pairs of both.  Lines, paragraphs (up to a blank line)
and whole documents are compared with every wording, and so are stretches of as
many words as the wording has, wherever they begin: a notice may stand inside a
longer line or run over several paragraphs.  Licences quote and resemble each
other, so of passages that overlap only the best is reported.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator
from importlib import resources

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm import text


def known_wordings() -> list[tuple[str, str]]:
    """Licence and wording, from ``licence_wordings.txt``: the licence's short
    name on a line with ``==``, then the text."""
    parts = resources.files("tarmac.llm").joinpath("licence_wordings.txt").read_text("utf-8").split("== ")[1:]
    return [(name.strip(), body.strip()) for name, body in (part.split("\n", 1) for part in parts)]


def _pairs(block: text.Block) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hash of each word with its successor, word starts and ends, and document borders."""
    starts, ends, bounds = block.words(text.ALPHANUMERIC)
    words = block.hasher(lower=True)(starts, ends)
    return text.windows(np.append(words, np.uint64(0)), 2), starts, ends, bounds


def _passages(block: text.Block) -> tuple[np.ndarray, np.ndarray]:
    """Begin and end of every line, paragraph and document."""
    lines = np.unique(np.concatenate((np.flatnonzero(block.data == 10) + 1, block.offsets)))
    blank = lines[:-1][np.diff(lines) == 1]
    blank = blank[block.data[blank] == 10] if len(blank) else blank
    paragraphs = np.unique(np.concatenate((blank, block.offsets)))
    spans = np.concatenate([np.column_stack((edges[:-1], edges[1:])) for edges in (lines, paragraphs, np.unique(block.offsets))])
    return np.unique(spans, axis=0).reshape(-1, 2).T


def _distinct(at: np.ndarray, before: np.ndarray, width: int, total: int) -> np.ndarray:
    """Number of different pairs, of those at the places ``at``, among the
    ``width`` pairs from every place on; ``before`` is where each was last."""
    first = np.maximum(np.maximum(before[at] + 1, at - width + 1), 0)
    return np.cumsum(np.bincount(first, minlength=total + 1) - np.bincount(at + 1, minlength=total + 1))[:total]


def _best(found: list[tuple]) -> list[tuple]:
    """Of overlapping passages of a document the one with the best score, the longer one in a tie."""
    kept, taken = [], defaultdict(list)
    for one in sorted(found, key=lambda f: (-f[0], f[2] - f[3], f[2], f[4])):
        _, row, begin, end, *_ = one
        own = taken[row]
        place = bisect_left(own, (begin, end))
        if (place == 0 or own[place - 1][1] <= begin) and (place == len(own) or own[place][0] >= end):
            own.insert(place, (begin, end))
            kept.append(one)
    return kept


def find_licences(docs: DataFrame, wordings: list[tuple[str, str]], likeness: float = 0.8) -> DataFrame:
    """Passages that are like a licence's wording, each with its best licence.

    Words are compared without case (A to Z), punctuation and layout.  Returns
    one row per passage: ``doc_id, licence, start, length`` (code points) and
    ``likeness``.  Passages don't overlap: the one that has most pairs in
    common with its wording, less those that only one of them has, is kept.
    Null and empty texts have no passage, nor have passages or wordings of
    fewer than two words.  Rows without a ``doc_id`` are searched like others;
    other columns are ignored.
    """
    known = []
    for name, body in wordings:
        block = next(text.blocks(pa.array([body])))
        pairs, _, _, bounds = _pairs(block)
        known.append((name, np.unique(pairs[: max(0, bounds[-1] - 1)]), int(bounds[-1])))
    known = [(name, pairs, width) for name, pairs, width in known if len(pairs)]
    every = np.unique(np.concatenate([pairs for _, pairs, _ in known])) if known else np.zeros(0, np.uint64)

    def search_block(block: text.Block) -> list[tuple]:
        """Row, start, length, licence and likeness of the best passages."""
        pairs, starts, ends, bounds = _pairs(block)
        if not len(starts) or not len(every):
            return []
        letters = np.concatenate(([0], np.cumsum((block.data & 0xC0) != 0x80)))
        begin, end = _passages(block)
        at = np.minimum(np.searchsorted(every, pairs), len(every) - 1)
        at[every[at] != pairs] = len(every)
        at[bounds[1:][np.diff(bounds) > 0] - 1] = len(every)  # pairs across two documents
        low, high = np.searchsorted(starts, begin), np.maximum(np.searchsorted(starts, end) - 1, 0)
        high = np.maximum(low, high)
        order = np.argsort(pairs, kind="stable")
        before = np.full(len(pairs), -1)
        same = pairs[order][1:] == pairs[order][:-1]
        before[order[1:][same]] = order[:-1][same]
        found = []
        for name, wording, width in known:
            member = np.zeros(len(every) + 1, bool)
            member[np.searchsorted(every, wording)] = True
            inside = member[at]
            shared = np.concatenate(([0], np.cumsum(inside)))
            # Dice >= t needs t / (2 - t) times the wording's pairs at least, all of them shared.
            need = len(wording) * likeness / (2 - likeness) - 1e-9
            if shared[-1] < need:
                continue
            for k in np.flatnonzero(shared[high] - shared[low] >= need).tolist():
                own = np.unique(pairs[low[k] : high[k]])
                if 2 * min(len(own), len(wording)) >= likeness * (len(own) + len(wording)):
                    common = len(np.intersect1d(own, wording, assume_unique=True))
                    found.append((common, len(own), len(wording), begin[k], end[k], name))
            count = max(0, len(starts) - width + 1)
            likely = text.inside_rows(bounds, width) & (shared[width - 1 : width - 1 + count] - shared[:count] >= need)
            if likely.any():
                first = np.flatnonzero(likely)
                common = _distinct(np.flatnonzero(inside), before, width - 1, len(pairs))[first]
                own = _distinct(np.arange(len(pairs)), before, width - 1, len(pairs))[first]
                spans = zip(common.tolist(), own.tolist(), starts[first].tolist(), ends[first + width - 1].tolist(), strict=True)
                found += [(c, o, len(wording), start, stop, name) for c, o, start, stop in spans]
        alike = []
        for common, own, size, start, stop, name in found:
            if 2 * common >= likeness * (own + size):
                row = int(np.searchsorted(block.offsets, start, "right")) - 1
                alike.append((3 * common - own - size, row, int(letters[start]), int(letters[stop]), name, 2 * common / (own + size)))
        return [(row, start - int(letters[block.offsets[row]]), stop - start, name, dice) for _, row, start, stop, name, dice in _best(alike)]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for block in text.blocks(batch.column("text")):
                found += [(block.first + row, name, start, length, dice) for row, start, length, name, dice in search_block(block)]
            rows, names, start, length, dice = zip(*found, strict=True) if found else ([],) * 5
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id").take(pa.array(rows, pa.int64())),
                    pa.array(names, pa.string()),
                    pa.array(start, pa.int64()),
                    pa.array(length, pa.int64()),
                    pa.array(dice, pa.float64()),
                ],
                ["doc_id", "licence", "start", "length", "likeness"],
            )

    kind = dict(docs.dtypes)["doc_id"]
    return docs.select("doc_id", F.col("text").cast("string")).mapInArrow(
        search, f"doc_id {kind}, licence string, start long, length long, likeness double"
    )


def corpus_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices in every document."""
    return find_licences(spark.read.parquet(f"{data_dir}/documents.parquet"), known_wordings())
