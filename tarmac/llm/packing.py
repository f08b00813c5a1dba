"""Packing of documents into training sequences of several lengths.

Each document is cut into full windows of the longest length; what is left is
routed to the shortest window that holds it.  Windows are filled from the
longest piece down: the gap behind a piece takes the longest shorter piece
that fits, and when none fits, part of the shortest one.  So every window but
the last few of a task is full.  Sequences of one length are then dealt into
steps of about equal attention cost.

Every task packs the documents that it reads, so nothing is shuffled.
"""

from __future__ import annotations

from bisect import bisect_right, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm import tokens

WINDOWS = (1024, 512, 256, 128, 64, 32, 16)
PACK_IDS = 1 << 21
"""Ids gathered before they are packed: only the last windows of each such lot are padded."""


def _fill(sizes: np.ndarray, windows: tuple[int, ...]) -> Iterator[tuple[int, list[tuple[int, int, int]]]]:
    """Sequences as a window length and pieces ``(document, start, length)``."""
    longest, rest = windows[0], []
    for doc, size in enumerate(sizes.tolist()):
        for start in range(0, size - longest + 1, longest):
            yield longest, [(doc, start, longest)]
        if size % longest:
            rest.append((size % longest, doc, size - size % longest))
    rest.sort()
    while rest:
        size, doc, start = rest.pop()
        window = min(w for w in windows if w >= size)
        pieces, gap = [(doc, start, size)], window - size
        while gap and rest:
            fitting = bisect_right(rest, (gap, float("inf")))
            size, doc, start = rest.pop(max(0, fitting - 1))
            if size > gap:
                insort(rest, (size - gap, doc, start + gap))
                size = gap
            pieces.append((doc, start, size))
            gap -= size
        if gap:
            yield from _split(pieces, windows)
        else:
            yield window, pieces


def _split(pieces: list[tuple[int, int, int]], windows: tuple[int, ...]) -> Iterator[tuple[int, list[tuple[int, int, int]]]]:
    """Cut pieces that don't fill their window into full shorter windows;
    less than the shortest remains and is padded."""
    left = sum(length for _, _, length in pieces)
    while left:
        window = max((w for w in windows if w <= left), default=left)
        own, need = [], window
        while need:
            doc, start, length = pieces.pop(0)
            if length > need:
                pieces.insert(0, (doc, start + need, length - need))
                length = need
            own.append((doc, start, length))
            need -= length
        left -= window
        yield window, own


def _steps(windows: np.ndarray, costs: np.ndarray, step_tokens: int) -> np.ndarray:
    """Deal sequences of each window length to steps, the costliest first,
    forth and back, so that steps are alike in size and cost."""
    steps, used = np.zeros(len(windows), np.int64), 0
    for window in np.unique(windows):
        own = np.flatnonzero(windows == window)
        count = -(-len(own) * int(window) // step_tokens)
        turn, place = np.divmod(np.arange(len(own)), count)
        steps[own[np.argsort(-costs[own], kind="stable")]] = used + np.where(turn % 2, count - 1 - place, place)
        used += count
    return steps


def _lots(texts: pa.Array, vocabulary: str, end_token: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Ids of consecutive documents in lots of about ``PACK_IDS``: the first
    document's row, the ids, each document's ``end_token`` included, and the borders."""
    first, gathered, sizes, held = 0, [], [], 0
    for block, ids, bounds in tokens.token_ids(texts, vocabulary):
        gathered.append(np.insert(ids, bounds[1:], end_token).astype("<u4"))
        sizes.append(np.diff(bounds) + 1)
        held += len(gathered[-1])
        if held >= PACK_IDS or block.first + block.rows == len(texts):
            yield first, np.concatenate(gathered), np.concatenate(([0], np.cumsum(np.concatenate(sizes))))
            first, gathered, sizes, held = block.first + block.rows, [], [], 0


def pack_documents(
    docs: DataFrame, vocabulary: str, end_token: int = 0, windows: tuple[int, ...] = WINDOWS, step_tokens: int = 1 << 17
) -> DataFrame:
    """Pack the token ids of all documents, each followed by ``end_token``.

    Returns one row per piece of a document: ``doc_id``, ``start`` (ids of the
    document before it), ``length``, ``ids`` (unsigned 32-bit little-endian),
    ``doc_tokens`` (ids of the whole document), ``sequence_id``, ``offset`` (in
    the sequence, without gaps), ``window`` (the sequence's length if full) and
    ``step_id``.  Null and empty texts give the end token alone.  Rows that
    repeat, or have no ``doc_id``, are packed like any other; other columns
    are ignored.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequence = step = TaskContext.get().partitionId() << 33
        for batch in batches:
            for first_doc, ids, bounds in _lots(batch.column("text"), vocabulary, end_token):
                sizes = np.diff(bounds)
                filled = list(_fill(sizes, windows))
                window = np.array([w for w, _ in filled])
                pieces = np.array([(n, *piece) for n, (_, own) in enumerate(filled) for piece in own], np.int64)
                number, doc, start, length = pieces.T
                costs = np.bincount(number, length.astype(float) ** 2)
                before = np.cumsum(length) - length
                first = np.flatnonzero(np.diff(number, prepend=-1))
                steps = _steps(window, costs, step_tokens)
                at = bounds[doc] + start
                data = ids.tobytes()
                parts = [data[4 * a : 4 * b] for a, b in zip(at.tolist(), (at + length).tolist(), strict=True)]
                columns = {
                    "doc_id": batch.column("doc_id").take(pa.array(doc + first_doc)),
                    "start": start,
                    "length": length,
                    "ids": pa.array(parts, pa.binary()),
                    "doc_tokens": sizes[doc],
                    "sequence_id": sequence + number,
                    "offset": before - before[first][number],
                    "window": window[number],
                    "step_id": step + steps[number],
                }
                sequence, step = sequence + len(filled), step + int(steps.max()) + 1
                yield pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c) for c in columns.values()], list(columns))

    kind = dict(docs.dtypes)["doc_id"]
    return docs.select("doc_id", F.col("text").cast("string")).mapInArrow(
        pack,
        f"doc_id {kind}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long, window long, step_id long",
    )


def corpus_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in sequences of up to 1024 tokens, with a checksum of each piece's ids."""
    packed = pack_documents(spark.read.parquet(f"{data_dir}/documents.parquet"), tokens.vocabulary_path())
    return packed.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset", "window", "step_id"
    )
