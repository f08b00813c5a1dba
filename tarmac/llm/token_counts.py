"""Token counts of a document's sections, from one encoding of the document.

Encoding sections apart would give other tokens at their borders.  Here each
document is encoded once, every token gets the span of text that it stands
for, and the spans are joined to the sections.  A token that crosses a border
belongs to the section that holds most of it, the earlier one in a tie.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm import tokens


def owners(starts: np.ndarray, ends: np.ndarray, borders: np.ndarray) -> np.ndarray:
    """Section that holds most of each span; section k runs from border k to k + 1."""
    first = np.searchsorted(borders, starts, "right") - 1
    last = np.searchsorted(borders, ends, "left") - 1
    crossing = np.flatnonzero(last > first)
    counts = (last - first + 1)[crossing]
    span = np.repeat(crossing, counts)
    section = np.arange(len(span)) - np.repeat(np.cumsum(counts) - counts, counts) + first[span]
    inside = np.minimum(ends[span], borders[section + 1]) - np.maximum(starts[span], borders[section])
    order = np.lexsort((section, -inside, span))
    best = order[np.flatnonzero(np.diff(span[order], prepend=-1))]
    first[span[best]] = section[best]
    return first


def count_section_tokens(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Tokens of each line of each document; a line includes its line feed.

    Returns ``doc_id, section, n_chars, n_tokens``, sections numbered from 0.
    A document's counts add up to the tokens of its whole text.  Null and
    empty texts have one section without tokens.  Other columns are ignored.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = tokens.encoder(vocabulary)
        # A byte-level vocabulary writes each byte of a token as one character.
        widths = np.array([len(own.tokenizer.id_to_token(i) or "") for i in range(own.tokenizer.get_vocab_size())])
        for batch in batches:
            for block, ids, bounds in tokens.token_ids(batch.column("text"), vocabulary):
                ends = np.cumsum(widths[ids])
                feeds = np.flatnonzero(block.data == 10) + 1
                row = np.searchsorted(block.offsets, feeds, "left") - 1
                # A text that ends in a line feed has no further line; an empty one has its first line only.
                inner = feeds < block.offsets[row + 1]
                row = np.concatenate((np.arange(block.rows), row[inner]))
                begin = np.concatenate((block.offsets[:-1], feeds[inner]))
                order = np.lexsort((begin, row))
                row, begin = row[order], begin[order]
                stop = np.where(np.diff(row, append=-1) == 0, np.append(begin[1:], 0), block.offsets[row + 1])
                filled = np.flatnonzero(stop > begin)
                n_tokens = np.zeros(len(row), np.int64)
                if len(filled):
                    borders = np.append(begin[filled], len(block.data))
                    n_tokens[filled] = np.bincount(owners(ends - widths[ids], ends, borders), minlength=len(filled))
                letters = np.concatenate(([0], np.cumsum((block.data & 0xC0) != 0x80)))
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").take(pa.array(row + block.first)),
                        pa.array(np.arange(len(row)) - np.searchsorted(row, row)),
                        pa.array(letters[stop] - letters[begin]),
                        pa.array(n_tokens),
                    ],
                    ["doc_id", "section", "n_chars", "n_tokens"],
                )

    kind = dict(docs.dtypes)["doc_id"]
    return docs.select("doc_id", F.col("text").cast("string")).mapInArrow(count, f"doc_id {kind}, section long, n_chars long, n_tokens long")


def corpus_section_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every line of every document."""
    return count_section_tokens(spark.read.parquet(f"{data_dir}/documents.parquet"), tokens.vocabulary_path())
