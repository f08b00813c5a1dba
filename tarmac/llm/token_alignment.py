"""How the tokens of two tokenizers lie over the same text.

Each token covers some bytes.  With one row per token and one column per byte, these
are two sparse matrices A and B of zeros and ones; the entries of A·Bᵀ are the pairs
of tokens that share bytes, its links.  Where tokens of both end at the same byte, the
text falls into groups; the product of the tokens' group matrices has an entry for every
pair within a group.

Neither tokenizer has a token that goes on with a single space or line break between
other characters, so these cut a text into words that a worker aligns once each.  Documents are handled in
lots.  How often two ids are linked in the whole corpus is counted from the lots' distinct
pairs, then brought back to each lot.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from hashlib import sha256
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.llm import text
from tarmac.llm.tokens import vocabulary_path
from tarmac.session import materialize

LOT_BYTES = 2 << 20
"""Text in one lot; a longer document makes a lot of its own."""
KNOWN_WORDS = 150_000
"""Words whose alignment a worker keeps between lots; beyond that it starts anew."""
NEW_WORDS = 20_000
"""Words aligned at once."""
WORD_BORDER = re.compile(r"(?<=\S)(?=[ \n]\S)")

DIGEST = "n_a long, n_b long, n_groups long, n_links long, n_group_links long, groups_sha256 string"


def piece_model_path() -> str:
    """The default second vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def spread(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers of all ranges that begin at ``starts``, end to end."""
    return np.arange(int(sizes.sum())) + np.repeat(starts - (np.cumsum(sizes) - sizes), sizes)


@dataclass
class Rows:
    """A sparse matrix of zeros and ones in compressed rows."""

    starts: np.ndarray
    columns: np.ndarray

    def turned(self, width: int) -> Rows:
        """The transposed matrix; ``width`` is the number of columns."""
        row = np.repeat(np.arange(len(self.starts) - 1), np.diff(self.starts))
        sizes = np.bincount(self.columns, minlength=width)
        return Rows(np.concatenate(([0], np.cumsum(sizes))), row[np.argsort(self.columns, kind="stable")])

    def steps(self, other: Rows) -> np.ndarray:
        """For each row, how many entries of ``other`` its product with it adds up."""
        return text.sums_by_row(np.diff(other.starts)[self.columns], self.starts)

    def times(self, other: Rows) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The product, row by row (Gustavson): each entry of a row picks a row of
        ``other``, and equal columns are added up.  Gives rows, columns and values."""
        sizes = np.diff(other.starts)[self.columns]
        columns = other.columns[spread(other.starts[self.columns], sizes)]
        rows = np.repeat(np.arange(len(self.starts) - 1), self.steps(other))
        width = int(columns.max(initial=0)) + 1
        entries, values = np.unique(rows * width + columns, return_counts=True)
        return entries // width, entries % width, values


def _byte_characters() -> dict[str, int]:
    """Byte-level vocabularies write each byte as a character: printable ones as
    themselves, the others as the characters from 256 on."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [byte for byte in range(256) if byte not in shown]
    return {chr(byte): byte for byte in shown} | {chr(256 + n): byte for n, byte in enumerate(hidden)}


class Aligner:
    """Aligns words, and remembers those that it has seen."""

    def __init__(self, first: str, second: str) -> None:
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.first = Tokenizer.from_file(first)
        self.first.encode_special_tokens = True
        byte = _byte_characters()
        added = self.first.get_added_tokens_decoder()
        self.first_bytes = [b""] * self.first.get_vocab_size()
        for piece, number in self.first.get_vocab().items():
            if number not in added:
                self.first_bytes[number] = bytes(byte[c] for c in piece)
        self.second = own = SentencePieceProcessor(model_file=second)
        piece = lambda n: bytes([int(own.id_to_piece(n)[3:5], 16)]) if own.is_byte(n) else own.id_to_piece(n).replace("▁", " ").encode()
        self.second_bytes = [b"" if own.is_control(n) or own.is_unknown(n) else piece(n) for n in range(own.get_piece_size())]
        self.first_sizes, self.second_sizes = (np.array([len(b) for b in own]) for own in (self.first_bytes, self.second_bytes))
        self.shown = [f"{number}{mark}" for number in range(max(len(self.first_bytes), len(self.second_bytes))) for mark in ",|;"]
        self._forget()

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        self.groups: list[str] = []
        self.figures = np.zeros((0, 6), np.int64)
        """Tokens of both kinds, groups, links, links within groups, and whether both give the word's bytes."""
        self.starts, self.links = np.zeros(1, np.int64), np.zeros(0, np.int64)

    def numbers(self, words: list[str]) -> np.ndarray:
        """The number of each word in this aligner's lists."""
        if len(self.known) > KNOWN_WORDS:
            self._forget()
        new = [word for word in dict.fromkeys(words) if word not in self.known]
        for start in range(0, len(new), NEW_WORDS):
            self._learn(new[start : start + NEW_WORDS])
        return np.fromiter(map(self.known.__getitem__, words), np.int64, len(words))

    def _first_ids(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The first tokenizer's ids end to end, and their number by word.

        Words are joined and encoded together, but for what follows white space.
        """
        sizes = np.fromiter((len(word.encode()) for word in words), np.int64, len(words))
        cuts = sorted({0, len(words), *range(0, len(words), 256), *(n for n, word in enumerate(words, 1) if word[-1].isspace())})
        found = self.first.encode_batch_fast(["".join(words[i:j]) for i, j in zip(cuts[:-1], cuts[1:], strict=True)], add_special_tokens=False)
        flat = np.fromiter(chain.from_iterable(one.ids for one in found), np.int64)
        return flat, np.diff(np.searchsorted(np.cumsum(self.first_sizes[flat]), np.cumsum(sizes), "right"), prepend=0)

    def _second_ids(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The same of the second one, which puts a space in front: a word's own,
        or a token before its line break."""
        found = self.second.encode([word.removeprefix(" ") for word in words], num_threads=1)
        found = [ids[1:] if word[0] == "\n" else ids for word, ids in zip(words, found, strict=True)]
        counts = np.fromiter(map(len, found), np.int64, len(found))
        return np.fromiter(chain.from_iterable(found), np.int64, int(counts.sum())), counts

    def _learn(self, words: list[str]) -> None:
        a, b = self._first_ids(words), self._second_ids(words)
        same = _gives_back(words, *a, self.first_bytes) & _gives_back(words, *b, self.second_bytes)
        (a_ids, n_a), (b_ids, n_b) = ((ids[np.repeat(same, counts)], np.where(same, counts, 0)) for ids, counts in (a, b))
        a_ends, b_ends = np.cumsum(self.first_sizes[a_ids]), np.cumsum(self.second_sizes[b_ids])
        a_word = np.repeat(np.arange(len(words)), n_a)
        total = int(a_ends[-1]) if len(a_ends) else 0
        over = lambda ends: Rows(np.concatenate(([0], ends)), np.arange(total))
        link_a, link_b, _ = over(a_ends).times(over(b_ends).turned(total))

        borders = np.zeros(total + 1, np.int8)
        borders[a_ends] += 1
        borders[b_ends] += 1
        borders = np.flatnonzero(borders == 2)
        a_group, b_group = np.searchsorted(borders, a_ends), np.searchsorted(borders, b_ends)
        within = Rows(np.arange(len(a_ids) + 1), a_group).steps(Rows(np.arange(len(b_ids) + 1), b_group).turned(len(borders)))

        # Every token writes its id and what follows: a comma within its group, a bar or semicolon at its end.
        order = np.argsort(np.concatenate((2 * a_group, 2 * b_group + 1)), kind="stable")
        last = lambda group: np.diff(group, append=-1) != 0
        mark = np.concatenate((np.where(last(a_group), 1, 0), np.where(last(b_group), 2, 0)))
        shown = list(map(self.shown.__getitem__, (3 * np.concatenate((a_ids, b_ids)) + mark)[order].tolist()))
        count = lambda of, weights=None: np.bincount(of, weights, len(words)).astype(np.int64)
        cuts = np.concatenate(([0], np.cumsum(n_a + n_b))).tolist()
        self.groups += ["".join(shown[i:j]) for i, j in zip(cuts[:-1], cuts[1:], strict=True)]
        links = count(a_word[link_a])
        groups = count(a_word[np.searchsorted(a_ends, borders)])
        self.figures = np.concatenate((self.figures, np.stack((n_a, n_b, groups, links, count(a_word, within), same), 1)))
        self.starts = np.concatenate((self.starts, self.starts[-1] + np.cumsum(links)))
        self.links = np.concatenate((self.links, a_ids[link_a] << 32 | b_ids[link_b]))
        self.known.update(zip(words, range(len(self.known), len(self.known) + len(words)), strict=True))


def _gives_back(words: list[str], ids: np.ndarray, counts: np.ndarray, own_bytes: list[bytes]) -> np.ndarray:
    """Whether each word's ids stand for its bytes."""
    parts = list(map(own_bytes.__getitem__, ids.tolist()))
    if b"".join(parts) == "".join(words).encode():
        return np.ones(len(words), bool)
    ends = np.cumsum(counts).tolist()
    return np.array([b"".join(parts[end - count : end]) == word.encode() for word, end, count in zip(words, ends, counts.tolist(), strict=True)])


@lru_cache(maxsize=2)
def aligner(first: str, second: str) -> Aligner:
    """One aligner per worker process and pair of vocabularies."""
    return Aligner(first, second)


def _lots(own: Aligner, batch: pa.RecordBatch, lot: int) -> Iterator[pa.RecordBatch]:
    """Digests of a batch's documents, and what scoring their links later needs."""
    for block in text.blocks(batch.column("text"), LOT_BYTES):
        texts = batch.column("text").slice(block.first, block.rows).to_pylist()
        parts = [WORD_BORDER.split(f" {one}") if one else [] for one in texts]
        sizes = np.fromiter(map(len, parts), np.int64, len(parts))
        numbers = own.numbers([word for words in parts for word in words])
        differs = text.sums_by_row(own.figures[numbers, 5] == 0, np.concatenate(([0], np.cumsum(sizes)))) > 0
        numbers = numbers[~np.repeat(differs, sizes)]
        bounds = np.concatenate(([0], np.cumsum(np.where(differs, 0, sizes))))

        words, local, uses = np.unique(numbers, return_inverse=True, return_counts=True)
        links = own.figures[words, 3]
        pairs, ranks = np.unique(own.links[spread(own.starts[words], links)], return_inverse=True)
        used = np.zeros(len(pairs), np.int64)
        np.add.at(used, ranks, np.repeat(uses, links))
        listed, cuts = numbers.tolist(), bounds.tolist()
        spans = list(zip(cuts[:-1], cuts[1:], strict=True))
        hashes = [sha256("".join(map(own.groups.__getitem__, listed[i:j]))[:-1].encode()).hexdigest() if j > i else "" for i, j in spans]
        local = local.astype(np.int32)
        once = lambda value, kind: pa.array([value, *[None] * (block.rows - 1)], kind)
        columns = [
            batch.column("doc_id").slice(block.first, block.rows),
            *(pa.array(text.sums_by_row(own.figures[numbers, n], bounds)) for n in range(5)),
            pa.array(hashes),
            pa.array(np.full(block.rows, lot)),
            pa.array([local[i:j].tobytes() for i, j in spans], pa.binary()),
            once(links.astype(np.int32).tobytes(), pa.binary()),
            once(ranks.astype(np.int32).tobytes(), pa.binary()),
            once(pairs, pa.list_(pa.int64())),
            once(used, pa.list_(pa.int64())),
        ]
        yield pa.RecordBatch.from_arrays(columns, ["doc_id", *(c.split()[0] for c in DIGEST.split(", ")), "lot", "words", "links", "ranks", "pairs", "used"])
        lot += 1


def _score(docs: pa.Table, scores: pa.Table) -> pa.Table:
    """Add up the corpus-wide counts of one lot's links by document."""
    numbers = lambda name: np.frombuffer(b"".join(docs.column(name).drop_null().to_pylist()), np.int32)
    sizes = np.array([len(words) // 4 for words in docs.column("words").to_pylist()])
    bounds, cuts = np.concatenate(([0], np.cumsum(sizes))), np.concatenate(([0], np.cumsum(numbers("links"))))
    for name, column in (("n_best", "best"), ("count_sum", "count")):
        values = np.zeros(len(scores), np.int64)
        values[scores.column("rank").to_numpy()] = scores.column(column).to_numpy()
        by_word = text.sums_by_row(values[numbers("ranks")], cuts)
        docs = docs.append_column(name, pa.array(text.sums_by_row(by_word[numbers("words")], bounds)))
    return docs.drop_columns(["lot", "words", "links", "ranks"])


def align_tokenizers(docs: DataFrame, first: str, second: str) -> DataFrame:
    """Compare a byte-level vocabulary (``first``) with one of word pieces over all
    documents, each text with a space in front.

    Returns one row per input row: ``doc_id``, tokens of both (``n_a``, ``n_b``),
    ``n_groups``, ``n_links`` (pairs of tokens that share bytes), ``n_group_links`` (pairs
    within a group), ``groups_sha256`` (hash of all groups as ``a1,a2|b1;a3|b2,b3``),
    ``n_best`` (links whose two ids are linked as often as the second id ever is with any)
    and ``count_sum`` (how often each link's ids are linked in all documents, summed).

    Texts that are null or empty, or that the tokens of either do not give back, have no
    tokens: zeros and an empty string.  Rows that repeat, or have no ``doc_id``,
    count like any other; other columns are ignored.
    """
    doc_id = dict(docs.dtypes)["doc_id"]

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lot = TaskContext.get().partitionId() << 33
        for batch in batches:
            for found in _lots(aligner(first, second), batch, lot):
                yield found
                lot += 1

    kept = "lot long, words binary, links binary, ranks binary, pairs array<long>, used array<long>"
    lots = docs.select("doc_id", F.col("text").cast("string")).mapInArrow(align, f"doc_id {doc_id}, {DIGEST}, {kept}")
    lots = materialize(lots, "token-alignments")

    used = lots.where("pairs is not null").select("lot", F.posexplode(F.arrays_zip("pairs", "used")).alias("rank", "one"))
    used = used.select("lot", "rank", F.col("one.pairs").alias("pair"), F.col("one.used").alias("used"))
    counts = used.groupBy("pair").agg(F.sum("used").alias("count"))
    # At most one row per id of the first vocabulary meets in a window.
    highest = F.max("count").over(Window.partitionBy(F.col("pair").bitwiseAND(F.lit((1 << 32) - 1))))
    counts = counts.withColumn("best", (F.col("count") == highest).cast("long"))
    scores = used.join(counts, "pair").select(F.col("lot").alias("scored_lot"), "rank", "count", "best")
    together = lots.drop("pairs", "used").groupBy("lot").cogroup(scores.groupBy("scored_lot"))
    return together.applyInArrow(_score, f"doc_id {doc_id}, {DIGEST}, n_best long, count_sum long")


def corpus_token_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """The two default vocabularies over all documents."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return align_tokenizers(docs, vocabulary_path(), piece_model_path())
