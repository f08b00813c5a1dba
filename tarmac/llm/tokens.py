"""Token ids of whole columns of text under a byte-level BPE vocabulary.

The tokenizer first splits text into words, numbers, punctuation and white
space, and no token crosses such a border.  Where ASCII characters make a
border certain, a text may be cut and its pieces encoded apart, with the same
ids: before a single space, and between letters, digits and punctuation.  A
token that the vocabulary adds to the model's own, such as an end mark, is found
before anything else, so each occurrence is a piece of its own.  Words repeat,
so a worker encodes each distinct piece once and looks up the others.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa

from tarmac.llm import text

ENCODE_BYTES = 1 << 20
"""Text encoded at once; a worker holds several 64-bit numbers for each of its bytes."""
KNOWN_PIECES = 600_000
"""Pieces whose ids a worker keeps between blocks; beyond that it starts anew."""
LEARNT_AT_ONCE = 1 << 12
"""New pieces given to the tokenizer at once: what it returns takes hundreds of bytes for each."""


def vocabulary_path() -> str:
    """The default vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


_KIND = np.zeros(256, np.uint8)
"""ASCII letters, digits and punctuation; zero for white space, controls and non-ASCII bytes."""
_KIND[[*range(65, 91), *range(97, 123)]] = 1
_KIND[48:58] = 2
_KIND[[*range(33, 48), *range(58, 65), *range(91, 97), *range(123, 127)]] = 3


class Encoder:
    """Encodes blocks of text, remembering pieces that it has seen."""

    def __init__(self, path: str) -> None:
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        added = [token.content.encode() for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.added = re.compile(b"|".join(map(re.escape, sorted(added, key=len, reverse=True)))) if added else None
        self._forget()

    def _forget(self) -> None:
        self.hashes = np.zeros(0, np.uint64)
        self.places = np.zeros(0, np.int32)
        self.stops = np.zeros(1, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def _learn(self, names: np.ndarray, pieces: list[str]) -> None:
        sizes, ids = [], [self.ids]
        for first in range(0, len(pieces), LEARNT_AT_ONCE):
            encoded = [one.ids for one in self.tokenizer.encode_batch_fast(pieces[first : first + LEARNT_AT_ONCE], add_special_tokens=False)]
            sizes.append(np.fromiter(map(len, encoded), np.int64, len(encoded)))
            ids.append(np.fromiter(chain.from_iterable(encoded), np.uint32, int(sizes[-1].sum())))
        self.ids = np.concatenate(ids)
        at = np.searchsorted(self.hashes, names)
        self.hashes = np.insert(self.hashes, at, names)
        self.places = np.insert(self.places, at, np.arange(len(self.stops) - 1, len(self.stops) - 1 + len(pieces), dtype=np.int32))
        self.stops = np.concatenate((self.stops, self.stops[-1] + np.cumsum(np.concatenate(sizes))))

    def _added_tokens(self, block: text.Block) -> list[tuple[int, int]]:
        """Start and end byte of every added token in a block's documents."""
        whole = block.data.tobytes()
        if self.added is None or not self.added.search(whole):
            return []
        borders = block.offsets.tolist()
        return [
            (low + found.start(), low + found.end())
            for low, high in zip(borders[:-1], borders[1:], strict=True)
            for found in self.added.finditer(whole[low:high])
        ]

    def encode(self, block: text.Block) -> tuple[np.ndarray, np.ndarray]:
        """Ids of a block's documents end to end, and each document's borders in them."""
        data = block.data
        if not len(data):
            return np.zeros(0, np.uint32), np.zeros(block.rows + 1, np.int64)
        solid = text.NOT_SPACE[data] & (data < 0x80) | (data >= 0x80) & ~_wide_space(data)
        cut = np.zeros(len(data) + 1, bool)
        cut[1:-2] = (data[1:-1] == 0x20) & solid[:-2] & solid[2:]
        before, after = _KIND[data[:-1]], _KIND[data[1:]]
        cut[1:-1] |= (before != after) & (before > 0) & (after > 0) & (data[:-1] != 0x27)
        for start, end in self._added_tokens(block):
            cut[start + 1 : end] = False
            cut[[start, end]] = True
        cut[block.offsets] = True
        edges = np.flatnonzero(cut)
        starts, ends = edges[:-1], edges[1:]
        names = block.hasher()(starts, ends)
        distinct, first, which = np.unique(names, return_index=True, return_inverse=True)
        if len(self.hashes) > KNOWN_PIECES:
            self._forget()
        at = np.searchsorted(self.hashes, distinct)
        new = np.flatnonzero(np.append(self.hashes, np.uint64(0))[at] != distinct) if len(self.hashes) else np.arange(len(distinct))
        if len(self.hashes):
            new = np.union1d(new, np.flatnonzero(at == len(self.hashes)))
        if len(new):
            whole = data.tobytes()
            pieces = [whole[a:b].decode("utf-8", "replace") for a, b in zip(starts[first[new]].tolist(), ends[first[new]].tolist(), strict=True)]
            self._learn(distinct[new], pieces)
            at = np.searchsorted(self.hashes, distinct)
        place = self.places[at][which]
        sizes = self.stops[place + 1] - self.stops[place]
        total = np.concatenate(([0], np.cumsum(sizes)))
        source = np.arange(int(total[-1])) + np.repeat(self.stops[place] - total[:-1], sizes)
        return self.ids[source], total[np.searchsorted(starts, block.offsets)]


def _wide_space(data: np.ndarray) -> np.ndarray:
    """Bytes of characters that may be white space beyond ASCII; text is not cut beside them."""
    return np.isin(data, _WIDE_SPACE_BYTES)


_WIDE_SPACE_BYTES = np.unique(np.frombuffer("\x85\xa0    　".encode(), np.uint8))


@lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    """One encoder per worker process and vocabulary."""
    return Encoder(path)


def token_ids(texts: pa.Array, path: str):
    """For each block of a column: the block, its ids and its documents' borders."""
    own = encoder(path)
    for block in text.blocks(texts, ENCODE_BYTES):
        yield block, *own.encode(block)
