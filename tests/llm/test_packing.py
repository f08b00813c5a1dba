"""Packed sequences give back every document, and are full but for a few."""

import random
import zlib

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from tarmac.llm import text, tokens
from tarmac.llm.packing import pack_documents
from tarmac.llm.token_counts import count_section_tokens
from tarmac.llm.tokens import token_ids, vocabulary_path


def made_up_texts():
    rng = random.Random(5)
    parts = ["a", "B", "é", " ", "  ", "\n", "\t", "12", "'s", "'", "　", "\x85", "漢", "<|endoftext|>", "!", ",", " the", " of"]
    texts = ["".join(rng.choices(parts, k=rng.choice([1, 5, 50, 400, 3000]))) for _ in range(150)]
    return [None, "", " ", "\n", "\n\n\n", "a\n\n\nb\n", *texts]


def encoded(texts):
    tokenizer = Tokenizer.from_file(vocabulary_path())
    return [tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts]


def test_an_end_mark_in_a_text_is_one_token():
    texts = ["a <|endoftext|> b", "x<|endoftext|><|endoftext|>", "<|endof", "text|> <|endoftext |>"]
    (_, ids, bounds), = token_ids(pa.array(texts), vocabulary_path())
    assert [ids[a:b].tolist() for a, b in zip(bounds[:-1], bounds[1:], strict=True)] == encoded(texts)
    assert bounds[1] == 4 and (ids == 50256).sum() == 3


def test_new_pieces_are_encoded_in_small_lots(monkeypatch):
    monkeypatch.setattr(tokens, "LEARNT_AT_ONCE", 7)
    monkeypatch.setattr(tokens, "KNOWN_PIECES", 50)
    sizes = []

    class Counting:
        def __init__(self, tokenizer):
            self.tokenizer = tokenizer

        def encode_batch_fast(self, pieces, **options):
            sizes.append(len(pieces))
            return self.tokenizer.encode_batch_fast(pieces, **options)

    own = tokens.Encoder(vocabulary_path())
    own.tokenizer = Counting(own.tokenizer)
    texts = made_up_texts()
    found = []
    for block in text.blocks(pa.array(texts), 2000):
        ids, bounds = own.encode(block)
        found += [ids[a:b].tolist() for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
    assert found == encoded(texts)
    assert max(sizes) == 7


def test_sequences_hold_every_token_once(spark):
    texts = made_up_texts()
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, ids string").repartition(3)
    pieces = pack_documents(docs, vocabulary_path()).toPandas()
    for doc, ids in enumerate(encoded(texts)):
        own = pieces[pieces.doc_id == doc].sort_values("start")
        assert np.frombuffer(b"".join(own.ids), "<u4").tolist() == [*ids, 0]
        assert own.start.tolist() == (own.length.cumsum() - own.length).tolist()
        assert set(own.doc_tokens) == {len(ids) + 1}
    padding = 0
    for _, own in pieces.sort_values("offset").groupby("sequence_id"):
        assert own.offset.tolist() == (own.length.cumsum() - own.length).tolist()
        size = own.length.sum()
        assert size <= 1024
        padding += 0 if size & (size - 1) == 0 else 1024 - size
    assert padding <= 3 * 1024
    assert zlib.crc32(pieces.ids[0]) >= 0


def test_section_tokens_add_up_to_whole_texts(spark):
    texts = made_up_texts()
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    found = count_section_tokens(docs, vocabulary_path()).toPandas().sort_values(["doc_id", "section"])
    for doc, (text, ids) in enumerate(zip(texts, encoded(texts), strict=True)):
        own = found[found.doc_id == doc]
        lines = (text or "").split("\n")
        sizes = [len(line) + 1 for line in lines[:-1]] + [len(lines[-1])] * (bool(lines[-1]) or len(lines) == 1)
        assert own.n_chars.tolist() == sizes
        assert own.n_tokens.sum() == len(ids)


def test_a_crossing_token_goes_where_most_of_it_is():
    from tarmac.llm.token_counts import owners

    found = owners(np.array([0, 2, 6, 8]), np.array([2, 6, 8, 20]), np.array([0, 3, 7, 9, 20]))
    assert found.tolist() == [0, 1, 1, 3]


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert pack_documents(docs, vocabulary_path()).count() == 0
    assert count_section_tokens(docs, vocabulary_path()).count() == 0
