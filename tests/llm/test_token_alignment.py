"""Links, groups and counts against plain loops over whole texts."""

import random
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tarmac.llm import token_alignment
from tarmac.llm.token_alignment import Rows, align_tokenizers, piece_model_path
from tarmac.llm.tokens import vocabulary_path


def made_up_texts():
    rng = random.Random(8)
    parts = ["a", "B", "é", " ", "  ", "\n", "\t", "12", "'s", "漢字", "　", "🙂", "<|endoftext|>", "<s>", "<0x0A>", "\x00", " the", " thought", "ing", "."]
    texts = ["".join(rng.choices(parts, k=rng.choice([1, 5, 40, 300]))) for _ in range(120)]
    return [None, "", " ", "  x", "one ▁ bad", *texts, "x" * 5000, " the" * 1000]


def token_spans(texts):
    """Tokens of both kinds as (id, first byte, last byte + 1), or none."""
    first, second = Tokenizer.from_file(vocabulary_path()), SentencePieceProcessor(model_file=piece_model_path())
    first.encode_special_tokens = True
    byte = {c: b for c, b in token_alignment._byte_characters().items()}
    for one in texts:
        a = [(i, bytes(byte[c] for c in first.id_to_token(i))) for i in first.encode(f" {one}", add_special_tokens=False).ids] if one else []
        b = [(i, second.id_to_piece(i)) for i in second.encode(one or "")]
        b = [(i, bytes([int(p[3:5], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode()) for i, p in b]
        whole = f" {one}".encode()
        if not one or b"".join(p for _, p in a) != whole or b"".join(p for _, p in b) != whole:
            yield [], []
            continue
        spans = []
        for tokens in (a, b):
            at, own = 0, []
            for i, piece in tokens:
                own.append((i, at, at + len(piece)))
                at += len(piece)
            spans.append(own)
        yield spans


@pytest.mark.parametrize("lot_bytes", [4 << 20, 2000])
def test_alignment_equals_plain_loops(spark, lot_bytes):
    texts, lots = made_up_texts(), token_alignment._lots

    def small_lots(*args):
        token_alignment.LOT_BYTES, token_alignment.KNOWN_WORDS = lot_bytes, 50
        return lots(*args)

    token_alignment._lots = small_lots
    try:
        docs = spark.createDataFrame([(n, t, "x", "y") for n, t in enumerate(texts)], "doc_id long, text string, lot string, words string")
        found = {r.doc_id: r for r in align_tokenizers(docs.repartition(3), vocabulary_path(), piece_model_path()).collect()}
    finally:
        token_alignment._lots = lots
    links, groups, counts = [], [], Counter()
    for a, b in token_spans(texts):
        own = [(i, j) for i, low, high in a for j, start, end in b if low < end and start < high]
        links.append(own)
        counts.update(own)
        cuts = sorted({end for _, _, end in a} & {end for _, _, end in b})
        pick = lambda tokens, low, high: [i for i, _, end in tokens if low < end <= high]
        groups.append([(pick(a, low, high), pick(b, low, high)) for low, high in zip([0, *cuts], cuts, strict=False)])
    highest = Counter()
    for (_, j), count in counts.items():
        highest[j] = max(highest[j], count)
    assert len(found) == len(texts)
    for n, (own, parts) in enumerate(zip(links, groups, strict=True)):
        row = found[n]
        shown = ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in parts)
        assert row.groups_sha256 == (sha256(shown.encode()).hexdigest() if parts else "")
        assert (row.n_a, row.n_b, row.n_groups) == (sum(len(a) for a, _ in parts), sum(len(b) for _, b in parts), len(parts))
        assert (row.n_links, row.n_group_links) == (len(own), sum(len(a) * len(b) for a, b in parts))
        assert row.n_best == sum(counts[link] == highest[link[1]] for link in own)
        assert row.count_sum == sum(counts[link] for link in own)


def test_sparse_product():
    rng = np.random.default_rng(4)
    left, right = rng.random((30, 20)) < 0.2, rng.random((20, 25)) < 0.2
    sparse = lambda m: Rows(np.concatenate(([0], np.cumsum(m.sum(1)))), np.nonzero(m)[1])
    rows, columns, values = sparse(left).times(sparse(right))
    dense = np.zeros((30, 25), int)
    dense[rows, columns] = values
    assert (dense == left.astype(int) @ right.astype(int)).all()
    assert (sparse(left).turned(20).columns == sparse(left.T).columns).all()


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert align_tokenizers(docs, vocabulary_path(), piece_model_path()).count() == 0
