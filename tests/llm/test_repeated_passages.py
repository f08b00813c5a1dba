"""Removal of repeated passages against a search over all windows."""

import random
import re

from tarmac.llm.repeated_passages import remove_repeated_passages


def expected(rows, width):
    words = {doc: re.findall(r"[^\x20\x09-\x0D]+", text or "") for doc, text in rows}
    first = {}
    for doc in sorted(words):
        for i in range(len(words[doc]) - width + 1):
            first.setdefault(tuple(words[doc][i : i + width]), doc)
    out = set()
    for doc, own in words.items():
        gone = set()
        for i in range(len(own) - width + 1):
            if first[tuple(own[i : i + width])] < doc:
                gone.update(range(i, i + width))
        out.add((doc, len(own), len(gone), " ".join(w for i, w in enumerate(own) if i not in gone)))
    return out


def made_up_corpus(seed, width, alphabet):
    rng = random.Random(seed)
    word = lambda: "".join(rng.choices(alphabet, k=rng.randint(1, 3)))
    passages = [[word() for _ in range(rng.choice([width, width, width + 1, 2 * width, 60]))] for _ in range(25)]
    passages.append(["no"] * 40)
    texts = [None, "", "  ", "x", " ".join(passages[0][:-1])]
    for _ in range(120):
        own = [word() for _ in range(rng.randint(0, 30))]
        for _ in range(rng.randint(0, 3)):
            own += rng.choice(passages)[rng.randint(0, 2) :] + [word() for _ in range(rng.randint(0, 5))]
        texts.append(rng.choice([" ", "\n", " \t"]).join(own))
    texts += texts[-5:]
    rng.shuffle(texts)
    return list(enumerate(texts))


def test_equals_search_over_all_windows(spark):
    for seed, (width, alphabet) in enumerate([(13, "abcdefgé"), (13, "ab"), (5, "abc")]):
        rows = made_up_corpus(seed, width, alphabet)
        docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
        assert {tuple(row) for row in remove_repeated_passages(docs, width).collect()} == expected(rows, width)


def test_neighbouring_rows_share_a_passage(spark):
    passage, other = " ".join(map(str, range(13))), " ".join(map(str, range(20, 50)))
    for texts in ([passage, passage], [f"{other} {passage}", f"{passage} {other[::-1]}"]):
        rows = list(enumerate(texts))
        docs = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
        found = {tuple(row) for row in remove_repeated_passages(docs).collect()}
        assert found == expected(rows, 13)
        assert sum(row[2] for row in found) == 13


def test_odd_tables(spark):
    assert remove_repeated_passages(spark.createDataFrame([], "doc_id long, text string")).count() == 0
    text = " ".join(map(str, range(20)))
    docs = spark.createDataFrame([(None, text, 1), (3, text, 2), (3, text, 2), (5, text, 2)], "doc_id long, text string, n_words int")
    found = sorted(((row["doc_id"] or 0, row["n_removed"]) for row in remove_repeated_passages(docs).collect()))
    assert found == [(0, 0), (3, 0), (3, 0), (5, 20)]
