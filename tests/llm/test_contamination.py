"""Benchmark passages against a search for every window."""

import random
import re

from tarmac.llm.contamination import find_benchmark_passages


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(docs, items, width):
    grams = {}
    for item, text in items:
        own = words(text)
        size = min(width, len(own))
        for i in range(len(own) - size + 1 if own else 0):
            grams.setdefault(tuple(own[i : i + size]), set()).add(item)
    out = []
    for doc, text in docs:
        own, hit, found = words(text), set(), set()
        for size in {len(g) for g in grams}:
            for i in range(len(own) - size + 1):
                if tuple(own[i : i + size]) in grams:
                    hit.update(range(i, i + size))
                    found |= grams[tuple(own[i : i + size])]
        out.append((doc, len(own), len(hit), tuple(sorted(found - {None}))))
    return sorted(out)


def test_equals_search_for_every_window(spark):
    for seed, width in enumerate([13, 4]):
        rng = random.Random(seed)
        word = lambda: "".join(rng.choices("abcÉ9", k=rng.randint(1, 4)))
        items = [(f"i{n}", " ".join(word() for _ in range(size))) for n, size in enumerate([1, 2, 3, 4, 5, 12, 13, 14, 30, 60, 60])]
        items += [("i9", items[3][1]), (None, items[8][1]), ("same", items[8][1].upper()), ("none", None), ("blank", "- "), ("run", "no " * 20)]
        docs = [(0, None), (1, ""), (2, "!?"), (3, "no " * 30)]
        for n in range(80):
            own = [word() for _ in range(rng.randint(0, 40))]
            for _ in range(rng.randint(0, 2)):
                part = (rng.choice(items)[1] or "").split()
                own += part[rng.randint(0, 1) : rng.randint(0, 70)] + [word()]
            docs.append((n + 4, rng.choice([" ", "-", ", "]).join(own)))
        docs.append(docs[-1])
        found = find_benchmark_passages(
            spark.createDataFrame(docs, "doc_id long, text string").repartition(3), spark.createDataFrame(items, "item_id string, text string"), width
        )
        assert sorted((r["doc_id"], r["n_words"], r["n_hit"], tuple(r["items"])) for r in found.collect()) == expected(docs, items, width)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b"), (None, None)], "doc_id long, text string")
    items = spark.createDataFrame([], "item_id string, text string, doc_id int")
    assert sorted(find_benchmark_passages(docs, items).collect(), key=str) == [(1, 2, 0, []), (None, 0, 0, [])]
    assert find_benchmark_passages(docs.limit(0), items).count() == 0
