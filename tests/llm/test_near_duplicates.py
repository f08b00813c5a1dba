"""The similarity join against comparing every pair of documents."""

import random
import re
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tarmac.llm import near_duplicates, sieve
from tarmac.llm.components import components
from tarmac.llm.near_duplicates import near_duplicate_groups


def shingles(text, width):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return set()
    return {tuple(words[i : i + width]) for i in range(len(words) - width + 1)} or {tuple(words)}


def expected(rows, width, percent):
    sets = {doc: shingles(text, width) for doc, text in rows}
    links = {doc: set() for doc in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                links[a].add(b)
                links[b].add(a)
    group = {}
    for doc in sorted(sets):
        todo = [doc]
        while todo:
            one = todo.pop()
            if one not in group:
                group[one] = doc
                todo.extend(links[one])
    return {(doc, len(sets[doc]), group[doc], len(links[doc])) for doc in sets}


def made_up_corpus(seed):
    """Random texts, and copies of them with a few words changed, some in
    long chains."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choices("abcdé", k=rng.randint(1, 4)))
    texts = [None, "", " \n", "one", "One", "one two", "one  two", "a b c", "a b c d"]
    for size in (2, 3, 5, 9, 12, 20, 30, 60, 150, 400):
        base = [word() for _ in range(size)]
        texts += [" ".join(base)] * 3
        for changes in (1, 1, 2, 3, 5):
            copy = list(base)
            for _ in range(changes):
                copy[rng.randrange(size)] = word()
            texts.append(" ".join(copy) + rng.choice(["", " more"]))
        chain = list(base)
        for _ in range(6):
            chain[rng.randrange(size)] = word()
            texts.append("\t".join(chain).upper())
    rng.shuffle(texts)
    return list(enumerate(texts, 10))


@pytest.mark.parametrize(("width", "percent"), [(3, 90), (5, 80), (1, 50)])
def test_equals_comparison_of_all_pairs(spark, width, percent, monkeypatch):
    monkeypatch.setattr("tarmac.llm.near_duplicates.BLOCK_SHINGLES", 700)
    monkeypatch.setattr("tarmac.llm.near_duplicates.INDEX_ROWS", 100)
    rows = made_up_corpus(width)
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    found = {tuple(row) for row in near_duplicate_groups(docs, width, percent).collect()}
    assert found == expected(rows, width, percent)


def test_many_short_near_copies_are_dealt_over_tasks(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_DOCUMENTS", 50, raising=False)
    monkeypatch.setattr(near_duplicates, "KEY_ROWS", 50, raising=False)
    monkeypatch.setattr(near_duplicates, "INDEX_ROWS", 50)
    chains, compare = near_duplicates._chains, near_duplicates._compare

    def bounded_chains(table):
        assert max(Counter(table["key"].to_pylist()).values()) <= 200
        return chains(table)

    def bounded_compare(table, percent):
        assert max(Counter(table["cluster"].to_pylist()).values()) <= 200
        return compare(table, percent)

    monkeypatch.setattr(near_duplicates, "_chains", bounded_chains)
    monkeypatch.setattr(near_duplicates, "_compare", bounded_compare)
    template = " ".join(f"w{i}" for i in range(30))
    rows = [(i, f"{template} {i}") for i in range(400)] + [(400, template + " 7"), (401, "another text")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    found = {tuple(row) for row in near_duplicate_groups(docs, 3, 90).collect()}
    assert found == expected(rows, 3, 90)


def test_odd_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert near_duplicate_groups(docs).count() == 0
    rows = [(None, "a b c d e f", 1), (4, "a b c d e f", 2), (4, "a b c d e f", 2), (2, "a b c d e f", 3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, component_id long")
    found = sorted(near_duplicate_groups(docs).select("doc_id", "component_id").collect(), key=str)
    assert [tuple(row) for row in found] == [(2, 2), (4, 2), (4, 2), (None, None)]


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(0, 60)] + [(100, i) for i in range(101, 150)] + [(200, 200), (None, 3)]
    found = components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert {row["node"]: row["component"] for row in found} == {**dict.fromkeys(range(61), 0), **dict.fromkeys(range(100, 150), 100)}


@pytest.mark.parametrize("ranges", [1, 7])
def test_shared_index_keys(spark, monkeypatch, ranges):
    """The packed arrays hold every index key as often as documents have it."""
    monkeypatch.setattr(near_duplicates, "PACKED_KEYS", 100)
    rng = random.Random(4)
    base = [f"w{rng.randint(0, 500)}" for _ in range(60)]
    texts = [" ".join(base[:at] + ["new"] + base[at + 1 :]) for at in range(0, 60, 6)] + [" ".join(base)] * 3 + ["", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("hash", F.xxhash64("doc_id"))
    everything = sieve.build(docs, F.col("hash"))
    uses = Counter()
    for _, own in near_duplicates.shingle_sets(pa.array(texts), 3):
        if len(own):
            uses.update(near_duplicates.segment_keys(own, 90)[0].view("int64").tolist())
    found = near_duplicates._shared_keys(docs.repartition(3), 3, 90, everything, ranges).collect()
    assert sorted(map(tuple, found)) == sorted((key, n) for key, n in uses.items() if n > 1)
