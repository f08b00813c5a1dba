"""A mix meets its sources' targets and is served in their shares throughout."""

import random
import re

import pytest

from tarmac.llm import mixing

COLUMNS = "doc_id long, text string, source string, size string, target string"


def made_up_documents():
    rng = random.Random(3)
    rows = [(None, "no id here", "b", "x", "y"), (7, "same row", "c", "x", "y"), (7, "same row", "c", "x", "y")]
    for number in range(600):
        source = rng.choice(["a", "a", "a", "a", "b", "c", "Ω", None, "empty"])
        words = 0 if source == "empty" else rng.choice([0, 1, 5, 40, 40, 300])
        gap = rng.choice([" ", "\n", "\t ", "\x0b"])
        rows.append((100 + number, gap.join(["wörd"] * words) + gap if number % 9 else None, source, "x", "y"))
    rows.append((5000, "long " * 20_000, "b", "x", "y"))
    return rows


def expected_targets(sizes, weights=(5, 2, 1), most=3):
    """Share the budget round by round, as the rule is stated."""
    names = sorted((s for s in sizes if s is not None), key=str.encode) + [None] * (None in sizes)
    weight = {name: weights[n % len(weights)] for n, name in enumerate(names)}
    left, target, free = sum(sizes.values()), {}, set(names)
    while free:
        share = {s: left * weight[s] / sum(weight[f] for f in free) for s in free}
        over = {s for s in free if share[s] > most * sizes[s]}
        if not over:
            return target | share
        for source in over:
            target[source] = most * sizes[source]
            left -= target[source]
        free -= over
    return target


@pytest.mark.parametrize("slice_rows", [100_000, 7])
def test_sources_meet_their_targets(spark, monkeypatch, slice_rows):
    monkeypatch.setattr(mixing, "SLICE_ROWS", slice_rows)
    rows = made_up_documents()
    docs = spark.createDataFrame(rows, COLUMNS).repartition(5)
    found = mixing.mix_documents(docs).collect()
    size = lambda text: len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))
    assert sorted((r.doc_id or -1, r["size"]) for r in found) == sorted((r[0] or -1, size(r[1])) for r in rows)
    whole = {}
    for row in rows:
        whole[row[2]] = whole.get(row[2], 0) + size(row[1])
    targets = expected_targets(whole)
    source = {row[0]: row[2] for row in rows}
    taken = dict.fromkeys(whole, 0)
    for row in found:
        assert row.source_size == whole[source[row.doc_id]]
        assert row.target == pytest.approx(targets[source[row.doc_id]])
        assert 0 <= row.taken <= 3 * row["size"]
        taken[source[row.doc_id]] += row.taken
    assert sum(taken.values()) == sum(whole.values())
    for name, words in taken.items():
        assert abs(words - targets[name]) <= len(whole)
    again = mixing.mix_documents(docs.repartition(3)).collect()
    assert sorted(again, key=str) == sorted(found, key=str)


def test_any_stretch_holds_the_target_shares(spark):
    rows = [(n, "word " * (1 + n % 50), "ab"[n % 2]) for n in range(4000)]
    sizes = mixing.measure(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    targets = mixing.source_sizes(sizes).selectExpr("*", "if(source = 'a', 3, 1) * 20000D AS target")
    mix = mixing.mix_sources(sizes, targets).collect()
    before = 0
    for row in mix:
        assert row.before == before
        before += row.words
    assert before == 80_000
    for low in range(0, 80_000, 10_000):
        own = [r for r in mix if low <= r.before < low + 10_000]
        assert sum(r.words for r in own if r.source == "a") == pytest.approx(7500, abs=120)
    assert [r.doc_id for r in mix[:50]] != sorted(r.doc_id for r in mix[:50])


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    assert mixing.mix_documents(docs).count() == 0
    wordless = spark.createDataFrame([(1, None, None), (2, " ", "a")], "doc_id long, text string, source string")
    assert [(r.target, r.taken) for r in mixing.mix_documents(wordless).collect()] == [(0.0, 0), (0.0, 0)]
