"""Quality figures against plain Python, and the verdict on made-up prose."""

import random
import re

import numpy as np

from tarmac.llm import quality
from tarmac.llm.quality import NAT, ORDER, count_ngrams, judge_quality, ngram_costs


def expected(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    grams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    hit = {j for i, gram in enumerate(grams) if grams.count(gram) > 1 for j in range(i, i + 5)}
    lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    failed = len(words) < 10 or 100 * len(hit) > 20 * len(words)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(hit), failed


def made_up_prose(rng, size):
    """Words of random syllables."""
    return " ".join("".join(rng.choices(["the", "an", "er", "in", "ou", "ré"], k=rng.randint(1, 3))) for _ in range(size))


def test_figures_and_verdict(spark):
    rng = random.Random(3)
    clean = [made_up_prose(rng, rng.randint(60, 300)) for _ in range(150)]
    noise = ["".join(rng.choices("qxzjkw vbpfy", k=900)) for _ in range(5)]
    odd = [None, "", "\n\n \n", "a\na\n a\na", "é # é\n\né # é\n", "x " * 50, "\n".join([clean[0][:80]] * 3), clean[1] + "\n" + clean[1][:60] + "\n"]
    texts = clean + noise + odd
    docs = spark.createDataFrame([(i, t, None if i % 2 else "en", i) for i, t in enumerate(texts)], "doc_id long, text string, lang string, kept long")
    found = {r["doc_id"]: r for r in judge_quality(docs.repartition(3)).collect()}
    assert len(found) == len(texts)
    for i, body in enumerate(texts):
        assert tuple(found[i][c] for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed")) == expected(body), body
        assert not (found[i]["base_failed"] and found[i]["kept"])
    assert all(found[i]["kept"] for i in range(len(clean)))
    assert not any(found[i]["kept"] for i in range(len(clean), len(clean) + len(noise)))


def test_empty_table(spark):
    assert judge_quality(spark.createDataFrame([], "doc_id long, text string, lang string")).count() == 0


def test_model_is_a_distribution(spark):
    rng = random.Random(1)
    texts = ["".join(rng.choices("aяб", [3, 2, 2], k=3000)) for _ in range(6)]
    counted = count_ngrams(spark.createDataFrame([(t,) for t in texts], "text string"))
    grams = {r["name"]: bytes(r["gram"]) for r in counted.collect()}
    assert len(grams) == 3**ORDER  # so the chances after each context must add up to one
    sums = {}
    for row in ngram_costs(counted).collect():
        context = grams[row["name"]][:-4]
        sums[context] = sums.get(context, 0) + np.exp(-row["cost"] / NAT)
    assert np.allclose(list(sums.values()), 1, atol=1e-5)


def cyrillic(rng, size):
    """Made-up words of Cyrillic syllables."""
    return " ".join("".join(rng.choices(["при", "ста", "но", "ве", "ль", "ка"], k=rng.randint(1, 3))) for _ in range(size))


def cyrillic_corpus():
    """Texts of syllables, then five of them with their letters in random
    order and all spaces in place."""
    rng = random.Random(5)
    clean = [cyrillic(rng, rng.randint(60, 300)) for _ in range(100)]
    noise = []
    for body in clean[:5]:
        letters = body.replace(" ", "")
        mixed = iter(rng.sample(letters, len(letters)))
        noise.append("".join(c if c == " " else next(mixed) for c in body))
    return clean + noise


def test_noise_in_another_script_is_rejected(spark):
    texts = cyrillic_corpus()
    docs = spark.createDataFrame([(i, t, "ru") for i, t in enumerate(texts)], "doc_id long, text string, lang string")
    kept = {r["doc_id"] for r in judge_quality(docs.repartition(3)).where("kept").collect()}
    assert kept == set(range(100))


def test_rare_ngrams_count_as_much_as_common_ones(spark, monkeypatch):
    texts = [*cyrillic_corpus(), "a\x00b " * 12, None]
    docs = spark.createDataFrame([(i % 90, t, "ru") for i, t in enumerate(texts)], "doc_id long, text string, lang string")
    whole = sorted(map(str, judge_quality(docs).collect()))
    monkeypatch.setattr(quality, "COMMON", 50)
    monkeypatch.setattr(quality, "HELD", 100)
    assert sorted(map(str, judge_quality(docs).collect())) == whole


def test_places_are_those_of_a_binary_search():
    rng = np.random.default_rng(2)
    low, high = np.iinfo(np.int64).min, np.iinfo(np.int64).max
    for size in (0, 1, 2, 1000):
        hashes = np.sort(rng.integers(low, high, size))
        values = np.concatenate((rng.integers(low, high, 3000), hashes, hashes[:-1] + 1, [low, -1, 0, high]))
        assert (quality._Places(hashes).find(values) == np.searchsorted(hashes, values)).all()
