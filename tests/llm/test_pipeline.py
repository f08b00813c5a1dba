"""Stages from raw documents to training sequences."""

import random

import corpus_pipeline


def test_quality_stage_drops_noise_in_any_script(spark):
    """Made-up Greek words, and the letters of some of them in random order."""
    rng = random.Random(8)
    clean = [" ".join("".join(rng.choices(["και", "το", "να", "με", "ρι", "σου"], k=rng.randint(1, 3))) for _ in range(150)) for _ in range(80)]
    noise = ["".join(rng.sample(body, len(body))) for body in clean[:4]]
    docs = spark.createDataFrame([(i, t, "el") for i, t in enumerate(clean + noise)], "doc_id long, text string, lang string")
    kept = corpus_pipeline.drop_low_quality(spark, docs, "")
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.collect()} == set(range(80))
