"""Pseudonyms are valid, one to one, and leave everything else alone.

All personal data here is made up for the test.
"""

import datetime
import re

import pytest
from pyspark.sql import functions as F

from tarmac.llm.pseudonyms import permute, pseudonymise, session_key


def luhn(number):
    digits = [int(d) for d in re.sub(r"\D", "", number)][::-1]
    return sum(digits[::2]) + sum(d * 2 - 9 * (d > 4) for d in digits[1::2])


@pytest.mark.parametrize(("high", "low"), [(7, 11), (1, 5), (30, 2)])
def test_permutation_reaches_every_value_once(spark, high, low):
    pairs = spark.range(high * low).select(permute(F.floor(F.col("id") / low), F.col("id") % low, F.lit(high), F.lit(low), F.lit("k"), "x").alias("p"))
    found = {(r["p"]["left"], r["p"]["right"]) for r in pairs.collect()}
    assert found == {(a, b) for a in range(high) for b in range(low)}


def replaced(spark, *texts, key="k"):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, left string")
    return [r["text"] for r in pseudonymise(docs, key).orderBy("doc_id").collect()]


def test_formats_and_links(spark):
    samples = {
        "4539 1488 0343 6467": r"\d{4} \d{4} \d{4} \d{4}",
        "4539148803436467": r"\d{16}",
        "378282246310005": r"\d{15}",
        "3782 822463 10005": r"\d{4} \d{6} \d{5}",
        "+1 (988) 555-2485": r"\+1 \(\d{3}\) \d{3}-\d{4}",
        "+4915112345678": r"\+49\d{11}",
        "(988) 555-2485": r"\(\d{3}\) \d{3}-\d{4}",
        "123-45-6789": r"(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}",
        "192.168.10.254": r"\d{1,3}(\.\d{1,3}){3}",
        "1987-02-28": r"(1[6-9]|2[0-3])\d\d-\d\d-\d\d",
        "28.02.1987": r"\d\d\.\d\d\.\d{4}",
        "31/12/2024": r"\d\d/\d\d/\d{4}",
        "jo.é+1@mail.example.com": r"u\w+@d\w+\.example",
    }
    texts = [f"é {s}. And {s}" for s in samples]
    found = replaced(spark, *texts)
    for (sample, form), text in zip(samples.items(), found, strict=True):
        first, second = re.fullmatch(r"é (.*)\. And (.*)", text).groups()
        assert first == second != sample
        assert re.fullmatch(form, first), (sample, first)
    number = lambda text: re.sub(r"\D", "", text.split(". And ")[0])
    assert number(found[0]) == number(found[1])
    assert number(found[2]) == number(found[3])
    assert all(luhn(number(text)) % 10 == 0 for text in found[:4])
    datetime.date.fromisoformat(found[9][2:12])
    assert max(map(int, found[8][2:].split(". And")[0].split("."))) < 256
    assert replaced(spark, *texts, key="other") != found


def test_what_stays(spark):
    texts = [None, "", "4539148803436468", "2023-02-30", "12.2023", "1.2.3.4.5", "300.1.1.1", "a@b", "12345", "000-12-3456", "x" * 200_000]
    assert replaced(spark, *texts) == texts
    assert pseudonymise(spark.createDataFrame([], "doc_id long, text string"), "k").count() == 0


def test_key_is_secret_and_lasting(spark, tmp_path):
    docs = spark.createDataFrame([(1, "on 1987-02-28")], "doc_id long, text string")
    hidden = pseudonymise(docs, "made-up-key-of-the-test")
    assert "made-up-key" not in hidden._jdf.queryExecution().toString()
    assert session_key(spark) == session_key(spark) and len(session_key(spark)) == 64
    (tmp_path / "key").write_text("made-up-key-of-the-test\n")
    spark.conf.set("spark.tarmac.pseudonymKeyFile", str(tmp_path / "key"))
    assert session_key(spark) == "made-up-key-of-the-test"
    spark.conf.unset("spark.tarmac.pseudonymKeyFile")
    with pytest.raises(ValueError, match="secret key"):
        pseudonymise(docs, "")
