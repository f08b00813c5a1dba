"""Pseudonyms for personal data that keep its format.

Valid card, social security and telephone numbers, IPv4 addresses and dates
are replaced by others of the same format, through a keyed permutation of all
values of that format (a Feistel network over the two halves of a value's
number).  Equal values get equal pseudonyms in every document, different ones
stay different, and nobody without the key can tell which was which.  Email
addresses have no number to permute: name and domain get keyed names.
"""

from __future__ import annotations

import secrets
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.session import work_dir

ROUNDS = 8

EMAIL = r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]{1,64}+@[\p{L}\p{N}-]{1,63}(?:\.[\p{L}\p{N}-]{1,63})+"
ADDRESS = r"(?<![\d.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?!\.?\d)"
DATE = r"(?<!\d)(?:(?:1[6-9]|2[0-3])\d\d-\d\d-\d\d|\d\d[./]\d\d[./](?:1[6-9]|2[0-3])\d\d)(?!\d)"
PHONE = r"(?<![\d+])(?:\+\d{1,3}[ .-]?(?:\(\d{1,4}\)|\d{1,4})(?:[ .-]?\d{2,4}){2,4}|(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4})(?!\d)"
SOCIAL = r"(?<![\d-])(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}(?![\d-])"
CARD = r"(?<![\d-])(?:\d{4}(?:[ -]?\d{4}){2}[ -]?\d{1,7}|3[47]\d\d[ -]\d{6}[ -]\d{5})(?![\d-])"
ANY = "|".join((EMAIL, ADDRESS, DATE, SOCIAL, CARD, PHONE))


def permute(left: Column, right: Column, high: Column, low: Column, key: Column, kind: str) -> Column:
    """Keyed permutation of the pairs of a number below ``high`` and one below ``low``."""

    def keyed(number: Column, half: Column, size: Column) -> Column:
        digest = F.sha2(F.concat_ws("|", key, F.lit(kind), number, half, size), 256)
        return F.pmod(F.conv(F.substring(digest, 1, 15), 16, 10).cast("long"), size)

    def turn(state: Column, number: Column) -> Column:
        odd = number % 2 == 1
        left = F.when(odd, F.pmod(state["left"] + keyed(number, state["right"], high), high)).otherwise(state["left"])
        right = F.when(odd, state["right"]).otherwise(F.pmod(state["right"] + keyed(number, state["left"], low), low))
        return F.struct(left.alias("left"), right.alias("right"))

    start = F.struct(left.cast("long").alias("left"), right.cast("long").alias("right"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, turn)


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def _permute_digits(digits: Column, key: Column, kind: str) -> Column:
    """Another string of as many digits (up to 18)."""
    size = F.length(digits)
    back = F.floor(size / 2).cast("int")
    front = size - back
    power = lambda exponent: F.rpad(F.lit("1"), exponent + 1, "0").cast("long")
    halves = permute(F.substring(digits, F.lit(1), front), F.substring(digits, front + 1, back), power(front), power(back), key, kind)
    # One aggregate gives both halves: a one-element array lets them be named twice.
    joined = F.transform(F.array(halves), lambda h: F.concat(F.lpad(h["left"].cast("string"), front, "0"), F.lpad(h["right"].cast("string"), back, "0")))
    return joined[0]


def _written_like(text: Column, digits: Column) -> Column:
    """``text`` with its digits replaced in order."""

    def letter(place: Column) -> Column:
        own = F.substring(text, place, F.lit(1))
        return F.when(own.rlike("[0-9]"), F.substring(digits, F.length(_digits(F.substring(text, F.lit(1), place))), F.lit(1))).otherwise(own)

    return F.array_join(F.transform(F.sequence(F.lit(1), F.length(text)), letter), "")


def _check_digit(payload: Column) -> Column:
    """The digit that makes a card number valid (Luhn)."""

    def add(total: Column, place: Column) -> Column:
        digit = F.substring(payload, F.length(payload) + 1 - place, F.lit(1)).cast("int") * (1 + place % 2)
        return total + digit - F.when(digit > 9, 9).otherwise(0)

    return F.aggregate(F.sequence(F.lit(1), F.length(payload)), F.lit(0), add, lambda total: F.pmod(-total, F.lit(10)).cast("string"))


def _card(text: Column, key: Column) -> Column:
    digits = _digits(text)
    payload = F.substring(digits, F.lit(1), F.length(digits) - 1)
    valid = _check_digit(payload) == F.substring(digits, -1, 1)
    new = F.transform(F.array(_permute_digits(payload, key, "card")), lambda p: F.concat(p, _check_digit(p)))[0]
    return F.when(valid, F.transform(F.array(new), lambda n: _written_like(text, n))[0]).otherwise(text)


def _phone(text: Column, key: Column) -> Column:
    """The country code stays: what stands before the first gap, or two digits."""
    digits = _digits(text)
    code = F.when(~text.startswith("+"), 0).otherwise(
        F.coalesce(F.nullif(F.length(F.regexp_extract(text, r"^\+(\d{1,3})\D", 1)), F.lit(0)), F.lit(2))
    )
    new = F.concat(F.substring(digits, F.lit(1), code), _permute_digits(F.substring(digits, code + 1, F.length(digits)), key, "phone"))
    return F.transform(F.array(new), lambda n: _written_like(text, n))[0]


def _social(text: Column, key: Column) -> Column:
    """898 areas, 99 groups and 9999 serial numbers are valid."""
    digits = _digits(text)
    area, group, serial = (F.substring(digits, start, size).cast("long") for start, size in ((1, 3), (4, 2), (6, 4)))
    index = area - 1 - F.when(area > 666, 1).otherwise(0)
    new = permute(index * 99 + group - 1, serial - 1, F.lit(898 * 99), F.lit(9999), key, "social")

    def write(pair: Column) -> Column:
        group = F.pmod(pair["left"], F.lit(99))
        index = ((pair["left"] - group) / 99).cast("int") + 1
        area = index + F.when(index >= 666, 1).otherwise(0)
        return F.format_string("%03d-%02d-%04d", area, group + 1, pair["right"] + 1)

    return F.transform(F.array(new), write)[0]


def _address(text: Column, key: Column) -> Column:
    part = F.split(text, r"\.")
    new = permute(part[0].cast("int") * 256 + part[1].cast("int"), part[2].cast("int") * 256 + part[3].cast("int"), F.lit(65536), F.lit(65536), key, "address")
    bytes_of = lambda half: (F.shiftright(half, 8), half.bitwiseAND(255))
    return F.transform(F.array(new), lambda pair: F.concat_ws(".", *bytes_of(pair["left"]), *bytes_of(pair["right"])))[0]


def _date(text: Column, order: str, key: Column) -> Column:
    """Another day of the same 400 years, of which each has 146,097 = 189 * 773 days;
    null unless ``text`` is a date in this order of year, month and day."""
    at = {c: (order.index(c) + 1, order.count(c)) for c in "yMd"}
    day = F.concat_ws("-", *(F.substring(text, *at[c]) for c in "yMd")).try_cast("date")
    first = F.when(F.year(day) < 2000, F.lit("1600-01-01")).otherwise("2000-01-01").cast("date")
    number = F.datediff(day, first)
    new = permute(F.floor(number / 773), F.pmod(number, F.lit(773)), F.lit(189), F.lit(773), key, "date")
    written = F.transform(F.array(new), lambda pair: F.date_format(F.date_add(first, (pair["left"] * 773 + pair["right"]).cast("int")), order))
    return F.when(day.isNotNull(), written[0])


def _email(text: Column, key: Column) -> Column:
    name = lambda part: F.lower(F.conv(F.substring(F.sha2(F.concat(key, F.lit("|email|"), F.lower(part)), 256), 1, 15), 16, 36))
    return F.concat(F.lit("u"), name(text), F.lit("@d"), name(F.regexp_extract(text, "@(.*)$", 1)), F.lit(".example"))


def _pseudonym(text: Column, key: Column) -> Column:
    return (
        F.when(text.contains("@"), _email(text, key))
        .when(text.rlike(r"^\d+(\.\d+){3}$"), _address(text, key))
        .when(text.rlike(r"^\d{4}-\d\d-\d\d$"), F.coalesce(_date(text, "yyyy-MM-dd", key), text))
        .when(text.rlike(r"^\d\d\.\d\d\.\d{4}$"), F.coalesce(_date(text, "dd.MM.yyyy", key), text))
        .when(text.rlike(r"^\d\d/\d\d/\d{4}$"), F.coalesce(_date(text, "MM/dd/yyyy", key), _date(text, "dd/MM/yyyy", key), text))
        .when(text.rlike(r"^\d{3}-\d\d-\d{4}$"), _social(text, key))
        .when(text.startswith("+") | text.rlike(r"^\(?\d{3}\)?[ .-] ?\d{3}[ .-]\d{4}$|^\(\d{3}\)\d"), _phone(text, key))
        .otherwise(_card(text, key))
    )


def pseudonymise(docs: DataFrame, key: str) -> DataFrame:
    """Replace personal data in ``text``; all other columns and rows stay.

    Numbers that fail their format's check (a card's check digit, a day that
    no month has) are not personal data and stay.  Null stays null.  The key
    reaches the tasks as data, so that query plans and event logs don't show it.
    """
    if not key:
        raise ValueError("pseudonyms need a secret key")
    held = f"key_{uuid.uuid4().hex}"
    table = docs.sparkSession.createDataFrame([(key,)], f"{held} string")
    text = F.col("text")
    parts = F.zip_with(
        F.split(text, ANY, -1),
        F.regexp_extract_all(text, F.lit(ANY), F.lit(0)),
        lambda gap, match: F.concat(gap, F.coalesce(_pseudonym(match, F.col(held)), F.lit(""))),
    )
    replaced = F.when(text.rlike(ANY), F.array_join(parts, "")).otherwise(text)
    return docs.join(F.broadcast(table)).withColumn("text", replaced).drop(held)  # one row holds the key


def session_key(spark: SparkSession) -> str:
    """The secret key: the first line of the file that the session setting
    ``spark.tarmac.pseudonymKeyFile`` names.  Without the setting, a random
    key is made once and kept in the shared working folder, so that later
    runs there give equal values equal pseudonyms."""
    path = spark.conf.get("spark.tarmac.pseudonymKeyFile", None)
    if not path:
        path = f"{work_dir(spark)}/pseudonym-key"
        made = spark.createDataFrame([(secrets.token_hex(32),)], "key string")
        made.coalesce(1).write.mode("ignore").text(path)
    line = spark.read.text(path).first()
    if line is None or not line[0].strip():
        raise ValueError(f"{path} holds no key")
    return line[0].strip()


def corpus_pseudonyms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its personal data replaced."""
    return pseudonymise(spark.read.parquet(f"{data_dir}/documents.parquet"), session_key(spark)).select("doc_id", "text")
