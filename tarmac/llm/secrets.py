"""Secrets in texts, found once per content and rule.

Every text is known by the hash of its content.  A ledger table remembers
which content was searched with which version of each rule, and what was
found.  A scan reads only content that is new, or that a new or changed rule
has not seen, and then gives the findings to every document, or version of
one, that has the content.
"""

from __future__ import annotations

from dataclasses import dataclass
from hashlib import sha256

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.session import materialize, run_dir

SALTS = 16
"""Parts into which the documents of one content are dealt for the join."""


@dataclass(frozen=True)
class Rule:
    """What to look for: matches of ``pattern`` (Java syntax, no look-around)
    whose ``group`` has ``least`` characters or more."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1

    @property
    def version(self) -> str:
        return sha256(repr(self).encode()).hexdigest()[:16]


RULES = (
    Rule("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 16),
    Rule("hex", r"[0-9a-f]{32,}", 0, 32),
    Rule("pem", r"-----BEGIN [A-Z ]{0,40}PRIVATE KEY-----"),
    Rule("jwt", r"eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
)

_SPANS = "array<struct<start: int, end: int>>"


def _spans(text: Column, rule: Rule) -> Column:
    """Start and end (code points) of the rule's matches, left to right."""
    parts = F.zip_with(
        F.split(text, rule.pattern, -1),
        F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0)),
        lambda gap, match: F.struct(
            F.length(gap).alias("gap"),
            F.length(match).alias("size"),
            (F.length(F.regexp_extract(match, rule.pattern, rule.group)) >= rule.least).alias("counts"),
        ),
    )
    step = lambda so_far, part: F.struct(
        (so_far["at"] + part["gap"] + F.coalesce(part["size"], F.lit(0))).alias("at"),
        F.when(
            part["counts"],
            F.concat(
                so_far["found"],
                F.array(F.struct((so_far["at"] + part["gap"]).alias("start"), (so_far["at"] + part["gap"] + part["size"]).alias("end"))),
            ),
        )
        .otherwise(so_far["found"])
        .alias("found"),
    )
    start = F.struct(F.lit(0).alias("at"), F.array().cast(_SPANS).alias("found"))
    return F.when(text.rlike(rule.pattern), F.aggregate(parts, start, step)["found"]).otherwise(F.array().cast(_SPANS))


def scan_for_secrets(docs: DataFrame, ledger: str, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Find secrets in every document and record the scan in ``ledger``, the
    path of a table that grows with every call (created if missing).

    Returns one row per input row: ``doc_id`` and ``spans``, an array of
    ``kind, start, end`` by start, then by order of the rules.  Null counts as
    empty text.  Rows without a ``doc_id`` and repeated rows are searched like
    others; other columns are ignored.
    """
    spark = docs.sparkSession
    texts = docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    texts = texts.withColumn("content", F.unhex(F.sha2("text", 256)))
    held = materialize(texts.select("doc_id", "content"), "document-contents")

    schema = "content binary, rules array<string>, found array<struct<rule: string, start: int, end: int>>"
    spark.createDataFrame([], schema).write.mode("append").parquet(ledger)
    known = spark.read.schema(schema).parquet(ledger)
    seen = known.groupBy("content").agg(F.array_distinct(F.flatten(F.collect_list("rules"))).alias("seen"))
    versions = F.array(*(F.lit(rule.version) for rule in rules))
    due = held.groupBy("content").agg(F.min("doc_id").alias("holder")).join(seen, "content", "left")
    due = due.withColumn("due", F.array_except(versions, F.coalesce("seen", F.array().cast("array<string>")))).where("size(due) > 0")

    # One holder of each content is read; the small side is hashed, so that texts are not sorted.
    due = due.select(F.col("content").alias("wanted"), "holder", "due").hint("shuffle_hash")
    read = texts.join(due, (F.col("content") == F.col("wanted")) & F.col("doc_id").eqNullSafe(F.col("holder")))
    named = lambda rule: lambda span: F.struct(F.lit(rule.version).alias("rule"), span["start"].alias("start"), span["end"].alias("end"))
    none = F.array().cast("array<struct<rule: string, start: int, end: int>>")
    spans = [
        F.when(F.array_contains("due", rule.version), F.transform(_spans(F.col("text"), rule), named(rule))).otherwise(none) for rule in rules
    ]
    scanned = read.select("content", F.col("due").alias("rules"), F.concat(*spans).alias("found"))
    scanned.dropDuplicates(["content"]).write.mode("append").parquet(ledger)

    order = F.create_map(*(x for n, rule in enumerate(rules) for x in (F.lit(rule.version), F.struct(F.lit(n).alias("order"), F.lit(rule.kind).alias("kind")))))
    now = spark.read.schema(schema).parquet(ledger).where("size(found) > 0").select("content", F.explode("found").alias("one"))
    now = now.withColumn("rule", order[F.col("one.rule")]).where("rule is not null")
    found = now.groupBy("content").agg(
        F.array_sort(F.collect_set(F.struct("one.start", "rule.order", "one.end", "rule.kind"))).alias("spans")
    )
    salted = found.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    dealt = held.withColumn("salt", F.pmod(F.xxhash64("doc_id"), F.lit(SALTS)).cast("int"))
    kind = "array<struct<kind: string, start: int, end: int>>"
    spans = F.transform("spans", lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end")))
    return dealt.join(salted, ["content", "salt"], "left").select("doc_id", F.coalesce(spans, F.array().cast(kind)).alias("spans"))


def corpus_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document, scanned with a new ledger."""
    found = scan_for_secrets(spark.read.parquet(f"{data_dir}/documents.parquet"), run_dir(spark, "secret-ledger"))
    text = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    base = F.filter("spans", lambda s: s["kind"].isin("assign", "access", "hex"))
    return found.select(
        "doc_id", count("assign"), count("access"), count("hex"), F.sha2(text(base), 256).alias("base_sha256"), text(F.col("spans")).alias("spans")
    )
