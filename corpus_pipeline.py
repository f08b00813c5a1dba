"""From raw documents to training sequences, in stages.

Each stage takes the documents that the stage before it has kept, and the
folder of the source tables.  Its result is written as Parquet and read again
for the next stage.  All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm import contamination, near_duplicates, packing, pseudonyms, quality, sieve, tokens
from tarmac.session import materialize


def drop_low_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    judged = materialize(quality.judge_quality(docs).select("doc_id", "kept"), "quality-verdicts")
    return sieve.without(docs, judged.where("not kept"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document, that with the smallest ``doc_id``, of each group that
    shares four fifths of its five-word shingles."""
    groups = near_duplicates.near_duplicate_groups(docs, width=5, percent=80)
    return sieve.without(docs, materialize(groups.where("doc_id <> component_id").select("doc_id"), "near-copies"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents of which less than a twentieth comes from the benchmark."""
    found = contamination.find_benchmark_passages(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    return sieve.without(docs, materialize(found.where(contamination.is_contaminated()).select("doc_id"), "contaminated"))


def replace_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with pseudonyms for personal data."""
    replaced = pseudonyms.pseudonymise(docs, pseudonyms.session_key(spark))
    return replaced.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else replaced


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Training sequences of up to 1024 tokens: one row per piece of a document."""
    return packing.pack_documents(docs, tokens.vocabulary_path())


STAGES = [
    ("quality rules", drop_low_quality),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("personal data", replace_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
