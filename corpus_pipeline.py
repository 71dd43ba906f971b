"""From raw documents to packed training sequences, in five stages.

Every stage takes the documents that the one before kept and is written as a
Parquet table before the next one reads it, so no stage is worked out twice, and
a run that was stopped can go on from its folder. All stages but the last return
the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from marketloom.llm import contamination, jobs, language, near_duplicates, packing, suffix_ranks, tokens
from marketloom.storage import complete_version, save_version

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")
# Documents are near-duplicates if they share this much of their shingles.
DUPLICATE_PERCENT = 80


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a recognisable language; fill in missing ``lang``
    values with the prediction. Without any label to learn from, all texts that
    have a letter stay as they are."""
    docs = docs.select(*COLUMNS)
    model = language.fit(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike("\\p{L}"))
    found = language.predict(docs, model).where(F.col("lang_pred") != language.UNKNOWN)
    return found.withColumn("lang", F.coalesce("lang", "lang_pred")).select(*COLUMNS)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    kept = near_duplicates.near_duplicates(docs, DUPLICATE_PERCENT).where("kept").select("doc_id")
    return docs.select(*COLUMNS).join(kept, "doc_id", "left_semi")


def cut_repeated_strings(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut strings that occurred in an earlier document, or earlier in the same
    one; a document of which nothing is left goes."""
    cut = suffix_ranks.without_repeats(docs.select(*COLUMNS)).where("text is null or text != ''")
    return cut.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)).select(*COLUMNS)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    leaks = contamination.leaked_items(docs, jobs.benchmark(spark, sf_dir)).select("doc_id").distinct()
    return docs.select(*COLUMNS).join(leaks, "doc_id", "left_anti")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, placed in sequences of 1024 tokens."""
    return packing.pack_with_ids(docs, tokens.default_tokenizer())


STAGES = [
    ("language", identify_language),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_strings", cut_repeated_strings),
    ("decontamination", decontaminate),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, folder: str | None = None) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``.

    Each stage is written below ``folder``, by default a new one. Stages that
    an earlier run has finished there are read and not worked out again.
    """
    docs = jobs.documents(spark, sf_dir)
    folder = folder or jobs.scratch(spark, "pipeline")
    for name, stage in STAGES:
        done = complete_version(spark, f"{folder}/{name}")
        docs = spark.read.parquet(done or save_version(stage(spark, docs, sf_dir), f"{folder}/{name}"))
    return docs
