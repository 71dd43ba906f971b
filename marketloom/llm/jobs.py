"""Corpus jobs: each applies one operator, with its production parameters, to
a whole table of the folder it is given."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, functions as F

from marketloom.llm import contamination, language, near_duplicates, packing, passages, pieces, quality, sharding, suffix_ranks, token_store, tokens, wrappers
from marketloom.storage import checkpointed, location


def documents(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/documents.parquet")


def scratch(spark: SparkSession, name: str) -> str:
    """A new folder for one run, on storage that all executors share."""
    return location(spark, "llm", name, uuid.uuid4().hex)


def stored_token_digests(spark: SparkSession, root: str) -> DataFrame:
    """Write the token store of all documents, read it back, and return each
    document's place, size and checksum."""
    folder = token_store.write_store(
        documents(spark, root), scratch(spark, "tokens"), tokens.default_tokenizer()
    )
    return token_store.read_store(spark, folder).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def packed_pieces(spark: SparkSession, root: str) -> DataFrame:
    """Pack all documents into sequences of 1024 tokens; one row per piece."""
    return packed_digests(documents(spark, root))


def packed_digests(docs: DataFrame) -> DataFrame:
    pieces = packing.token_pieces(docs, tokens.default_tokenizer())
    light = pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return packing.pack(light, docs.count())


def sharded_documents(spark: SparkSession, root: str, shards: int = 24) -> DataFrame:
    """Deal all documents into shards of near equal bytes, by a k-d tree over
    language, source and length; copies of a text stay together."""
    text = F.coalesce("text", F.lit(""))
    size = (F.octet_length(text) + 8).cast("long")
    docs = documents(spark, root).select(
        "doc_id",
        size.alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        sharding.category(F.col("lang")).alias("lang"),
        sharding.category(F.col("source")).alias("source"),
    )
    docs = checkpointed(docs)
    rows = docs.select(
        F.col("doc_id").alias("id"),
        F.xxhash64("text_crc32", "size").alias("group_id"),
        F.col("size").alias("weight"),
        "lang",
        "source",
        (F.log2("size") / 40).alias("length"),
    )
    placed = docs.join(sharding.assign(rows, ["lang", "source", "length"], shards).withColumnRenamed("id", "doc_id"), "doc_id")
    return sharding.number_slots(placed).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Quality figures and verdict for every document."""
    return quality.judge(documents(spark, root))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predict the language of every document with a model that never saw one
    fold in four."""
    docs = documents(spark, root)
    model = language.fit(docs.where(language.fold() != 2))
    held_out = (language.fold() == 2).alias("held_out")
    return language.predict(docs.select("doc_id", "text"), model).select("doc_id", held_out, "lang_pred", "score")


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of near-duplicate documents, one row per document."""
    return near_duplicates.near_duplicates(documents(spark, root))


def repeated_string_removal(spark: SparkSession, root: str) -> DataFrame:
    """What remains of every document without strings that occurred before."""
    return suffix_ranks.removal_report(documents(spark, root))


def repeated_passage_removal(spark: SparkSession, root: str) -> DataFrame:
    """What remains of every document without passages that occur elsewhere."""
    return passages.removal_report(documents(spark, root))


def benchmark(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/benchmark.parquet")


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Documents that hold benchmark items, word for word or nearly so."""
    return contamination.leaked_items(documents(spark, root), benchmark(spark, root))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every crawled page."""
    return wrappers.main_text(spark.read.parquet(f"{root}/pages.parquet"), scratch(spark, "pages"))


def piece_digests(spark: SparkSession, root: str) -> DataFrame:
    """Encode all documents with a merge-type vocabulary, decode them again,
    and return the size and checksums of both."""
    model = pieces.default_model()
    decoded = pieces.decode(pieces.encode(documents(spark, root), model), model)
    return decoded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"),
        "agrees",
    )
