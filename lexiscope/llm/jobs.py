"""Jobs over a folder of tables: ``(spark, tables_dir) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexiscope.llm import (
    byte_bpe,
    centroids,
    chat,
    fill_in_middle,
    language,
    neighbours,
    packing,
    personal_data,
    quality_rules,
    ranking,
    sharding,
    simhash,
    subwords,
    text_scores,
)
from lexiscope.llm.texts import fold, table

BYTE_RANKS = "byte_bpe_50k.tiktoken"
WORD_TOKENIZER = "word_bpe_49k.json"
SHARDS = 16
SHUFFLE_KEY = 20_260_101


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document; one fold in three is held out from learning."""
    docs = table(spark, tables_dir, "documents")
    held_out = fold(F.col("doc_id"), 3) == 1
    profiles = language.learn_profiles(docs.where(~held_out))
    found = language.language_of(F.col("text"), profiles)
    return docs.select("doc_id", held_out.alias("held_out"), found.alias("found")).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score"
    )


def document_quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Surface counts of every document and whether the quality rules keep it."""
    verdicts = quality_rules.quality_verdicts(
        table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels")
    )
    return verdicts.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept",
    )


def document_quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document; one fold in five is held out from learning."""
    docs = table(spark, tables_dir, "documents")
    held_out = fold(F.col("doc_id"), 5) == 0
    labels = table(spark, tables_dir, "labels").where(~held_out)
    model = ranking.learn_strength(docs, labels)
    scored = docs.select(
        "doc_id", held_out.alias("held_out"), ranking.quality_score(F.col("text"), model).alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= ranking.THRESHOLD).cast("int"))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shard and slot of every document in a reproducible shuffle with equal row counts."""
    placed = sharding.shuffled_shards(table(spark, tables_dir, "documents"), SHARDS, SHUFFLE_KEY)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    found = simhash.near_duplicates(table(spark, tables_dir, "documents"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def packed_documents(
    spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Every document packed into as few 2048-token sequences as best fit finds."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], WORD_TOKENIZER)
    return packing.packed(table(spark, tables_dir, "documents"), subwords.read_text(path))


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document: counts and digest of plain spans, and all spans."""
    found = personal_data.personal_data_of(F.col("text")).alias("found")
    return table(spark, tables_dir, "documents").select("doc_id", found).select("doc_id", "found.*")


def encoded_documents(
    spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Byte-level BPE of every document: number and digest of its ids, and of the decoded bytes."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], BYTE_RANKS)
    found = byte_bpe.encoded(F.col("text"), subwords.read_text(path)).alias("found")
    return table(spark, tables_dir, "documents").select("doc_id", found).select("doc_id", "found.*")


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest vectors for every fiftieth one."""
    vectors = table(spark, tables_dir, "embeddings")
    return neighbours.nearest(vectors, F.col("vec_id") % 50 == 0, k=5)


def document_text_scores(
    spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Log probability of every document; one fold in ten is held out from learning."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], WORD_TOKENIZER)
    docs = table(spark, tables_dir, "documents")
    return text_scores.text_scores(docs, fold(F.col("doc_id"), 10) == 0, subwords.read_text(path))


def fill_in_middle_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document as a fill-in-the-middle example, with digests of the output and of the text read back."""
    found = fill_in_middle.fill_in_middle(table(spark, tables_dir, "documents"))
    cut = fill_in_middle.parts(F.col("output"), F.col("form"))
    text = fill_in_middle.restored(F.col("output"), F.col("form"))
    return found.select(
        "doc_id", "n", "form",
        F.length(cut["prefix"]).cast("long").alias("prefix_chars"),
        F.length(cut["middle"]).cast("long").alias("middle_chars"),
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(text, 256).alias("restored_sha256"),
    )


def clustered_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Eight clusters of the embeddings, with each vector's distance and the inertias."""
    return centroids.clusters(table(spark, tables_dir, "embeddings"))


def formatted_conversations(records: DataFrame) -> DataFrame:
    """Digests of all conversations of ``records`` (conv_id, turn, record), read back from their training texts."""
    whole = chat.formatted(records).select(
        "conv_id", "segments", chat.conversation_text(F.col("segments")).alias("text")
    )
    read = whole.select(
        "conv_id", F.length("text").cast("long").alias("formatted_chars"),
        chat.read_turns(F.col("text")).alias("turns"), chat.trained_text(F.col("segments")).alias("trained"),
    )
    said = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(said, ""), 256).alias("turns_sha256"),
        F.length("trained").cast("long").alias("loss_chars"),
        F.sha2("trained", 256).alias("loss_sha256"),
        "formatted_chars",
    )
