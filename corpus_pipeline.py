"""Preparing a document corpus for language-model training, stage by stage.

Each stage takes (spark, docs, tables_dir) and returns a DataFrame; ``run``
writes it as Parquet and hands the stored rows to the next stage.  All stages
but the last return the columns of ``documents``.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexiscope.llm import (
    language,
    packing,
    personal_data,
    quality_rules,
    simhash,
    subwords,
)
from lexiscope.llm.jobs import WORD_TOKENIZER
from lexiscope.llm.texts import table
from lexiscope.plans.joins import small_side
from lexiscope.sources.stores import stored

# Closeness to the nearest language profile under which a text is in no known language.
MIN_LANGUAGE_SCORE = 0.1
BATCH_BYTES = "4m"

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def known_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps texts in one of the languages that the corpus is labelled with.

    Texts without letters, null ones included, go.
    """
    found = language.language_of(F.col("text"), language.learn_profiles(docs))
    return docs.where(
        (found["lang"] != language.UNDETERMINED) & (found["score"] >= MIN_LANGUAGE_SCORE)
    )


def good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps texts that pass the quality rules; cutoffs are learned from ``labels``.

    Each row is judged by its own text, also without an id or with a repeated one.
    """
    return quality_rules.kept_rows(docs, table(spark, tables_dir, "labels"))


def first_of_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps one row of each near-duplicate group: the first with the smallest id.

    Rows with the same id, or without one, are told apart by their number.
    """
    row = F.struct(*docs.columns).alias("row")
    rows = stored(docs.select(F.monotonically_increasing_id().alias("row_no"), row), "rows")
    groups = simhash.near_duplicates(rows.select(F.col("row_no").alias("doc_id"), "row.text"))
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "row_no")
    placed = rows.select("row_no", "row.doc_id").join(
        groups.select(F.col("doc_id").alias("row_no"), "component_id"), "row_no"
    )
    members = stored(placed, "members")
    first = members.groupBy("component_id").agg(F.min(order).alias("first")).select("first.row_no")
    # Copies are fewer than texts, so it is they that are looked up.
    copies = members.join(first, "row_no", "left_anti").select("row_no")
    return rows.join(small_side(copies), "row_no", "left_anti").select("row.*")


def without_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replaces personal data in the texts by its kind, and counts the characters anew."""
    clean = docs.withColumn("text", personal_data.redacted(F.col("text")))
    return clean.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def packed_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Packs all texts into training sequences."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], WORD_TOKENIZER)
    return packing.packed(docs, subwords.read_text(path))


def in_small_batches(stage: Stage) -> Stage:
    """``stage`` with few bytes of text at a time in each Python worker, however long the texts."""

    def run_stage(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
        spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)
        return stage(spark, docs, tables_dir)

    return run_stage


STAGES = [
    ("language", in_small_batches(known_language)),
    ("quality", in_small_batches(good_quality)),
    ("copies", in_small_batches(first_of_copies)),
    ("personal_data", in_small_batches(without_personal_data)),
    ("packing", in_small_batches(packed_sequences)),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The packed sequences made from ``documents``."""
    docs = table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name)
    return docs
