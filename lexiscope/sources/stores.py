"""Parquet stores: tokens, catalog, lexicon bundle and quarantine tables.

The token store is range-partitioned and sorted on (doc_id, pos), so a read
of a few documents prunes row groups through Parquet statistics; it is never
partitioned into one folder per document, which does not suit millions of
documents.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lexiscope.session import shuffle_partitions, work_path

TOKEN_SCHEMA = T.StructType(
    [
        T.StructField("doc_id", T.LongType()),
        T.StructField("pos", T.LongType()),
        T.StructField("word", T.StringType()),
    ]
)

CATALOG_SCHEMA = T.StructType(
    [
        T.StructField("doc_id", T.LongType()),
        T.StructField("file", T.StringType()),
        T.StructField("author", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("gender", T.IntegerType()),
        T.StructField("gender_label", T.StringType()),
        T.StructField("label", T.StringType()),
    ]
)

BUNDLE_SCHEMA = T.StructType(
    [
        T.StructField("word", T.StringType()),
        T.StructField("sentiment", T.StringType()),
        T.StructField("value", T.IntegerType()),
        T.StructField("lexicon", T.StringType()),
    ]
)


def write_token_store(tokens: DataFrame, path: str, partitions: int | None = None) -> None:
    """Write (doc_id, pos, word) sorted by document and position; replaces ``path``."""
    n = partitions or shuffle_partitions(tokens.sparkSession)
    (
        tokens.select("doc_id", "pos", "word")
        .repartitionByRange(n, "doc_id", "pos")
        .sortWithinPartitions("doc_id", "pos")
        .write.mode("overwrite")
        .parquet(path)
    )


def write_token_lines(lines: DataFrame, path: str) -> None:
    """Writes the same store as :func:`write_token_store` from lines (doc_id, offset, words).

    Whole lines are shuffled and sorted, which moves far less than their tokens would.
    """
    (
        lines.repartitionByRange(shuffle_partitions(lines.sparkSession), "doc_id", "offset")
        .sortWithinPartitions("doc_id", "offset")
        .select("doc_id", "offset", F.posexplode("words").alias("i", "word"))
        .select("doc_id", (F.col("offset") + F.col("i")).alias("pos"), "word")
        .write.mode("overwrite")
        .parquet(path)
    )


def read_token_store(
    spark: SparkSession, path: str, doc_ids: Iterable[int] | None = None
) -> DataFrame:
    """Stored tokens, optionally of the listed documents only (pushed to the scan)."""
    tokens = spark.read.schema(TOKEN_SCHEMA).parquet(path)
    if doc_ids is None:
        return tokens
    ids = [int(i) for i in doc_ids if i is not None]
    return tokens.where(F.col("doc_id").isin(ids))


def write_catalog(catalog: DataFrame, path: str) -> None:
    catalog.select(*CATALOG_SCHEMA.fieldNames()).write.mode("overwrite").parquet(path)


def read_catalog(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(CATALOG_SCHEMA).parquet(path)


def write_lexicon_bundle(bundle: DataFrame, path: str) -> None:
    """Store the lexicon bundle as one table with a folder per lexicon name."""
    bundle.write.mode("overwrite").partitionBy("lexicon").parquet(path)


def read_lexicon_bundle(spark: SparkSession, path: str, name: str | None = None) -> DataFrame:
    """The bundle, or one lexicon of it (only that folder is read)."""
    bundle = spark.read.schema(BUNDLE_SCHEMA).parquet(path)
    if name is not None:
        bundle = bundle.where(F.col("lexicon") == name)
    return bundle.select("lexicon", "word", "sentiment", "value")


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared work folder and read back.

    Cuts the lineage of results that several later steps read, and keeps them
    when an executor is lost.  Takes a fraction of the room of a checkpoint.
    """
    path = work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_quarantine(spark: SparkSession, rows: DataFrame, name: str) -> DataFrame:
    """Write flagged rows to a new table under the checkpoint folder and read it back."""
    path = work_path(spark, name)
    rows.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
