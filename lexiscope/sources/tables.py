"""Typed readers for the input tables.

Every table is read with an explicit schema so that a change in the files
fails loudly instead of silently changing types.  ``Tables`` reads
``<root>/<name>.parquet`` for a folder that holds all inputs.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

MANIFEST_SCHEMA = T.StructType(
    [
        T.StructField("ord", T.LongType()),
        T.StructField("file", T.StringType()),
        T.StructField("author", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("gender", T.IntegerType()),
    ]
)

CORPUS_LINES_SCHEMA = T.StructType(
    [
        T.StructField("file", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("text", T.StringType()),
    ]
)

REQUESTS_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("requested_at", T.TimestampType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("session", T.StringType()),
        T.StructField("book", T.StringType()),
        T.StructField("lexicon", T.StringType()),
        T.StructField("chunk_size", T.IntegerType()),
    ]
)

BINARY_LEXICON_SCHEMA = T.StructType(
    [T.StructField("word", T.StringType()), T.StructField("sentiment", T.StringType())]
)

WEIGHTED_LEXICON_SCHEMA = T.StructType(
    [T.StructField("word", T.StringType()), T.StructField("value", T.IntegerType())]
)

EMOTION_LEXICON_SCHEMA = T.StructType(
    [
        T.StructField("lang", T.StringType()),
        T.StructField("word", T.StringType()),
        T.StructField("sentiment", T.StringType()),
        T.StructField("value", T.IntegerType()),
    ]
)

EDITIONS_SCHEMA = T.StructType(
    [
        T.StructField("edition_id", T.LongType()),
        T.StructField("file", T.StringType()),
        T.StructField("lang", T.StringType()),
        T.StructField("translator", T.StringType()),
        T.StructField("year", T.IntegerType()),
    ]
)

EDITION_LINES_SCHEMA = T.StructType(
    [
        T.StructField("edition_id", T.LongType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("text", T.StringType()),
    ]
)

SCHEMAS = {
    "manifest": MANIFEST_SCHEMA,
    "corpus_lines": CORPUS_LINES_SCHEMA,
    "analysis_requests": REQUESTS_SCHEMA,
    "binary_lexicon": BINARY_LEXICON_SCHEMA,
    "weighted_lexicon": WEIGHTED_LEXICON_SCHEMA,
    "emotion_lexicon": EMOTION_LEXICON_SCHEMA,
    "editions": EDITIONS_SCHEMA,
    "edition_lines": EDITION_LINES_SCHEMA,
}


def read_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read one Parquet input with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(path)


@dataclass(frozen=True)
class Lexicons:
    """The three raw lexicons: binary (bing), weighted (afinn), emotion (nrc)."""

    binary: DataFrame
    weighted: DataFrame
    emotion: DataFrame


class Tables:
    """Lazy access to the input tables stored as ``<root>/<name>.parquet``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.path(name), name)

    @property
    def manifest(self) -> DataFrame:
        return self.read("manifest")

    @property
    def corpus_lines(self) -> DataFrame:
        return self.read("corpus_lines")

    @property
    def requests(self) -> DataFrame:
        return self.read("analysis_requests")

    @property
    def editions(self) -> DataFrame:
        return self.read("editions")

    @property
    def edition_lines(self) -> DataFrame:
        return self.read("edition_lines")

    @property
    def lexicons(self) -> Lexicons:
        return Lexicons(
            binary=self.read("binary_lexicon"),
            weighted=self.read("weighted_lexicon"),
            emotion=self.read("emotion_lexicon"),
        )
