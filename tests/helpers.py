"""Small builders for test inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lexiscope.sources.tables import (
    BINARY_LEXICON_SCHEMA,
    CORPUS_LINES_SCHEMA,
    EMOTION_LEXICON_SCHEMA,
    MANIFEST_SCHEMA,
    WEIGHTED_LEXICON_SCHEMA,
    Lexicons,
)


def lines_df(spark: SparkSession, docs: dict[str, str | None]) -> DataFrame:
    """Corpus lines from whole texts: each text is split at newlines, numbered from 1."""
    rows = []
    for file, text in docs.items():
        if text is None:
            continue
        for no, line in enumerate(text.split("\n"), start=1):
            rows.append((file, no, line))
    return spark.createDataFrame(rows, CORPUS_LINES_SCHEMA)


def manifest_df(spark: SparkSession, files: list[str]) -> DataFrame:
    rows = [(10 * (k + 1), f, f"Author {k}", f"Title {k}", 1800 + k, 1 + k % 2) for k, f in enumerate(files)]
    return spark.createDataFrame(rows, MANIFEST_SCHEMA)


def lexicons_df(spark, binary, weighted, emotion) -> Lexicons:
    return Lexicons(
        binary=spark.createDataFrame(binary, BINARY_LEXICON_SCHEMA),
        weighted=spark.createDataFrame(weighted, WEIGHTED_LEXICON_SCHEMA),
        emotion=spark.createDataFrame(emotion, EMOTION_LEXICON_SCHEMA),
    )


def rows(df: DataFrame, *cols: str) -> list[tuple]:
    return sorted(tuple(r) for r in df.select(*cols).collect())
