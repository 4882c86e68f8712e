"""Lexicon jobs: checks, normalisation and the stored bundle.

The ``*_SQL`` constants are DuckDB queries stating the expected result for the default
parameters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexiscope.functions.text import tone
from lexiscope.jobs.common import Inputs
from lexiscope.jobs.corpus_sql import DUCKDB_WORD_PATTERN, with_corpus
from lexiscope.operators import lexicons as ops
from lexiscope.session import work_path
from lexiscope.sources import files
from lexiscope.sources.stores import read_lexicon_bundle, write_lexicon_bundle, write_quarantine


def lexicon_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words with several scored rows in a lexicon (they fan out joins)."""
    return ops.lexicon_conflicts(Inputs(spark, tables_dir).lexicons)


LEXICON_CONFLICTS_SQL = with_corpus(
    """
SELECT lexicon, word, count(*) AS n_rows, count(DISTINCT score) AS n_scores,
       min(score) AS min_score, max(score) AS max_score
FROM lex_all GROUP BY 1, 2 HAVING count(*) > 1
"""
)


def lexicon_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw lexicon rows dropped, scored oddly or counted twice; written to quarantine."""
    flagged = ops.lexicon_validation(Inputs(spark, tables_dir).lexicons)
    return write_quarantine(spark, flagged, "lexicon-quarantine")


LEXICON_VALIDATION_SQL = """
WITH b AS (SELECT word, sentiment, count(*) AS c FROM binary_lexicon GROUP BY ALL),
a AS (SELECT word, value, count(*) AS c FROM weighted_lexicon GROUP BY ALL),
n AS (SELECT word, sentiment, count(*) AS c FROM emotion_lexicon WHERE lang = 'english' AND value > 0 GROUP BY ALL)
SELECT 'bing' AS lexicon, word, sentiment AS label,
       CASE WHEN sentiment IS NULL THEN 'null_label' ELSE 'other_label' END AS reason
FROM b, range(c) WHERE sentiment IS NULL OR sentiment NOT IN ('positive', 'negative')
UNION ALL SELECT 'bing', word, sentiment, 'repeat' FROM b, range(c - 1)
UNION ALL SELECT 'afinn', word, CAST(value AS VARCHAR), 'null_value' FROM a, range(c) WHERE value IS NULL
UNION ALL SELECT 'afinn', word, CAST(value AS VARCHAR), 'repeat' FROM a, range(c - 1)
UNION ALL SELECT 'nrc', word, sentiment, 'repeat' FROM n, range(c - 1)
"""


def unmatchable_lexicon_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lexicon entries that can never equal a kept token, with the reason."""
    return ops.unmatchable_lexicon_entries(Inputs(spark, tables_dir).lexicons)


def lexicon_preparation(
    spark: SparkSession, tables_dir: str, path: str | None = None
) -> DataFrame:
    """Normalise the three lexicons, store them as one bundle and read it back."""
    bundle = ops.lexicon_bundle(Inputs(spark, tables_dir).lexicons)
    path = path or work_path(spark, "lexicon-bundle")
    write_lexicon_bundle(bundle, path)
    return read_lexicon_bundle(spark, path)


LEXICON_PREPARATION_SQL = with_corpus(
    """
SELECT 'bing' AS lexicon, word, sentiment, CAST(NULL AS INTEGER) AS value FROM binary_lexicon WHERE sentiment IS NOT NULL
UNION ALL SELECT 'afinn', word, NULL, value FROM weighted_lexicon WHERE value IS NOT NULL
UNION ALL SELECT 'nrc', word, sentiment, NULL FROM nrc_clean
"""
)


def lexicon_table_scan(
    spark: SparkSession, tables_dir: str, language: str | None = "english"
) -> DataFrame:
    """The raw emotion lexicon, of one language when given."""
    return files.lexicon_table_scan(Inputs(spark, tables_dir).lexicons.emotion, language)


LEXICON_TABLE_SCAN_SQL = "SELECT lang, word, sentiment, value FROM emotion_lexicon WHERE lang = 'english'"


def lexicon_store(spark: SparkSession, tables_dir: str, lexicon: str = "nrc") -> DataFrame:
    """Store the three lexicons as one bundle, then reload a single one by name.

    Only the named lexicon's folder is read back.
    """
    path = work_path(spark, "lexicon-bundle")
    write_lexicon_bundle(ops.lexicon_bundle(Inputs(spark, tables_dir).lexicons), path)
    return read_lexicon_bundle(spark, path, lexicon)


LEXICON_STORE_SQL = with_corpus(
    "SELECT 'nrc' AS lexicon, word, sentiment, CAST(NULL AS INTEGER) AS value FROM nrc_clean"
)


def lexicon_active_rows(
    spark: SparkSession, tables_dir: str, language: str = "english"
) -> DataFrame:
    """Switched-on (word, sentiment) rows of one language, repeats kept."""
    return ops.active_emotion_rows(Inputs(spark, tables_dir).lexicons.emotion, language)


LEXICON_ACTIVE_ROWS_SQL = (
    "SELECT word, sentiment FROM emotion_lexicon WHERE lang = 'english' AND value > 0"
)


def lexicon_distinct(spark: SparkSession, tables_dir: str, language: str = "english") -> DataFrame:
    """The switched-on rows without repeats (the cleaned emotion lexicon)."""
    return ops.emotion_lexicon_clean(Inputs(spark, tables_dir).lexicons.emotion, language)


LEXICON_DISTINCT_SQL = with_corpus("SELECT word, sentiment FROM nrc_clean")


def lexicon_binary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The binary lexicon scored +1 for 'positive' and -1 for any other label."""
    return ops.scored_lexicon(Inputs(spark, tables_dir).lexicons, "bing")


LEXICON_BINARY_SQL = with_corpus("SELECT word, score FROM bing")


def lexicon_weighted(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The weighted lexicon with its weight as the score."""
    return ops.scored_lexicon(Inputs(spark, tables_dir).lexicons, "afinn")


LEXICON_WEIGHTED_SQL = with_corpus("SELECT word, score FROM afinn")


def lexicon_emotion_polarity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The two polarities of the cleaned emotion lexicon scored +1 and -1."""
    return ops.scored_lexicon(Inputs(spark, tables_dir).lexicons, "nrc")


LEXICON_EMOTION_POLARITY_SQL = with_corpus("SELECT word, score FROM nrc")


def tone_label(spark: SparkSession, tables_dir: str, lexicon: str = "bing") -> DataFrame:
    """Every scored lexicon row with its tone: 'positive' from 0 up, else 'negative'."""
    scored = ops.scored_lexicon(Inputs(spark, tables_dir).lexicons, lexicon)
    return scored.withColumn("tone", tone(F.col("score")))


TONE_LABEL_SQL = with_corpus(
    "SELECT word, score, CASE WHEN score >= 0 THEN 'positive' ELSE 'negative' END AS tone FROM bing"
)


UNMATCHABLE_LEXICON_ENTRIES_SQL = with_corpus(
    f"""
, candidates AS (
  SELECT DISTINCT lexicon, word FROM (SELECT lexicon, word FROM lex_all UNION ALL SELECT 'emotions', word FROM emotions)
),
toks AS (
  SELECT lexicon, word,
         list_filter(regexp_extract_all(lower(replace(word, 'İ', 'i' || chr(775))), '{DUCKDB_WORD_PATTERN}'),
                     lambda w: regexp_matches(w, '[a-z]')) AS t
  FROM candidates
)
SELECT lexicon, word,
       CASE WHEN len(t) >= 2 THEN 'several tokens' WHEN len(t) = 0 THEN 'no token' ELSE 'changed' END AS reason
FROM toks WHERE NOT (len(t) = 1 AND t[1] = word)
"""
)
