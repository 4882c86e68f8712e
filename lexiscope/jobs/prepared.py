"""Jobs that start from a prepared corpus and never tokenize again.

``store_dir`` holds what ``corpus_preparation`` writes there (``catalog`` and
``tokens``) and, under ``lexicons``, what ``lexicon_preparation`` writes.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from lexiscope.operators.lexicons import (
    lexicon_emotions,
    lexicons_from_bundle,
    repaired_binary_lexicon,
    scored_lexicon,
)
from lexiscope.operators.sentiment import arc_changes
from lexiscope.plans.report import analysis_report
from lexiscope.sources.stores import read_lexicon_bundle, read_token_store
from lexiscope.sources.tables import Lexicons


def _lexicons(spark: SparkSession, store_dir: str) -> Lexicons:
    return lexicons_from_bundle(read_lexicon_bundle(spark, f"{store_dir}/lexicons"))


def stored_book_report(
    spark: SparkSession,
    store_dir: str,
    doc_ids: Iterable[int | None],
    lexicon: str = "bing",
    chunk_size: int = 2000,
) -> DataFrame:
    """The six analyses of the chosen documents; only their tokens are read.

    Null, unknown and repeated ids add nothing.
    """
    tokens = read_token_store(spark, f"{store_dir}/tokens", doc_ids)
    lexicons = _lexicons(spark, store_dir)
    return analysis_report(tokens, lexicons, lexicon_emotions(lexicons.emotion), lexicon, chunk_size)


def lexicon_repair_impact(spark: SparkSession, store_dir: str, chunk_size: int = 2000) -> DataFrame:
    """Chunks whose net sentiment changes once the binary lexicon is repaired.

    The repaired lexicon has each word once and lacks words that are both
    positive and negative.
    """
    lexicons = _lexicons(spark, store_dir)
    repaired = Lexicons(repaired_binary_lexicon(lexicons.binary), lexicons.weighted, lexicons.emotion)
    return arc_changes(
        read_token_store(spark, f"{store_dir}/tokens"),
        scored_lexicon(lexicons, "bing"),
        scored_lexicon(repaired, "bing"),
        chunk_size,
    )
