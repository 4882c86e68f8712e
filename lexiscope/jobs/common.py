"""Shared inputs of the jobs, built lazily from a folder of tables."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from lexiscope.operators.catalog import catalog_labels
from lexiscope.operators.lexicons import lexicon_emotions, scored_lexicon
from lexiscope.operators.tokens import doc_words, document_lines, token_counts, token_positions
from lexiscope.sources.tables import Lexicons, Tables


class Inputs:
    """The catalog, token tables and lexicons of one corpus folder.

    Each attribute is a lazy DataFrame built once per ``Inputs``; nothing is
    computed until a job runs an action.
    """

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables = Tables(spark, tables_dir)

    @cached_property
    def manifest(self) -> DataFrame:
        return self.tables.manifest

    @cached_property
    def corpus_lines(self) -> DataFrame:
        return self.tables.corpus_lines

    @cached_property
    def catalog(self) -> DataFrame:
        return catalog_labels(self.manifest)

    @cached_property
    def tokens(self) -> DataFrame:
        """(doc_id, pos, word): ordered kept tokens of every listed document."""
        return token_positions(self.catalog, self.corpus_lines)

    @cached_property
    def lines(self) -> DataFrame:
        """(doc_id, offset, words): the same tokens by line, with the position of each line's first one."""
        return document_lines(self.catalog, self.corpus_lines)

    @cached_property
    def words(self) -> DataFrame:
        """(doc_id, word): kept tokens without positions, for order-free analyses."""
        return doc_words(self.catalog, self.corpus_lines)

    @cached_property
    def token_counts(self) -> DataFrame:
        return token_counts(self.catalog, self.corpus_lines)

    @cached_property
    def lexicons(self) -> Lexicons:
        return self.tables.lexicons

    @cached_property
    def emotions(self) -> DataFrame:
        return lexicon_emotions(self.lexicons.emotion)

    def scored(self, name: str) -> DataFrame:
        return scored_lexicon(self.lexicons, name)
