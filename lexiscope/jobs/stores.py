"""Preparation jobs that write stores: tokens, catalog and the prepared corpus.

Stores go under the session's shared checkpoint folder unless a path is
given.  The ``*_SQL`` constants are DuckDB queries stating the expected result of what the
stores hold when read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexiscope.jobs.common import Inputs
from lexiscope.jobs.corpus_sql import with_corpus
from lexiscope.operators.catalog import catalog_text_join
from lexiscope.operators.names import nearest_names
from lexiscope.operators.tokens import listed_lines
from lexiscope.plans.joins import small_side
from lexiscope.plans.merge import TokenTable
from lexiscope.session import checkpoint_root, work_path
from lexiscope.sources.stores import (
    read_catalog,
    read_token_store,
    write_catalog,
    write_token_lines,
)


def token_store_write(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Tokenize once and store (doc_id, pos, word); rerunning replaces the store."""
    target = path or work_path(spark, "token-store")
    write_token_lines(Inputs(spark, tables_dir).lines, target)
    return read_token_store(spark, target)


TOKEN_STORE_WRITE_SQL = with_corpus("SELECT doc_id, pos, word FROM tokens")


def catalog_store(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Write the catalog table (replacing it) and read it back unchanged."""
    target = path or work_path(spark, "catalog")
    write_catalog(Inputs(spark, tables_dir).catalog, target)
    return read_catalog(spark, target)


CATALOG_STORE_SQL = with_corpus("SELECT * FROM catalog")


def corpus_preparation(
    spark: SparkSession, tables_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Build and store the catalog and the token table; report each document.

    Returns one row per manifest row: doc_id, file, its kept token count and
    whether its file is missing from the corpus.  The stores are written to
    ``<store_dir>/catalog`` and ``<store_dir>/tokens``.
    """
    root = store_dir or work_path(spark, "prepared-corpus")
    i = Inputs(spark, tables_dir)
    write_catalog(i.catalog, f"{root}/catalog")
    write_token_lines(i.lines, f"{root}/tokens")
    catalog = read_catalog(spark, f"{root}/catalog")
    tokens = read_token_store(spark, f"{root}/tokens")
    counts = tokens.groupBy("doc_id").agg(F.count(F.lit(1)).alias("n_tokens"))
    flags = catalog_text_join(catalog, i.corpus_lines).select("doc_id", "file", "missing")
    return flags.join(counts, "doc_id", "left").select(
        "doc_id",
        "file",
        F.coalesce("n_tokens", F.lit(0)).cast("long").alias("n_tokens"),
        "missing",
    )


CORPUS_PREPARATION_SQL = with_corpus(
    """
SELECT c.doc_id, c.file, t.n_tokens, c.file NOT IN (SELECT file FROM corpus_lines) AS missing
FROM catalog c JOIN token_counts t USING (doc_id)
"""
)


def lost_book_recovery(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Listed books without a corpus file, and the unlisted file that is theirs but for a typing error.

    The files found are merged into the token table in ``store_dir`` under the
    listed names, so that their tokens are read like those of any other book.  A
    table without any version is filled with the listed books first.
    """
    i = Inputs(spark, tables_dir)
    checkpoint_root(spark)
    table = TokenTable(spark, store_dir or work_path(spark, "token-table"))
    if table.versions.latest() == 0:
        table.merge(listed_lines(i.catalog, i.corpus_lines))
    delivered = i.corpus_lines.select(F.col("file").alias("name")).distinct().checkpoint()
    listed = i.catalog.select(F.col("file").alias("name"))
    lost = i.catalog.join(delivered.select(F.col("name").alias("file")), "file", "left_anti").select("doc_id", "file")
    found = nearest_names(lost.select(F.col("file").alias("name")), delivered.join(listed, "name", "left_anti"))
    found = found.select(F.col("name").alias("file"), F.col("nearest").alias("corpus_file"), "edits").checkpoint()
    texts = i.corpus_lines.withColumnRenamed("file", "corpus_file").join(small_side(found), "corpus_file")
    table.merge(texts.select("file", "line_no", "text"))
    counts = table.index().groupBy("file").agg(F.sum("n_tokens").alias("n_tokens"))
    n_tokens = F.when(F.col("corpus_file").isNotNull(), F.coalesce("n_tokens", F.lit(0))).cast("long")
    return (
        lost.join(found, "file", "left").join(counts, "file", "left")
        .select("doc_id", "file", "corpus_file", "edits", n_tokens.alias("n_tokens"))
    )
