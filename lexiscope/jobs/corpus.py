"""Jobs over the manifest and the corpus lines: catalog, tokens and word statistics.

Every job takes ``(spark, tables_dir, ...)`` and returns a DataFrame; the
``*_SQL`` constants are DuckDB queries stating the expected result for the default parameters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexiscope.jobs.common import Inputs
from lexiscope.jobs.corpus_sql import with_corpus
from lexiscope.operators import catalog as cat_ops
from lexiscope.operators import tokens as tok_ops
from lexiscope.operators import words as word_ops
from lexiscope.operators.lexicons import lexicon_words
from lexiscope.sources.stores import write_quarantine


def tokenize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every token of every distinct corpus line: (file, line_no, idx, word)."""
    t = tok_ops.tokenize(Inputs(spark, tables_dir).corpus_lines)
    return t.select("file", "line_no", F.col("idx").cast("long").alias("idx"), "word")


TOKENIZE_SQL = with_corpus(
    """
SELECT file, line_no, CAST(generate_subscripts(toks, 1) - 1 AS BIGINT) AS idx, unnest(toks) AS word
FROM raw_tokens
"""
)


def token_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens holding an ASCII letter, with their index in the line unchanged."""
    return tok_ops.token_filter(tokenize(spark, tables_dir))


TOKEN_FILTER_SQL = with_corpus(
    """
SELECT * FROM (
  SELECT file, line_no, CAST(generate_subscripts(toks, 1) - 1 AS BIGINT) AS idx, unnest(toks) AS word
  FROM raw_tokens
) WHERE regexp_matches(word, '[a-z]')
"""
)


def token_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's kept tokens numbered from 0 across lines: (doc_id, pos, word)."""
    return Inputs(spark, tables_dir).tokens


TOKEN_POSITIONS_SQL = with_corpus("SELECT doc_id, pos, word FROM tokens")


def chunk_tokens(spark: SparkSession, tables_dir: str, chunk_size: int = 2000) -> DataFrame:
    """Token positions plus ``chunk = pos div chunk_size``."""
    return tok_ops.chunk_tokens(Inputs(spark, tables_dir).tokens, chunk_size)


CHUNK_TOKENS_SQL = with_corpus("SELECT doc_id, pos, word, pos // 2000 AS chunk FROM tokens")


def token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kept tokens per manifest row (0 for missing or wordless files)."""
    return Inputs(spark, tables_dir).token_counts


TOKEN_COUNTS_SQL = with_corpus("SELECT doc_id, n_tokens FROM token_counts")


def catalog_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gapless document ids from 1 in manifest order: (doc_id, ord, file)."""
    ids = cat_ops.catalog_ids(Inputs(spark, tables_dir).manifest)
    return ids.select("doc_id", "ord", "file")


CATALOG_IDS_SQL = "SELECT row_number() OVER (ORDER BY ord) AS doc_id, ord, file FROM manifest"


def catalog_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The catalog with decoded gender and display labels."""
    return Inputs(spark, tables_dir).catalog


CATALOG_LABELS_SQL = with_corpus("SELECT * FROM catalog")


def catalog_choices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The (doc_id, label) pairs a user picks a book from."""
    return cat_ops.catalog_choices(Inputs(spark, tables_dir).catalog)


CATALOG_CHOICES_SQL = with_corpus("SELECT doc_id, label FROM catalog")


def catalog_lookup(spark: SparkSession, tables_dir: str, key: str | None = "5") -> DataFrame:
    """The catalog row for an id sent as text (' 5 ' and '5.9' mean 5)."""
    return cat_ops.catalog_lookup(Inputs(spark, tables_dir).catalog, key)


CATALOG_LOOKUP_SQL = with_corpus("SELECT * FROM catalog WHERE doc_id = 5")


def catalog_text_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each listed book with its distinct line count; missing files flagged."""
    i = Inputs(spark, tables_dir)
    return cat_ops.catalog_text_join(i.catalog, i.corpus_lines)


CATALOG_TEXT_JOIN_SQL = with_corpus(
    """
, counts AS (SELECT file, count(*) AS n FROM (SELECT DISTINCT file, line_no FROM corpus_lines) GROUP BY file)
SELECT c.doc_id, c.file, coalesce(n, 0)::BIGINT AS n_lines, coalesce(n, 0) = 0 AS missing
FROM catalog c LEFT JOIN counts USING (file)
"""
)


def manifest_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Manifest rows that need attention, with reasons; written to a quarantine table."""
    i = Inputs(spark, tables_dir)
    flagged = cat_ops.manifest_validation(i.manifest, i.corpus_lines)
    return write_quarantine(spark, flagged, "manifest-quarantine")


MANIFEST_VALIDATION_SQL = """
WITH listed AS (SELECT file, count(*) AS c FROM manifest GROUP BY file),
present AS (SELECT DISTINCT file FROM corpus_lines),
checked AS (
  SELECT m.ord, m.file, list_filter([
      CASE WHEN l.c > 1 THEN 'duplicate_file' END,
      CASE WHEN p.file IS NULL THEN 'missing_file' END,
      CASE WHEN m.author IS NULL OR m.title IS NULL OR m.year IS NULL OR m.gender IS NULL
           THEN 'null_field' END,
      CASE WHEN m.gender IS NOT NULL AND m.gender NOT IN (1, 2) THEN 'bad_gender' END
    ], lambda r: r IS NOT NULL) AS reasons
  FROM manifest m JOIN listed l ON l.file = m.file LEFT JOIN present p ON p.file = m.file
)
SELECT ord, file, reasons FROM checked WHERE len(reasons) > 0
"""


def unlisted_corpus_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Corpus files the manifest does not name, with a likely listed name."""
    i = Inputs(spark, tables_dir)
    return cat_ops.unlisted_corpus_files(i.manifest, i.corpus_lines)


UNLISTED_CORPUS_FILES_SQL = """
WITH lines AS (SELECT DISTINCT file, line_no, text FROM corpus_lines),
per_file AS (SELECT file, count(*) AS n_lines, CAST(sum(length(text)) AS BIGINT) AS n_chars
             FROM lines GROUP BY file),
listed AS (SELECT DISTINCT file FROM manifest),
cand AS (SELECT lower(regexp_replace(file, '^\\s+|\\s+$', '', 'g')) AS k, min(file) AS listed_as
         FROM listed GROUP BY 1)
SELECT p.file, p.n_lines, p.n_chars, c.listed_as
FROM per_file p LEFT JOIN cand c ON c.k = lower(regexp_replace(p.file, '^\\s+|\\s+$', '', 'g'))
WHERE p.file NOT IN (SELECT file FROM listed)
"""


def corpus_word_frequencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Corpus-wide occurrences and document frequency of every kept word."""
    return word_ops.corpus_word_frequencies(Inputs(spark, tables_dir).words)


CORPUS_WORD_FREQUENCIES_SQL = with_corpus(
    "SELECT word, count(*) AS n, count(DISTINCT doc_id) AS n_docs FROM tokens GROUP BY word"
)


def characteristic_words(spark: SparkSession, tables_dir: str, k: int = 15) -> DataFrame:
    """The words that set each document apart from the rest of the corpus (tf-idf, ties kept)."""
    return word_ops.characteristic_words(Inputs(spark, tables_dir).words, k)


CHARACTERISTIC_WORDS_SQL = with_corpus(
    """
, per_doc AS (SELECT doc_id, word, count(*) AS n FROM tokens GROUP BY 1, 2),
weighed AS (
  SELECT *, count(*) OVER (PARTITION BY word) AS n_docs, sum(n) OVER (PARTITION BY doc_id) AS total,
         (SELECT count(DISTINCT doc_id) FROM tokens) AS documents
  FROM per_doc
),
scored AS (SELECT doc_id, word, n, n_docs, n / total * ln(documents / n_docs) AS tf_idf FROM weighed)
SELECT doc_id, word, n, n_docs, tf_idf FROM scored
QUALIFY rank() OVER (PARTITION BY doc_id ORDER BY round(tf_idf, 13) DESC) <= 15
"""
)


def unmatched_top_words(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    """The most frequent kept words no lexicon scores (ties at the cut kept)."""
    i = Inputs(spark, tables_dir)
    freqs = word_ops.corpus_word_frequencies(i.words)
    return word_ops.top_unmatched(freqs, lexicon_words(i.lexicons), k)


UNMATCHED_TOP_WORDS_SQL = with_corpus(
    """
, freq AS (SELECT word, count(*) AS n, count(DISTINCT doc_id) AS n_docs FROM tokens GROUP BY word),
known AS (SELECT word FROM lex_all UNION SELECT word FROM emotions),
cand AS (SELECT * FROM freq WHERE word NOT IN (SELECT word FROM known)),
ranked AS (SELECT *, rank() OVER (ORDER BY n DESC) AS r FROM cand)
SELECT word, n, n_docs FROM ranked WHERE r <= 100
"""
)


def approx_top_words(
    spark: SparkSession, tables_dir: str, phi: float = 0.001, eps: float = 0.0001
) -> DataFrame:
    """Heavy-hitter words with bounded count error, from mergeable per-task summaries."""
    return word_ops.heavy_hitters(Inputs(spark, tables_dir).words, phi, eps)


def approx_vocabulary_size(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct kept words per document (HyperLogLog++)."""
    return word_ops.vocabulary_size(Inputs(spark, tables_dir).words, rsd)

