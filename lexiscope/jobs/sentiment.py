"""Sentiment jobs: arcs, word influence, totals, coverage and lexicon comparisons.

Parameters follow the app: lexicon ``bing`` and chunk size 2000 by default,
15 contributor words and 120 cloud words.  The ``*_SQL`` constants are DuckDB
queries stating the expected result for the default parameters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexiscope.jobs.common import Inputs
from lexiscope.jobs.corpus_sql import with_corpus
from lexiscope.operators import sentiment as ops
from lexiscope.operators.emotions import emotion_profile
from lexiscope.operators.tokens import chunk_tokens

QUANTILE_PROBS = [0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99]


def scored_lexicon(spark: SparkSession, tables_dir: str, lexicon: str = "bing") -> DataFrame:
    """A lexicon in the common (word, score) form."""
    return Inputs(spark, tables_dir).scored(lexicon)


SCORED_LEXICON_SQL = with_corpus("SELECT word, score FROM bing")


def polarity_join(
    spark: SparkSession, tables_dir: str, lexicon: str = "bing", chunk_size: int = 2000
) -> DataFrame:
    """Chunked tokens with their lexicon scores, one row per matching lexicon row."""
    i = Inputs(spark, tables_dir)
    joined = ops.polarity_join(chunk_tokens(i.tokens, chunk_size), i.scored(lexicon))
    return joined.select("doc_id", "pos", "chunk", "word", "score")


POLARITY_JOIN_SQL = with_corpus(
    "SELECT t.doc_id, t.pos, t.pos // 2000 AS chunk, t.word, b.score FROM tokens t JOIN bing b USING (word)"
)


def sentiment_arc(
    spark: SparkSession, tables_dir: str, lexicon: str = "bing", chunk_size: int = 2000
) -> DataFrame:
    """Net sentiment of every matched chunk of every document."""
    i = Inputs(spark, tables_dir)
    return ops.sentiment_arc(i.tokens, i.scored(lexicon), chunk_size)


_ARC_SELECT = """
, arc AS (
  SELECT t.doc_id, t.pos // 2000 AS chunk, CAST(sum(b.score) AS BIGINT) AS score_sum
  FROM tokens t JOIN bing b USING (word) GROUP BY 1, 2
)
"""

SENTIMENT_ARC_SQL = with_corpus(
    _ARC_SELECT
    + "SELECT doc_id, chunk, score_sum, CASE WHEN score_sum >= 0 THEN 'positive' ELSE 'negative' END AS tone FROM arc"
)


def word_score_counts(spark: SparkSession, tables_dir: str, lexicon: str = "bing") -> DataFrame:
    """How often each scored word occurs in each document, per score."""
    i = Inputs(spark, tables_dir)
    return ops.word_score_counts(i.words, i.scored(lexicon)).select("doc_id", "word", "score", "n")


_COUNTS_SELECT = """
, wsc AS (SELECT t.doc_id, t.word, b.score, count(*) AS n FROM tokens t JOIN bing b USING (word) GROUP BY 1, 2, 3)
"""

WORD_SCORE_COUNTS_SQL = with_corpus(_COUNTS_SELECT + "SELECT doc_id, word, score, n FROM wsc")


def word_contributions(spark: SparkSession, tables_dir: str, lexicon: str = "bing") -> DataFrame:
    """Scored word counts weighted by score: each word's pull on its document."""
    counts = word_score_counts(spark, tables_dir, lexicon)
    return ops.word_contributions(counts)


_CONTRIB_SELECT = (
    _COUNTS_SELECT
    + """
, contrib AS (
  SELECT doc_id, word, score, n, CAST(n * score AS BIGINT) AS contribution,
         CASE WHEN n * score >= 0 THEN 'positive' ELSE 'negative' END AS tone
  FROM wsc
)
"""
)

WORD_CONTRIBUTIONS_SQL = with_corpus(_CONTRIB_SELECT + "SELECT * FROM contrib")


def top_contributors(
    spark: SparkSession, tables_dir: str, lexicon: str = "bing", k: int = 15
) -> DataFrame:
    """Words moving each document's sentiment most, both signs, ties kept."""
    return ops.top_contributors(word_contributions(spark, tables_dir, lexicon), k)


_TOP_CONTRIB_SELECT = (
    _CONTRIB_SELECT
    + """
, top_contrib AS (
  SELECT doc_id, word, score, n, contribution, tone FROM (
    SELECT *, rank() OVER (PARTITION BY doc_id ORDER BY abs(contribution) DESC) AS r FROM contrib
  ) WHERE r <= 15
)
"""
)

TOP_CONTRIBUTORS_SQL = with_corpus(_TOP_CONTRIB_SELECT + "SELECT * FROM top_contrib")


def top_frequent_words(
    spark: SparkSession, tables_dir: str, lexicon: str = "bing", k: int = 120
) -> DataFrame:
    """Most frequent scored words of each document, ties kept: the cloud's data."""
    return ops.top_frequent_words(word_score_counts(spark, tables_dir, lexicon), k)


_TOP_FREQ_SELECT = (
    _COUNTS_SELECT
    + """
, top_freq AS (
  SELECT doc_id, word, score, n, CASE WHEN score >= 0 THEN 'positive' ELSE 'negative' END AS tone FROM (
    SELECT *, rank() OVER (PARTITION BY doc_id ORDER BY n DESC) AS r FROM wsc
  ) WHERE r <= 120
)
"""
)

TOP_FREQUENT_WORDS_SQL = with_corpus(_TOP_FREQ_SELECT + "SELECT * FROM top_freq")


def cloud_weights(
    spark: SparkSession, tables_dir: str, lexicon: str = "bing", k: int = 120
) -> DataFrame:
    """The words a document's word cloud shows, with their sizes."""
    frequent = top_frequent_words(spark, tables_dir, lexicon, k)
    return ops.cloud_weights(frequent, k)


CLOUD_WEIGHTS_SQL = with_corpus(
    _TOP_FREQ_SELECT
    + """
, firstk AS (
  SELECT *, max(n) OVER (PARTITION BY doc_id) AS m FROM (
    SELECT *, row_number() OVER (PARTITION BY doc_id ORDER BY n DESC, word, score) AS rn FROM top_freq
  ) WHERE rn <= 120
)
SELECT doc_id, word, score, n, tone, 0.4 + 3.6 * n / m AS size FROM firstk WHERE n >= 3 OR m < 3
"""
)


def lexicon_comparison(spark: SparkSession, tables_dir: str, chunk_size: int = 2000) -> DataFrame:
    """Arcs of every document under all three lexicons, each on its own scale."""
    i = Inputs(spark, tables_dir)
    return ops.lexicon_comparison(i.tokens, i.lexicons, chunk_size)


_COMPARISON_SELECT = """
, comparison AS (
  SELECT doc_id, lexicon, chunk, score_sum,
         CASE WHEN score_sum >= 0 THEN 'positive' ELSE 'negative' END AS tone FROM (
    SELECT t.doc_id, l.lexicon, t.pos // 2000 AS chunk, CAST(sum(l.score) AS BIGINT) AS score_sum
    FROM tokens t JOIN lex_all l USING (word) GROUP BY 1, 2, 3
  )
)
"""

LEXICON_COMPARISON_SQL = with_corpus(_COMPARISON_SELECT + "SELECT * FROM comparison")


def document_sentiment_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kept tokens, matched rows and net score per document and lexicon."""
    i = Inputs(spark, tables_dir)
    return ops.document_sentiment_totals(i.catalog, i.words, i.lexicons)


_TOTALS_SELECT = """
, names AS (SELECT unnest(['bing', 'afinn', 'nrc']) AS lexicon),
scored AS (
  SELECT t.doc_id, l.lexicon, count(*) AS matched, CAST(sum(l.score) AS BIGINT) AS score_total
  FROM tokens t JOIN lex_all l USING (word) GROUP BY 1, 2
),
totals AS (
  SELECT c.doc_id, n.lexicon, c.n_tokens, coalesce(s.matched, 0)::BIGINT AS matched,
         coalesce(s.score_total, 0)::BIGINT AS score_total
  FROM token_counts c CROSS JOIN names n
  LEFT JOIN scored s ON s.doc_id = c.doc_id AND s.lexicon = n.lexicon
)
"""

DOCUMENT_SENTIMENT_TOTALS_SQL = with_corpus(_TOTALS_SELECT + "SELECT * FROM totals")


def lexicon_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each document's kept tokens that each lexicon holds."""
    i = Inputs(spark, tables_dir)
    return ops.lexicon_coverage(i.catalog, i.words, i.lexicons)


LEXICON_COVERAGE_SQL = with_corpus(
    """
, names AS (SELECT unnest(['bing', 'afinn', 'nrc', 'emotions']) AS lexicon),
lw AS (SELECT DISTINCT lexicon, word FROM (SELECT lexicon, word FROM lex_all
                                            UNION ALL SELECT 'emotions', word FROM emotions)),
cov AS (SELECT t.doc_id, lw.lexicon, count(*) AS covered FROM tokens t JOIN lw USING (word) GROUP BY 1, 2)
SELECT c.doc_id, n.lexicon, c.n_tokens, coalesce(v.covered, 0)::BIGINT AS covered,
       CASE WHEN c.n_tokens > 0 THEN coalesce(v.covered, 0) / c.n_tokens END AS coverage
FROM token_counts c CROSS JOIN names n LEFT JOIN cov v ON v.doc_id = c.doc_id AND v.lexicon = n.lexicon
"""
)


def arc_extremes(
    spark: SparkSession, tables_dir: str, lexicon: str = "bing", chunk_size: int = 2000
) -> DataFrame:
    """Most positive and most negative chunk of each document's arc."""
    return ops.arc_extremes(sentiment_arc(spark, tables_dir, lexicon, chunk_size))


ARC_EXTREMES_SQL = with_corpus(
    _ARC_SELECT
    + """
SELECT doc_id, count(*) AS n_chunks,
       arg_max(chunk, (score_sum, -chunk)) AS best_chunk, max(score_sum) AS best_sum,
       arg_min(chunk, (score_sum, chunk)) AS worst_chunk, min(score_sum) AS worst_sum
FROM arc GROUP BY doc_id
"""
)


def lexicon_tone_agreement(spark: SparkSession, tables_dir: str, chunk_size: int = 2000) -> DataFrame:
    """How often the three lexicons agree on the tone of a document's chunks."""
    return ops.lexicon_tone_agreement(lexicon_comparison(spark, tables_dir, chunk_size))


LEXICON_TONE_AGREEMENT_SQL = with_corpus(
    _COMPARISON_SELECT
    + """
, per_chunk AS (
  SELECT doc_id, chunk, count(*) AS k, min(tone) = max(tone) AS agree FROM comparison GROUP BY 1, 2
)
SELECT doc_id, count(*) AS n_chunks, CAST(sum(CASE WHEN agree THEN 1 ELSE 0 END) AS BIGINT) AS n_agree,
       sum(CASE WHEN agree THEN 1 ELSE 0 END) / count(*) AS agreement
FROM per_chunk WHERE k = 3 GROUP BY doc_id
"""
)


def category_order(spark: SparkSession, tables_dir: str, lexicon: str = "bing") -> DataFrame:
    """Display order of contributor words and of emotions in each document's charts."""
    i = Inputs(spark, tables_dir)
    top = ops.top_contributors(
        ops.word_contributions(ops.word_score_counts(i.words, i.scored(lexicon))), 15
    )
    return ops.category_order(top, emotion_profile(i.words, i.emotions))


CATEGORY_ORDER_SQL = with_corpus(
    _TOP_CONTRIB_SELECT
    + """
, cats AS (
  SELECT doc_id, 'word' AS kind, word AS category, avg(contribution) AS value FROM top_contrib GROUP BY 1, 2, 3
  UNION ALL
  SELECT t.doc_id, 'emotion', e.emotion, CAST(count(*) AS DOUBLE) FROM tokens t JOIN emotions e USING (word)
  GROUP BY 1, 2, 3
)
SELECT doc_id, kind, category, value,
       row_number() OVER (PARTITION BY doc_id, kind ORDER BY value, category) AS position
FROM cats
"""
)


def author_sentiment_summary(spark: SparkSession, tables_dir: str, lexicon: str = "bing") -> DataFrame:
    """Net sentiment per author across all of their listed books."""
    i = Inputs(spark, tables_dir)
    totals = ops.document_sentiment_totals(i.catalog, i.words, i.lexicons).where(
        F.col("lexicon") == lexicon
    )
    rows = totals.join(i.catalog.select("doc_id", "author"), "doc_id", "inner")
    agg = rows.groupBy("author").agg(
        F.count(F.lit(1)).alias("n_docs"),
        F.sum("n_tokens").cast("long").alias("n_tokens"),
        F.sum("score_total").cast("long").alias("score_total"),
    )
    per_1000 = F.when(F.col("n_tokens") > 0, 1000.0 * F.col("score_total") / F.col("n_tokens"))
    return agg.withColumn("score_per_1000", per_1000)


AUTHOR_SENTIMENT_SUMMARY_SQL = with_corpus(
    _TOTALS_SELECT
    + """
SELECT c.author, count(*) AS n_docs, CAST(sum(t.n_tokens) AS BIGINT) AS n_tokens,
       CAST(sum(t.score_total) AS BIGINT) AS score_total,
       CASE WHEN sum(t.n_tokens) > 0 THEN 1000.0 * sum(t.score_total) / sum(t.n_tokens) END AS score_per_1000
FROM totals t JOIN catalog c USING (doc_id) WHERE t.lexicon = 'bing' GROUP BY c.author
"""
)


def approx_chunk_score_quantiles(
    spark: SparkSession, tables_dir: str, chunk_size: int = 2000, accuracy: int = 10000
) -> DataFrame:
    """Approximate quantiles of chunk scores per lexicon (rank error <= 1/accuracy)."""
    comparison = lexicon_comparison(spark, tables_dir, chunk_size)
    probs = F.array(*[F.lit(p) for p in QUANTILE_PROBS])
    q = comparison.groupBy("lexicon").agg(
        F.percentile_approx("score_sum", probs, accuracy).alias("_values")
    )
    return q.select(
        "lexicon", F.posexplode("_values").alias("_i", "value")
    ).select(
        "lexicon",
        F.element_at(probs, F.col("_i") + 1).alias("p"),
        F.col("value").cast("long").alias("value"),
    )
