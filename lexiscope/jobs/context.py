"""Jobs on words in their surroundings: negation, lexicon expansion, quoted peaks.

The ``*_SQL`` constants are DuckDB queries stating the expected result for the default
parameters.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexiscope.jobs.common import Inputs
from lexiscope.jobs.corpus_sql import DUCKDB_WORD_PATTERN, with_corpus
from lexiscope.operators import context as ops
from lexiscope.operators import phrases
from lexiscope.operators.sentiment import arc_extremes, sentiment_arc
from lexiscope.operators.tokens import attach_documents, listed_lines, numbered_lines, numbered_tokens
from lexiscope.session import checkpoint_root


def negation_corrected_arc(
    spark: SparkSession, tables_dir: str, lexicon: str = "bing", chunk_size: int = 2000
) -> DataFrame:
    """How each arc changes when words right after a negation count with the opposite sign."""
    i = Inputs(spark, tables_dir)
    return ops.negation_corrected_arc(i.tokens, i.scored(lexicon), chunk_size)


NEGATION_CORRECTED_ARC_SQL = with_corpus(
    """
, matched AS (
  SELECT t.doc_id, t.pos // 2000 AS chunk, b.score,
         coalesce(p.word IN ('not', 'no', 'never', 'without', 'cannot')
                  OR p.word LIKE '%n''t' OR p.word LIKE '%n’t', false) AS negated
  FROM tokens t JOIN bing b USING (word) LEFT JOIN tokens p ON p.doc_id = t.doc_id AND p.pos = t.pos - 1
), sums AS (
  SELECT doc_id, chunk, CAST(sum(score) AS BIGINT) AS score_sum, count(*) FILTER (WHERE negated) AS n_negated,
         CAST(sum(CASE WHEN negated THEN -score ELSE score END) AS BIGINT) AS corrected_sum
  FROM matched GROUP BY 1, 2
)
SELECT *, CASE WHEN score_sum >= 0 THEN 'positive' ELSE 'negative' END AS tone,
       CASE WHEN corrected_sum >= 0 THEN 'positive' ELSE 'negative' END AS corrected_tone
FROM sums
"""
)


def lexicon_expansion(spark: SparkSession, tables_dir: str, lexicon: str = "bing") -> DataFrame:
    """Words that the lexicon lacks, by the positive and negative company they keep."""
    i = Inputs(spark, tables_dir)
    checkpoint_root(spark)
    return ops.lexicon_expansion(ops.company_kept(i.tokens, i.scored(lexicon)).checkpoint())


LEXICON_EXPANSION_SQL = with_corpus(
    """
, seeds AS (
  SELECT word, CASE WHEN min(score) > 0 THEN 1 WHEN max(score) < 0 THEN -1 END AS side FROM bing GROUP BY word
), seed_tokens AS (SELECT t.doc_id, t.pos, s.side FROM tokens t JOIN seeds s USING (word) WHERE s.side IS NOT NULL),
reached AS (SELECT doc_id, pos + d.d AS pos, side FROM seed_tokens, (SELECT unnest(range(-5, 6)) AS d) d),
candidates AS (SELECT * FROM tokens WHERE word NOT IN (SELECT word FROM seeds)),
near AS (
  SELECT c.word, count(*) FILTER (WHERE side = 1) AS near_positive, count(*) FILTER (WHERE side = -1) AS near_negative
  FROM candidates c JOIN reached r ON r.doc_id = c.doc_id AND r.pos = c.pos GROUP BY c.word
), totals AS (
  SELECT count(*) FILTER (WHERE side = 1) AS p, count(*) FILTER (WHERE side = -1) AS n FROM seed_tokens
)
SELECT near.word, (SELECT count(*) FROM candidates c WHERE c.word = near.word) AS n, near_positive, near_negative,
       CASE WHEN p > 0 AND totals.n > 0
            THEN log2(((near_positive + 1) * totals.n) / ((near_negative + 1) * p)) END AS orientation
FROM near, totals
"""
)


def peak_passages(
    spark: SparkSession, tables_dir: str, lexicon: str = "bing", chunk_size: int = 2000
) -> DataFrame:
    """The passages behind the most positive and the most negative chunk of each document.

    The numbered lines serve the arc and the passages, so they are stored once.
    """
    i = Inputs(spark, tables_dir)
    checkpoint_root(spark)
    lines = listed_lines(i.catalog, i.corpus_lines)
    numbered = numbered_lines(lines).checkpoint()
    arc = sentiment_arc(
        attach_documents(numbered_tokens(numbered), i.catalog), i.scored(lexicon), chunk_size
    )
    ends = [
        F.struct(F.lit(k).alias("kind"), F.col(f"{k}_chunk").alias("chunk"), F.col(f"{k}_sum").alias("score_sum"))
        for k in ("best", "worst")
    ]
    peaks = arc_extremes(arc).select("doc_id", F.inline(F.array(*ends)))
    peaks = peaks.join(i.catalog.select("doc_id", "file"), "doc_id").checkpoint()
    return ops.peak_passages(peaks, numbered, lines, chunk_size).select(
        "doc_id", "kind", "chunk", "score_sum", "first_line", "last_line", "text"
    )


PEAK_PASSAGES_SQL = with_corpus(
    """
, arc AS (
  SELECT t.doc_id, t.pos // 2000 AS chunk, CAST(sum(b.score) AS BIGINT) AS score_sum
  FROM tokens t JOIN bing b USING (word) GROUP BY 1, 2
), peaks AS (
  SELECT doc_id, 'best' AS kind, arg_max(chunk, (score_sum, -chunk)) AS chunk, max(score_sum) AS score_sum
  FROM arc GROUP BY doc_id
  UNION ALL
  SELECT doc_id, 'worst', arg_min(chunk, (score_sum, chunk)), min(score_sum) FROM arc GROUP BY doc_id
), placed AS (
  SELECT file, line_no, off + generate_subscripts(words, 1) - 1 AS pos FROM line_offsets
), spans AS (
  SELECT p.doc_id, p.kind, p.chunk, p.score_sum, c.file, min(l.line_no) AS first_line, max(l.line_no) AS last_line
  FROM peaks p JOIN catalog c USING (doc_id) JOIN placed l ON l.file = c.file AND l.pos // 2000 = p.chunk
  GROUP BY ALL
)
SELECT s.doc_id, s.kind, s.chunk, s.score_sum, s.first_line, s.last_line,
       string_agg(l.text, chr(10) ORDER BY l.line_no) AS text
FROM spans s JOIN lines l ON l.file = s.file AND l.line_no BETWEEN s.first_line AND s.last_line
GROUP BY ALL
"""
)


OWN_PHRASES = {"to be": 1, "not to be": -1}


def phrase_sentiment_arc(
    spark: SparkSession,
    tables_dir: str,
    lexicon: str = "bing",
    chunk_size: int = 2000,
    own: Mapping[str, int] = OWN_PHRASES,
) -> DataFrame:
    """Sentiment arcs in which entries of several words and a reader's own ones count too.

    An entry inside a longer one does not count: "to be" in "not to be".
    """
    i = Inputs(spark, tables_dir)
    checkpoint_root(spark)
    added = spark.createDataFrame(list(own.items()), "word string, score int")
    return phrases.phrase_sentiment_arc(i.tokens, i.scored(lexicon).unionByName(added), chunk_size)


PHRASE_SENTIMENT_ARC_SQL = with_corpus(
    """
, entries AS (
  SELECT list_filter(regexp_extract_all(lower(word), '""" + DUCKDB_WORD_PATTERN + """'),
                     lambda w: regexp_matches(w, '[a-z]')) AS ws, score
  FROM (FROM bing UNION ALL VALUES ('to be', 1), ('not to be', -1))
), runs AS (SELECT ws, len(ws) AS n, sum(score) AS score FROM entries WHERE len(ws) > 0 GROUP BY ws),
texts AS (SELECT doc_id, list(word ORDER BY pos) AS all_ws FROM tokens GROUP BY doc_id),
found AS (
  SELECT t.doc_id, t.pos, r.n, r.score FROM tokens t JOIN runs r ON r.n = 1 AND r.ws[1] = t.word
  UNION ALL
  SELECT t.doc_id, t.pos, r.n, r.score FROM tokens t JOIN runs r ON r.n > 1 AND r.ws[1] = t.word
  JOIN texts x ON x.doc_id = t.doc_id WHERE x.all_ws[t.pos + 1:t.pos + r.n] = r.ws
), counted AS (
  SELECT * FROM found f WHERE NOT EXISTS (
    SELECT 1 FROM found g WHERE g.n > 1 AND g.doc_id = f.doc_id AND g.n > f.n AND g.pos <= f.pos AND g.pos + g.n >= f.pos + f.n
  )
)
SELECT doc_id, pos // 2000 AS chunk, sum(score)::BIGINT AS score_sum,
       coalesce(sum(score) FILTER (WHERE n > 1), 0)::BIGINT AS phrase_sum,
       CASE WHEN sum(score) >= 0 THEN 'positive' ELSE 'negative' END AS tone
FROM counted GROUP BY 1, 2
"""
)
