"""Emotion jobs over the English emotion lexicon.

Emotion results do not depend on the lexicon choice or chunk size of the
sentiment jobs.  The ``*_SQL`` constants are DuckDB queries stating the expected result for the
default parameters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexiscope.functions.text import EMOTIONS
from lexiscope.jobs.common import Inputs
from lexiscope.jobs.corpus_sql import DUCKDB_WORD_PATTERN, with_corpus
from lexiscope.operators import emotions as ops
from lexiscope.operators.lexicons import emotion_lexicon_clean as clean_lexicon
from lexiscope.operators.tokens import doc_words, line_words
from lexiscope.plans.similarity import similar_documents
from lexiscope.session import checkpoint_root
from lexiscope.sources.stores import write_quarantine


def emotion_lexicon_clean(
    spark: SparkSession, tables_dir: str, language: str = "english"
) -> DataFrame:
    """Distinct switched-on (word, sentiment) pairs of one language."""
    return clean_lexicon(Inputs(spark, tables_dir).lexicons.emotion, language)


EMOTION_LEXICON_CLEAN_SQL = with_corpus("SELECT word, sentiment FROM nrc_clean")


def lexicon_emotions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(word, emotion): the eight emotions, without the two polarities."""
    return Inputs(spark, tables_dir).emotions


LEXICON_EMOTIONS_SQL = with_corpus("SELECT word, emotion FROM emotions")


def emotion_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens with their emotions: one row per token and emotion of its word."""
    i = Inputs(spark, tables_dir)
    return ops.emotion_join(i.tokens, i.emotions).select("doc_id", "pos", "word", "emotion")


EMOTION_JOIN_SQL = with_corpus(
    "SELECT t.doc_id, t.pos, t.word, e.emotion FROM tokens t JOIN emotions e USING (word)"
)


def emotion_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Emotion-bearing occurrences per emotion in each document."""
    i = Inputs(spark, tables_dir)
    return ops.emotion_profile(i.words, i.emotions)


_PROFILE_SELECT = """
, profile AS (SELECT t.doc_id, e.emotion, count(*) AS n FROM tokens t JOIN emotions e USING (word) GROUP BY 1, 2)
"""

EMOTION_PROFILE_SQL = with_corpus(_PROFILE_SELECT + "SELECT * FROM profile")


def emotion_word_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The complete emotion-word table of each document."""
    i = Inputs(spark, tables_dir)
    return ops.emotion_word_counts(i.words, i.emotions)


_EWC_SELECT = """
, ewc AS (
  SELECT t.doc_id, e.emotion, t.word, count(*) AS n FROM tokens t JOIN emotions e USING (word) GROUP BY 1, 2, 3
)
"""

EMOTION_WORD_COUNTS_SQL = with_corpus(_EWC_SELECT + "SELECT * FROM ewc")


def frequency_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Emotion-word table ordered from the most to the least frequent pair."""
    return ops.frequency_order(emotion_word_counts(spark, tables_dir))


FREQUENCY_ORDER_SQL = with_corpus(
    _EWC_SELECT
    + "SELECT *, row_number() OVER (PARTITION BY doc_id ORDER BY n DESC, emotion, word) AS position FROM ewc"
)


def emotion_word_page(
    spark: SparkSession, tables_dir: str, search: str = "", page: int = 1, page_length: int = 10
) -> DataFrame:
    """One searched and sorted page of each document's emotion-word table."""
    return ops.emotion_word_page(emotion_word_counts(spark, tables_dir), search, page, page_length)


EMOTION_WORD_PAGE_SQL = with_corpus(
    _EWC_SELECT
    + """
SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY doc_id ORDER BY n DESC, emotion, word) AS position FROM ewc
) WHERE position BETWEEN 1 AND 10
"""
)


def emotion_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Emotion profile with the app's display label of each emotion."""
    return ops.with_emotion_labels(emotion_profile(spark, tables_dir))


EMOTION_LABELS_SQL = with_corpus(
    _PROFILE_SELECT
    + """
SELECT doc_id, emotion, n,
  CASE emotion WHEN 'anger' THEN 'гнев' WHEN 'anticipation' THEN 'предвкушение'
    WHEN 'disgust' THEN 'отвращение' WHEN 'fear' THEN 'страх' WHEN 'joy' THEN 'радость'
    WHEN 'sadness' THEN 'грусть' WHEN 'surprise' THEN 'удивление' WHEN 'trust' THEN 'доверие' END
    AS emotion_label
FROM profile
"""
)


def emotion_shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's emotion profile as shares of its emotion-bearing occurrences."""
    return ops.emotion_shares(emotion_profile(spark, tables_dir))


EMOTION_SHARES_SQL = with_corpus(
    _PROFILE_SELECT + "SELECT *, n / sum(n) OVER (PARTITION BY doc_id) AS share FROM profile"
)


def emotion_profile_by_gender(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Corpus emotion profile split by author gender."""
    i = Inputs(spark, tables_dir)
    return ops.emotion_profile_by_gender(ops.emotion_profile(i.words, i.emotions), i.catalog)


EMOTION_PROFILE_BY_GENDER_SQL = with_corpus(
    _PROFILE_SELECT
    + """
, g AS (
  SELECT c.gender_label, p.emotion, CAST(sum(p.n) AS BIGINT) AS n, count(*) AS n_docs
  FROM profile p JOIN catalog c USING (doc_id) GROUP BY 1, 2
)
SELECT *, n / sum(n) OVER (PARTITION BY gender_label) AS share FROM g
"""
)


def emotion_profile_by_decade(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Corpus emotion profile by decade of publication."""
    i = Inputs(spark, tables_dir)
    return ops.emotion_profile_by_decade(ops.emotion_profile(i.words, i.emotions), i.catalog)


EMOTION_PROFILE_BY_DECADE_SQL = with_corpus(
    _PROFILE_SELECT
    + """
, g AS (
  SELECT CAST(c.year // 10 * 10 AS INTEGER) AS decade, p.emotion, CAST(sum(p.n) AS BIGINT) AS n,
         count(*) AS n_docs
  FROM profile p JOIN catalog c USING (doc_id) GROUP BY 1, 2
)
SELECT *, n / sum(n) OVER (PARTITION BY decade) AS share FROM g
"""
)


def similar_documents_by_emotion(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """For every document, the k others whose emotion profile is most alike (cosine)."""
    i = Inputs(spark, tables_dir)
    return similar_documents(ops.emotion_profile(i.words, i.emotions), k)


_VEC = ", ".join(
    f"coalesce(max(n) FILTER (WHERE emotion = '{e}'), 0)::DOUBLE"
    for e in ["anger", "anticipation", "disgust", "fear", "joy", "sadness", "surprise", "trust"]
)
_DOT_AB = " + ".join(f"a.v[{j}] * b.v[{j}]" for j in range(1, 9))
_DOT_AA = " + ".join(f"a.v[{j}] * a.v[{j}]" for j in range(1, 9))
_DOT_BB = " + ".join(f"b.v[{j}] * b.v[{j}]" for j in range(1, 9))

SIMILAR_DOCUMENTS_BY_EMOTION_SQL = with_corpus(
    _PROFILE_SELECT
    + f"""
, vec AS (SELECT doc_id, [{_VEC}] AS v FROM profile GROUP BY doc_id),
pairs AS (
  SELECT a.doc_id, b.doc_id AS other_doc_id,
         round(({_DOT_AB}) / (sqrt({_DOT_AA}) * sqrt({_DOT_BB})), 12) AS similarity
  FROM vec a JOIN vec b ON a.doc_id <> b.doc_id
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY doc_id ORDER BY similarity DESC, other_doc_id) AS rank FROM pairs
)
SELECT doc_id, other_doc_id, similarity, CAST(rank AS INTEGER) AS rank FROM ranked WHERE rank <= 5
"""
)


def emotions_by_language(emotion: DataFrame) -> DataFrame:
    """(lang, word, emotion): the switched-on emotions of every language, once each."""
    return (
        emotion.where((F.col("value") > 0) & F.col("sentiment").isin(EMOTIONS))
        .select("lang", "word", F.col("sentiment").alias("emotion"))
        .distinct()
    )


def translation_emotions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Emotion shares of every translated edition, by its own language's lexicon, beside its original's.

    Editions in a language without a lexicon or of an unlisted book are left
    out and written to quarantine with the reason.
    """
    i = Inputs(spark, tables_dir)
    checkpoint_root(spark)
    emotions = emotions_by_language(i.lexicons.emotion)
    editions = ops.place_editions(i.tables.editions, i.catalog, emotions).checkpoint()
    write_quarantine(spark, editions.where(F.col("reason").isNotNull()), "edition-quarantine")
    placed = editions.where(F.col("reason").isNull())
    originals = i.catalog.join(placed.select("doc_id").distinct(), "doc_id", "left_semi")
    words = line_words(i.tables.edition_lines, text_key="edition_id")
    return ops.translation_emotions(
        placed,
        words.select("edition_id", F.explode("words").alias("word")),
        emotions,
        ops.emotion_profile(doc_words(originals, i.corpus_lines), i.emotions),
    )


TRANSLATION_EMOTIONS_SQL = with_corpus(
    """
, lex AS (
  SELECT DISTINCT lang, word, sentiment AS emotion FROM emotion_lexicon
  WHERE value > 0 AND sentiment NOT IN ('positive', 'negative')
), placed AS (
  SELECT e.edition_id, e.lang, min(c.doc_id) AS doc_id FROM editions e JOIN catalog c USING (file)
  WHERE e.lang IN (SELECT lang FROM lex) GROUP BY 1, 2
), edition_tokens AS (
  SELECT edition_id, unnest(regexp_extract_all(lower(replace(text, 'İ', 'i' || chr(775))), '""" + DUCKDB_WORD_PATTERN + """')) AS word
  FROM (SELECT DISTINCT edition_id, line_no, text FROM edition_lines)
), counted AS (
  SELECT p.edition_id, l.emotion, count(*) AS n
  FROM placed p JOIN edition_tokens t USING (edition_id) JOIN lex l ON l.lang = p.lang AND l.word = t.word
  WHERE regexp_matches(t.word, '[a-z]') GROUP BY 1, 2
), originals AS (
  SELECT t.doc_id, e.emotion, count(*) AS n FROM tokens t JOIN emotions e USING (word) GROUP BY 1, 2
), original_totals AS (SELECT doc_id, sum(n) AS total FROM originals GROUP BY 1),
filled AS (
  SELECT p.edition_id, p.lang, p.doc_id, e.emotion, coalesce(c.n, 0) AS n, coalesce(o.n, 0) / ot.total AS original_share
  FROM placed p CROSS JOIN (SELECT DISTINCT emotion FROM emotions) e
  LEFT JOIN counted c ON c.edition_id = p.edition_id AND c.emotion = e.emotion
  LEFT JOIN originals o ON o.doc_id = p.doc_id AND o.emotion = e.emotion
  LEFT JOIN original_totals ot ON ot.doc_id = p.doc_id
)
SELECT *, n / nullif(sum(n) OVER (PARTITION BY edition_id), 0) AS share FROM filled
"""
)


def emotion_gap_by_gender(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether books by women and by men differ in each emotion by more than chance."""
    i = Inputs(spark, tables_dir)
    shares = ops.emotion_shares(ops.emotion_profile(i.words, i.emotions))
    return ops.emotion_gap_by_gender(shares, i.catalog)
