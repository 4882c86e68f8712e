"""Common table expressions for DuckDB queries stating the expected result over the input tables.

Each job module states, beside its code, a plain SQL query that computes the
same result with the default parameters; the test suite runs both and
compares.  The SQL is deliberately naive (single-node windows, no skew
handling) because it only has to be obviously right.

Views expected: manifest, corpus_lines, binary_lexicon, weighted_lexicon,
emotion_lexicon, analysis_requests.
"""

# The tokenizer pattern in RE2 syntax (no possessive quantifiers), and the
# dotted capital I lower-cased as Java does (i followed by U+0307).
DUCKDB_WORD_PATTERN = (
    r"(?:\p{L}[\p{L}\p{M}]*(?:[.\x27\x{2018}\x{2019}]\p{L}[\p{L}\p{M}]*)*"
    r"|\p{Nd}+(?:[.,;\x27\x{2018}\x{2019}]\p{Nd}+)*"
    r"|_+)+"
)

CORPUS_CTES = f"""
WITH
catalog AS (
  SELECT row_number() OVER (ORDER BY ord) AS doc_id, file, author, title, year, gender,
         CASE WHEN gender = 1 THEN 'female' WHEN gender IS NOT NULL THEN 'male' END AS gender_label,
         coalesce(author, 'NA') || ' — ' || coalesce(title, 'NA') || ' ('
           || coalesce(CAST(year AS VARCHAR), 'NA') || ')' AS label
  FROM manifest
),
lines AS (SELECT DISTINCT file, line_no, text FROM corpus_lines),
raw_tokens AS (
  SELECT file, line_no,
         regexp_extract_all(lower(replace(text, 'İ', 'i' || chr(775))), '{DUCKDB_WORD_PATTERN}') AS toks
  FROM lines
),
line_words AS (
  SELECT file, line_no, list_filter(toks, lambda w: regexp_matches(w, '[a-z]')) AS words
  FROM raw_tokens
),
line_offsets AS (
  SELECT file, line_no, words,
         coalesce(sum(len(words)) OVER (PARTITION BY file ORDER BY line_no
                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS off
  FROM line_words
),
file_tokens AS (
  SELECT file, CAST(off + generate_subscripts(words, 1) - 1 AS BIGINT) AS pos, unnest(words) AS word
  FROM line_offsets
),
tokens AS (SELECT c.doc_id, f.pos, f.word FROM file_tokens f JOIN catalog c ON c.file = f.file),
file_counts AS (SELECT file, CAST(sum(len(words)) AS BIGINT) AS n FROM line_words GROUP BY file),
token_counts AS (
  SELECT c.doc_id, coalesce(f.n, 0)::BIGINT AS n_tokens
  FROM catalog c LEFT JOIN file_counts f ON f.file = c.file
),
bing AS (
  SELECT word, CAST(CASE WHEN sentiment = 'positive' THEN 1 ELSE -1 END AS INTEGER) AS score
  FROM binary_lexicon WHERE sentiment IS NOT NULL
),
afinn AS (SELECT word, CAST(value AS INTEGER) AS score FROM weighted_lexicon WHERE value IS NOT NULL),
nrc_clean AS (SELECT DISTINCT word, sentiment FROM emotion_lexicon WHERE lang = 'english' AND value > 0),
nrc AS (
  SELECT word, CAST(CASE WHEN sentiment = 'positive' THEN 1 ELSE -1 END AS INTEGER) AS score
  FROM nrc_clean WHERE sentiment IN ('positive', 'negative')
),
emotions AS (
  SELECT word, sentiment AS emotion FROM nrc_clean
  WHERE sentiment IN ('anger', 'anticipation', 'disgust', 'fear', 'joy', 'sadness', 'surprise', 'trust')
),
lex_all AS (
  SELECT 'bing' AS lexicon, word, score FROM bing
  UNION ALL SELECT 'afinn', word, score FROM afinn
  UNION ALL SELECT 'nrc', word, score FROM nrc
)
"""


def with_corpus(select: str) -> str:
    """A full query: the common CTEs followed by ``select``."""
    return CORPUS_CTES + select
