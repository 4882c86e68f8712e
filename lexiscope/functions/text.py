"""Tokenizer and labelling expressions, all built from Spark's own functions.

The tokenizer follows Unicode word-boundary behaviour for the cases that
matter to lexicon matching: letters with combining marks, inner apostrophes
and periods stay inside a word, digit groups with separators stay whole,
underscores glue, and everything else (spaces, hyphens, other punctuation,
carriage returns, byte-order marks, symbols, emoji) separates tokens.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Word pattern applied to lower-cased text.  Possessive quantifiers keep very
# long runs (for example 100,000 characters of "a1") from exhausting the JVM
# stack during matching.
WORD_PATTERN = (
    r"(?:\p{L}[\p{L}\p{M}]*(?:[.\x27\x{2018}\x{2019}]\p{L}[\p{L}\p{M}]*)*+"
    r"|\p{Nd}+(?:[.,;\x27\x{2018}\x{2019}]\p{Nd}+)*+"
    r"|_+)++"
)

# A kept token holds at least one ASCII letter; the test is not anchored.
KEEP_PATTERN = "[a-z]"

# The eight emotions of the emotion lexicon, and its two polarities.
EMOTIONS = [
    "anger",
    "anticipation",
    "disgust",
    "fear",
    "joy",
    "sadness",
    "surprise",
    "trust",
]
POLARITIES = ["positive", "negative"]

# Display labels of the eight emotions (Russian, as the app shows them).
EMOTION_LABELS = {
    "anger": "гнев",
    "anticipation": "предвкушение",
    "disgust": "отвращение",
    "fear": "страх",
    "joy": "радость",
    "sadness": "грусть",
    "surprise": "удивление",
    "trust": "доверие",
}

# Names of the three lexicons: binary, weighted and emotion.
LEXICON_NAMES = ["bing", "afinn", "nrc"]


def word_tokens(text: Column) -> Column:
    """Array of the tokens of ``text``, lower-cased, in reading order."""
    lowered = F.lower(F.coalesce(text, F.lit("")))
    return F.regexp_extract_all(lowered, F.lit(WORD_PATTERN), 0)


def is_kept(word: Column) -> Column:
    """True for tokens holding at least one ASCII letter."""
    return word.rlike(KEEP_PATTERN)


def kept_tokens(text: Column) -> Column:
    """Array of the kept tokens of ``text`` (numbers and other scripts dropped)."""
    return F.filter(word_tokens(text), is_kept)


def tone(value: Column) -> Column:
    """'positive' for values >= 0 (zero included), 'negative' below 0, null for null."""
    return F.when(value >= 0, F.lit("positive")).when(value < 0, F.lit("negative"))


def emotion_label(emotion: Column, labels: dict[str, str] | None = None) -> Column:
    """Display label of an emotion code; null for codes not in the map."""
    mapping = labels or EMOTION_LABELS
    pairs = [F.lit(x) for kv in mapping.items() for x in kv]
    return F.try_element_at(F.create_map(*pairs), emotion)
