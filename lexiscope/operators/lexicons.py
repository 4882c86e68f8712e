"""Lexicon normalisation, checks and the common (word, score) form.

Three lexicon shapes are supported:

* binary (``bing``): (word, sentiment) with ``positive``/``negative`` labels
* weighted (``afinn``): (word, value) with integer weights
* emotion (``nrc``): (lang, word, sentiment, value) associations of a word
  with eight emotions and two polarities, switched on by ``value > 0``

Nothing is de-duplicated by word: repeated rows count again and a word may
carry both signs, exactly as a plain join against the raw lexicon would.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexiscope.functions.text import EMOTIONS, LEXICON_NAMES, POLARITIES, kept_tokens
from lexiscope.sources.tables import Lexicons


def _signed(label):
    return F.when(label == "positive", F.lit(1)).otherwise(F.lit(-1)).cast("int")


def active_emotion_rows(emotion: DataFrame, language: str = "english") -> DataFrame:
    """(word, sentiment) rows switched on (value > 0) for one language, repeats kept."""
    return emotion.where((F.col("lang") == F.lit(language)) & (F.col("value") > 0)).select(
        F.col("word").cast("string").alias("word"),
        F.col("sentiment").cast("string").alias("sentiment"),
    )


def emotion_lexicon_clean(emotion: DataFrame, language: str = "english") -> DataFrame:
    """Distinct (word, sentiment) pairs switched on (value > 0) for one language."""
    return active_emotion_rows(emotion, language).distinct()


def lexicon_emotions(emotion: DataFrame, language: str = "english") -> DataFrame:
    """(word, emotion): the eight emotions of the cleaned lexicon, polarities left out."""
    return (
        emotion_lexicon_clean(emotion, language)
        .where(F.col("sentiment").isin(EMOTIONS))
        .select("word", F.col("sentiment").alias("emotion"))
    )


def scored_lexicon(lexicons: Lexicons, name: str) -> DataFrame:
    """(word, score) for ``bing``, ``afinn`` or ``nrc``; other names are an error.

    ``bing`` scores exactly ``positive`` as +1 and any other non-null label as
    -1; ``afinn`` uses the weight; ``nrc`` keeps the two polarities of the
    cleaned English emotion lexicon.  Rows with a null label or weight are
    dropped.
    """
    if name == "bing":
        b = lexicons.binary
        return b.where(F.col("sentiment").isNotNull()).select(
            "word", _signed(F.col("sentiment")).alias("score")
        )
    if name == "afinn":
        w = lexicons.weighted
        return w.where(F.col("value").isNotNull()).select(
            "word", F.col("value").cast("int").alias("score")
        )
    if name == "nrc":
        clean = emotion_lexicon_clean(lexicons.emotion, "english")
        return clean.where(F.col("sentiment").isin(POLARITIES)).select(
            "word", _signed(F.col("sentiment")).alias("score")
        )
    raise ValueError(f"unknown lexicon {name!r}; expected one of {LEXICON_NAMES}")


def repaired_binary_lexicon(binary: DataFrame) -> DataFrame:
    """(word, sentiment): one row per word that is either positive or negative, not both.

    Repeated rows count once; other labels and null ones are ignored.
    """
    return (
        binary.where(F.col("sentiment").isin(POLARITIES))
        .groupBy("word")
        .agg(F.min("sentiment").alias("sentiment"), F.max("sentiment").alias("_other"))
        .where(F.col("sentiment") == F.col("_other"))
        .drop("_other")
    )


def tagged_lexicons(lexicons: Lexicons, names: Iterable[str] = LEXICON_NAMES) -> DataFrame:
    """(lexicon, word, score): several scored lexicons stacked, so one join serves all."""
    parts = [
        scored_lexicon(lexicons, n).select(F.lit(n).alias("lexicon"), "word", "score")
        for n in names
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def lexicon_conflicts(lexicons: Lexicons) -> DataFrame:
    """Words with more than one scored row in a lexicon: they fan out joins."""
    return (
        tagged_lexicons(lexicons)
        .groupBy("lexicon", "word")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_distinct("score").alias("n_scores"),
            F.min("score").alias("min_score"),
            F.max("score").alias("max_score"),
        )
        .where(F.col("n_rows") > 1)
    )


def _flag_rows(grouped: DataFrame, lexicon: str, label, reason) -> DataFrame:
    """One row per raw row carrying ``reason`` (``_c`` copies share a reason)."""
    return grouped.where(reason.isNotNull()).select(
        F.lit(lexicon).alias("lexicon"),
        "word",
        label.alias("label"),
        F.explode(F.array_repeat(reason, F.col("_c").cast("int"))).alias("reason"),
    )


def _repeat_rows(grouped: DataFrame, lexicon: str, label) -> DataFrame:
    """One 'repeat' row for each extra copy of an identical row."""
    return grouped.where(F.col("_c") > 1).select(
        F.lit(lexicon).alias("lexicon"),
        "word",
        label.alias("label"),
        F.explode(F.array_repeat(F.lit("repeat"), (F.col("_c") - 1).cast("int"))).alias(
            "reason"
        ),
    )


def lexicon_validation(lexicons: Lexicons) -> DataFrame:
    """Raw lexicon rows that loading drops, scores oddly or counts twice.

    (lexicon, word, label, reason) with reasons ``null_label``,
    ``other_label``, ``null_value`` and ``repeat``; a row with two reasons
    gives two rows.
    """
    count = F.count(F.lit(1)).alias("_c")
    bing = lexicons.binary.groupBy("word", "sentiment").agg(count)
    bing_label = F.col("sentiment")
    bing_reason = F.when(bing_label.isNull(), F.lit("null_label")).when(
        ~bing_label.isin(POLARITIES), F.lit("other_label")
    )
    afinn = lexicons.weighted.groupBy("word", "value").agg(count)
    afinn_label = F.col("value").cast("string")
    afinn_reason = F.when(F.col("value").isNull(), F.lit("null_value"))
    nrc = (
        lexicons.emotion.where((F.col("lang") == "english") & (F.col("value") > 0))
        .groupBy("word", "sentiment")
        .agg(count)
    )
    parts = [
        _flag_rows(bing, "bing", bing_label, bing_reason),
        _repeat_rows(bing, "bing", bing_label),
        _flag_rows(afinn, "afinn", afinn_label, afinn_reason),
        _repeat_rows(afinn, "afinn", afinn_label),
        _repeat_rows(nrc, "nrc", F.col("sentiment")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def lexicon_words(lexicons: Lexicons) -> DataFrame:
    """(lexicon, word): distinct words of the three scored lexicons and of the emotions."""
    scored = tagged_lexicons(lexicons).select("lexicon", "word")
    emotions = lexicon_emotions(lexicons.emotion).select(
        F.lit("emotions").alias("lexicon"), "word"
    )
    return scored.unionByName(emotions).distinct()


def unmatchable_lexicon_entries(lexicons: Lexicons) -> DataFrame:
    """Lexicon entries that can never equal a kept token.

    A word is tokenized as if it were a line; unless that yields exactly one
    kept token equal to the word, no text can match it.
    """
    toks = kept_tokens(F.col("word"))
    reason = (
        F.when(F.size(toks) >= 2, F.lit("several tokens"))
        .when(F.size(toks) == 0, F.lit("no token"))
        .when(toks[0] != F.col("word"), F.lit("changed"))
    )
    return (
        lexicon_words(lexicons)
        .select("lexicon", "word", reason.alias("reason"))
        .where(F.col("reason").isNotNull())
    )


def lexicon_bundle(lexicons: Lexicons) -> DataFrame:
    """(lexicon, word, sentiment, value): the three normalised lexicons in one table.

    ``bing`` keeps every row with a label, ``afinn`` every row with a weight,
    ``nrc`` the distinct switched-on English pairs; the unused column is null.
    """
    bing = lexicons.binary.where(F.col("sentiment").isNotNull()).select(
        F.lit("bing").alias("lexicon"), "word", "sentiment", F.lit(None).cast("int").alias("value")
    )
    afinn = lexicons.weighted.where(F.col("value").isNotNull()).select(
        F.lit("afinn").alias("lexicon"),
        "word",
        F.lit(None).cast("string").alias("sentiment"),
        "value",
    )
    nrc = emotion_lexicon_clean(lexicons.emotion).select(
        F.lit("nrc").alias("lexicon"), "word", "sentiment", F.lit(None).cast("int").alias("value")
    )
    return bing.unionByName(afinn).unionByName(nrc)


def lexicons_from_bundle(bundle: DataFrame) -> Lexicons:
    """Rebuild the three lexicon inputs from a stored bundle.

    The emotion part comes back as English rows with value 1, which cleans to
    the same pairs.
    """
    return Lexicons(
        binary=bundle.where(F.col("lexicon") == "bing").select("word", "sentiment"),
        weighted=bundle.where(F.col("lexicon") == "afinn").select("word", "value"),
        emotion=bundle.where(F.col("lexicon") == "nrc").select(
            F.lit("english").alias("lang"), "word", "sentiment", F.lit(1).alias("value")
        ),
    )
