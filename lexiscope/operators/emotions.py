"""Emotion analyses over the eight emotions of the emotion lexicon.

Emotion results are order-free, so they take ``(doc_id, word)`` tokens.  A
word with three emotions counts once for each.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lexiscope.functions.text import EMOTIONS, emotion_label
from lexiscope.plans.bootstrap import resampled_means
from lexiscope.plans.joins import small_side


def emotion_join(tokens: DataFrame, emotions: DataFrame) -> DataFrame:
    """One row per token and emotion of its word."""
    return tokens.join(small_side(emotions), "word", "inner")


def emotion_profile(words: DataFrame, emotions: DataFrame) -> DataFrame:
    """(doc_id, emotion, n): emotion-bearing occurrences per emotion."""
    return (
        emotion_join(words, emotions)
        .groupBy("doc_id", "emotion")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def emotion_word_counts(words: DataFrame, emotions: DataFrame) -> DataFrame:
    """(doc_id, emotion, word, n): the complete emotion-word table."""
    return (
        emotion_join(words, emotions)
        .groupBy("doc_id", "emotion", "word")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def _frequency_window():
    return Window.partitionBy("doc_id").orderBy(F.col("n").desc(), "emotion", "word")


def frequency_order(word_counts: DataFrame) -> DataFrame:
    """Add ``position``: 1, 2, 3 ... by n descending, then emotion and word."""
    return word_counts.withColumn(
        "position", F.row_number().over(_frequency_window()).cast("long")
    )


def emotion_word_page(
    word_counts: DataFrame, search: str = "", page: int = 1, page_length: int = 10
) -> DataFrame:
    """One page of each document's emotion-word table after a text search.

    Every white-space separated term must occur, ignoring case, in the
    emotion, the word or the count written in decimal.
    """
    cond = F.lit(True)
    for term in (search or "").split():
        t = F.lower(F.lit(term))
        cond = cond & (
            F.lower("emotion").contains(t)
            | F.lower("word").contains(t)
            | F.col("n").cast("string").contains(t)
        )
    lo = page_length * (page - 1) + 1
    hi = page_length * page
    numbered = frequency_order(word_counts.where(cond))
    return numbered.where(F.col("position").between(lo, hi)).select(
        "doc_id", "emotion", "word", "n", "position"
    )


def with_emotion_labels(profile: DataFrame, labels: dict[str, str] | None = None) -> DataFrame:
    """Add ``emotion_label``, the display text of each emotion code."""
    return profile.withColumn("emotion_label", emotion_label(F.col("emotion"), labels))


def emotion_shares(profile: DataFrame) -> DataFrame:
    """Add ``share``: n over the document's emotion-bearing occurrences."""
    total = F.sum("n").over(Window.partitionBy("doc_id"))
    return profile.withColumn("share", F.col("n") / total)


def _grouped_profile(profile: DataFrame, catalog: DataFrame, group) -> DataFrame:
    rows = profile.join(catalog.select("doc_id", group.alias("_g")), "doc_id", "inner")
    agg = rows.groupBy("_g", "emotion").agg(
        F.sum("n").cast("long").alias("n"), F.count(F.lit(1)).alias("n_docs")
    )
    total = F.sum("n").over(Window.partitionBy("_g"))
    return agg.withColumn("share", F.col("n") / total)


def emotion_profile_by_gender(profile: DataFrame, catalog: DataFrame) -> DataFrame:
    """Corpus emotion profile per author gender label (null is its own group)."""
    out = _grouped_profile(profile, catalog, F.col("gender_label"))
    return out.select(F.col("_g").alias("gender_label"), "emotion", "n", "n_docs", "share")


def emotion_profile_by_decade(profile: DataFrame, catalog: DataFrame) -> DataFrame:
    """Corpus emotion profile per decade of publication (year div 10 * 10)."""
    decade = (F.expr("year div 10") * 10).cast("int")
    out = _grouped_profile(profile, catalog, decade)
    return out.select(F.col("_g").alias("decade"), "emotion", "n", "n_docs", "share")


def place_editions(editions: DataFrame, catalog: DataFrame, emotions: DataFrame) -> DataFrame:
    """(edition_id, lang, doc_id, reason): the original of each edition, or why it has none.

    ``emotions`` is (lang, word, emotion).  The original is the first document
    of the edition's file.  ``reason`` is ``no_lexicon``, ``no_original`` or null.
    """
    originals = catalog.groupBy("file").agg(F.min("doc_id").alias("doc_id"))
    languages = emotions.select("lang").distinct().withColumn("_known", F.lit(True))
    reason = F.when(F.col("_known").isNull(), "no_lexicon").when(F.col("doc_id").isNull(), "no_original")
    return (
        editions.join(originals, "file", "left")
        .join(small_side(languages), "lang", "left")
        .select("edition_id", "file", "lang", "doc_id", reason.alias("reason"))
    )


def translation_emotions(
    placed: DataFrame, edition_words: DataFrame, emotions: DataFrame, original_profile: DataFrame
) -> DataFrame:
    """Emotion shares of each placed edition beside those of its original.

    ``edition_words`` is (edition_id, word), ``emotions`` (lang, word, emotion).
    Every edition has one row per emotion; a share is null where a text has no
    emotion at all.
    """
    kept = placed.select("edition_id", "lang", "doc_id")
    found = (
        edition_words.join(small_side(kept.select("edition_id", "lang")), "edition_id")
        .join(small_side(emotions), ["lang", "word"])
        .groupBy("edition_id", "emotion")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    originals = emotion_shares(original_profile).select(
        "doc_id", "emotion", F.col("share").alias("original_share")
    )
    has_emotion = original_profile.select("doc_id").distinct().withColumn("_felt", F.lit(True))
    rows = (
        kept.withColumn("emotion", F.explode(F.array(*map(F.lit, EMOTIONS))))
        .join(found, ["edition_id", "emotion"], "left")
        .join(originals, ["doc_id", "emotion"], "left")
        .join(has_emotion, "doc_id", "left")
        .withColumn("n", F.coalesce("n", F.lit(0)).cast("long"))
    )
    total = F.sum("n").over(Window.partitionBy("edition_id"))
    return rows.withColumn("total", total).select(
        "edition_id", "lang", "doc_id", "emotion", "n",
        F.when(F.col("total") > 0, F.col("n") / F.col("total")).alias("share"),
        F.when(F.col("_felt"), F.coalesce("original_share", F.lit(0.0))).alias("original_share"),
    )


def emotion_gap_by_gender(shares: DataFrame, catalog: DataFrame) -> DataFrame:
    """(emotion, female_share, male_share, gap, low, high): mean shares by author gender and their difference.

    ``low`` and ``high`` hold 95% of the differences that arise when authors are
    drawn at random, each with all of their documents.  Figures of a gender
    without documents are null, and so is the difference.
    """
    own = F.when(F.col("author").isNull(), F.concat(F.lit("document "), "doc_id"))
    listed = catalog.where(F.col("gender_label").isNotNull()).select(
        "doc_id", F.col("gender_label").alias("side"),
        F.coalesce(own, F.concat(F.lit("author "), "author")).alias("cluster"),
    )
    wide = shares.groupBy("doc_id").pivot("emotion", EMOTIONS).agg(F.max("share")).na.fill(0.0)
    means = resampled_means(wide.join(listed, "doc_id").checkpoint(), EMOTIONS)
    each = means.select("side", "replicate", F.explode(F.create_map(
        *(x for e in EMOTIONS for x in (F.lit(e), F.col(e)))
    )).alias("emotion", "share"))
    female, male = (F.max(F.when(F.col("side") == side, F.col("share"))) for side in ("female", "male"))
    gaps = each.groupBy("emotion", "replicate").agg(female.alias("female"), male.alias("male")).withColumn(
        "gap", F.col("female") - F.col("male")
    )
    seen = lambda name: F.max(F.when(F.col("replicate") < 0, F.col(name)))
    ends = F.percentile(F.when(F.col("replicate") >= 0, F.col("gap")), F.array(F.lit(0.025), F.lit(0.975)))
    found = gaps.groupBy("emotion").agg(
        seen("female").alias("female_share"), seen("male").alias("male_share"), seen("gap").alias("gap"),
        ends.alias("ends"),
    )
    every = catalog.sparkSession.createDataFrame([(e,) for e in EMOTIONS], "emotion string")
    return every.join(found, "emotion", "left").select(
        "emotion", "female_share", "male_share", "gap", F.col("ends")[0].alias("low"), F.col("ends")[1].alias("high")
    )
