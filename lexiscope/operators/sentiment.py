"""Sentiment analyses: arcs, word influence, totals, coverage and comparisons.

Inputs are token tables ``(doc_id, pos, word)`` or, for order-free analyses,
``(doc_id, word)``, and a scored lexicon ``(word, score)``.  A *tagged*
lexicon ``(lexicon, word, score)`` stacks several lexicons so that a single
join serves all of them; every operator takes ``keys`` naming the grouping
columns of one result set (``["doc_id"]``, or ``["doc_id", "lexicon"]`` for
tagged input).

Lexicons are broadcast after a size check; tokens are never shuffled before
the first aggregation, which runs partially on the map side.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lexiscope.functions.text import LEXICON_NAMES, tone
from lexiscope.operators.lexicons import lexicon_words, tagged_lexicons
from lexiscope.operators.tokens import chunk_tokens
from lexiscope.plans.joins import small_side
from lexiscope.sources.tables import Lexicons


def polarity_join(tokens: DataFrame, lexicon: DataFrame) -> DataFrame:
    """One row per token and matching lexicon row; unmatched tokens drop out."""
    return tokens.join(small_side(lexicon), "word", "inner")


def sentiment_arcs(
    tokens: DataFrame, lexicon: DataFrame, chunk_size: int, keys: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Net score of each chunk with at least one match, plus its tone.

    ``keys`` plus ``chunk`` identify a row; a chunk whose scores cancel has
    ``score_sum`` 0 and tone ``positive``.
    """
    scored = polarity_join(chunk_tokens(tokens, chunk_size), lexicon)
    keys = list(keys)
    return (
        scored.groupBy(*keys, "chunk")
        .agg(F.sum("score").cast("long").alias("score_sum"))
        .withColumn("tone", tone(F.col("score_sum")))
    )


def sentiment_arc(tokens: DataFrame, lexicon: DataFrame, chunk_size: int = 2000) -> DataFrame:
    """(doc_id, chunk, score_sum, tone) for one scored lexicon."""
    return sentiment_arcs(tokens, lexicon, chunk_size).select(
        "doc_id", "chunk", "score_sum", "tone"
    )


def arc_changes(
    tokens: DataFrame, old: DataFrame, new: DataFrame, chunk_size: int = 2000
) -> DataFrame:
    """Chunks whose net score differs between two scored lexicons, with both scores and tones.

    A score is null where the arc under that lexicon has no such chunk.  Both
    lexicons are summed per word first, so one pass over the tokens serves both.
    """
    per_word = (
        old.select("word", F.col("score").alias("old"), F.lit(None).cast("int").alias("new"))
        .unionByName(new.select("word", F.lit(None).cast("int").alias("old"), F.col("score").alias("new")))
        .groupBy("word")
        .agg(F.sum("old").alias("old"), F.sum("new").alias("new"))
    )
    sums = (
        chunk_tokens(tokens, chunk_size)
        .join(small_side(per_word), "word", "inner")
        .groupBy("doc_id", "chunk")
        .agg(F.sum("old").alias("old_sum"), F.sum("new").alias("new_sum"))
    )
    tones = [
        F.when(F.col(f"{side}_sum").isNotNull(), tone(F.col(f"{side}_sum"))).alias(f"{side}_tone")
        for side in ("old", "new")
    ]
    return sums.where(~F.col("old_sum").eqNullSafe(F.col("new_sum"))).select(
        "doc_id", "chunk", "old_sum", "new_sum", *tones
    )


def lexicon_comparison(tokens: DataFrame, lexicons: Lexicons, chunk_size: int = 2000) -> DataFrame:
    """(doc_id, lexicon, chunk, score_sum, tone) for all three lexicons, one join."""
    return sentiment_arcs(
        tokens, tagged_lexicons(lexicons), chunk_size, keys=("doc_id", "lexicon")
    ).select("doc_id", "lexicon", "chunk", "score_sum", "tone")


def word_score_counts(
    words: DataFrame, lexicon: DataFrame, keys: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """How often each scored (word, score) occurs per ``keys``; repeats fan out."""
    keys = list(keys)
    return (
        polarity_join(words, lexicon)
        .groupBy(*keys, "word", "score")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def word_contributions(counts: DataFrame) -> DataFrame:
    """Add ``contribution = n * score`` and its tone."""
    contribution = (F.col("n") * F.col("score")).cast("long")
    return counts.withColumn("contribution", contribution).withColumn(
        "tone", tone(F.col("contribution"))
    )


def top_contributors(
    contributions: DataFrame, k: int = 15, keys: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Rows whose rank by |contribution| (ties share a rank) is at most ``k``."""
    w = Window.partitionBy(*keys).orderBy(F.abs("contribution").desc())
    return contributions.withColumn("_rank", F.rank().over(w)).where(
        F.col("_rank") <= k
    ).drop("_rank")


def top_frequent_words(
    counts: DataFrame, k: int = 120, keys: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Rows whose rank by n (ties share a rank) is at most ``k``, with the score's tone."""
    w = Window.partitionBy(*keys).orderBy(F.col("n").desc())
    return (
        counts.withColumn("_rank", F.rank().over(w))
        .where(F.col("_rank") <= k)
        .drop("_rank")
        .withColumn("tone", tone(F.col("score")))
    )


def cloud_weights(
    frequent: DataFrame, k: int = 120, keys: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """The words a word cloud shows, with a size between 0.4 and 4.0.

    Keeps the first ``k`` rows by (n desc, word, score), drops rows with
    ``n < 3`` unless the largest n is below 3, and sizes each word as
    ``0.4 + 3.6 * n / max(n)``.
    """
    keys = list(keys)
    order = Window.partitionBy(*keys).orderBy(F.col("n").desc(), "word", "score")
    whole = Window.partitionBy(*keys)
    kept = (
        frequent.withColumn("_row", F.row_number().over(order))
        .where(F.col("_row") <= k)
        .withColumn("_max", F.max("n").over(whole))
        .where((F.col("n") >= 3) | (F.col("_max") < 3))
    )
    size = F.lit(0.4) + F.lit(3.6) * F.col("n") / F.col("_max")
    return kept.withColumn("size", size).drop("_row", "_max")


def _by_lexicon(per_doc: DataFrame, doc_ids: DataFrame, names: Sequence[str], fields: dict) -> DataFrame:
    """Unpivot per-document columns ``<lexicon>_<field>`` into one row per lexicon.

    Documents of ``doc_ids`` without tokens get zeros.
    """
    entries = [
        F.struct(
            F.lit(n).alias("lexicon"),
            *[F.coalesce(F.col(f"{n}_{f}"), F.lit(0)).cast("long").alias(alias) for f, alias in fields.items()],
        )
        for n in names
    ]
    rows = doc_ids.select("doc_id").join(per_doc, "doc_id", "left")
    return rows.select(
        "doc_id",
        F.coalesce("n_tokens", F.lit(0)).cast("long").alias("n_tokens"),
        F.explode(F.array(*entries)).alias("_e"),
    ).select("doc_id", "_e.lexicon", "n_tokens", *[f"_e.{a}" for a in fields.values()])


def document_sentiment_totals(doc_ids: DataFrame, words: DataFrame, lexicons: Lexicons) -> DataFrame:
    """Per document and lexicon: kept tokens, matched rows and the net score.

    Every document of ``doc_ids`` appears three times, matched or not.  Each
    lexicon is first summarised per word (its number of rows and their score
    sum), so one left join without fan-out and one per-document aggregate
    give the token count and all three lexicons' totals in a single pass.
    """
    per_word = (
        tagged_lexicons(lexicons)
        .groupBy("word")
        .pivot("lexicon", list(LEXICON_NAMES))
        .agg(F.count(F.lit(1)).alias("rows"), F.sum("score").alias("score"))
    )
    sums = []
    for n in LEXICON_NAMES:
        sums.append(F.sum(F.coalesce(F.col(f"{n}_rows"), F.lit(0))).alias(f"{n}_matched"))
        sums.append(F.sum(F.coalesce(F.col(f"{n}_score"), F.lit(0))).alias(f"{n}_total"))
    per_doc = (
        words.join(small_side(per_word), "word", "left")
        .groupBy("doc_id")
        .agg(F.count(F.lit(1)).alias("n_tokens"), *sums)
    )
    fields = {"matched": "matched", "total": "score_total"}
    return _by_lexicon(per_doc, doc_ids, LEXICON_NAMES, fields)


def lexicon_coverage(doc_ids: DataFrame, words: DataFrame, lexicons: Lexicons) -> DataFrame:
    """Share of each document's kept tokens whose word a lexicon holds.

    Lexicons are ``bing``, ``afinn``, ``nrc`` and ``emotions`` (the eight
    emotions); a token counts once however many rows of a lexicon match it.
    One pass: words are flagged per lexicon, then summed per document.
    """
    names = [*LEXICON_NAMES, "emotions"]
    flags = (
        lexicon_words(lexicons)
        .groupBy("word")
        .pivot("lexicon", names)
        .agg(F.lit(1).alias("in"))
    )
    sums = [F.sum(F.coalesce(F.col(n), F.lit(0))).alias(f"{n}_covered") for n in names]
    per_doc = (
        words.join(small_side(flags), "word", "left")
        .groupBy("doc_id")
        .agg(F.count(F.lit(1)).alias("n_tokens"), *sums)
    )
    rows = _by_lexicon(per_doc, doc_ids, names, {"covered": "covered"})
    coverage = F.when(F.col("n_tokens") > 0, F.col("covered") / F.col("n_tokens"))
    return rows.withColumn("coverage", coverage)


def arc_extremes(arc: DataFrame) -> DataFrame:
    """Best and worst chunk of each arc; ties go to the smaller chunk."""
    best = F.max(F.struct(F.col("score_sum"), (-F.col("chunk")).alias("neg_chunk")))
    worst = F.min(F.struct(F.col("score_sum"), F.col("chunk")))
    agg = arc.groupBy("doc_id").agg(
        F.count(F.lit(1)).alias("n_chunks"), best.alias("_best"), worst.alias("_worst")
    )
    return agg.select(
        "doc_id",
        "n_chunks",
        (-F.col("_best.neg_chunk")).alias("best_chunk"),
        F.col("_best.score_sum").alias("best_sum"),
        F.col("_worst.chunk").alias("worst_chunk"),
        F.col("_worst.score_sum").alias("worst_sum"),
    )


def lexicon_tone_agreement(comparison: DataFrame) -> DataFrame:
    """Per document: chunks scored by all three lexicons and how many agree on tone."""
    per_chunk = comparison.groupBy("doc_id", "chunk").agg(
        F.count(F.lit(1)).alias("_lexicons"),
        (F.min("tone") == F.max("tone")).alias("_agree"),
    )
    full = per_chunk.where(F.col("_lexicons") == len(LEXICON_NAMES))
    return (
        full.groupBy("doc_id")
        .agg(
            F.count(F.lit(1)).alias("n_chunks"),
            F.sum(F.col("_agree").cast("long")).alias("n_agree"),
        )
        .withColumn("agreement", F.col("n_agree") / F.col("n_chunks"))
    )


def category_order(contributors: DataFrame, profile: DataFrame) -> DataFrame:
    """Display order of contributor words and emotions in each document's charts.

    ``word``: mean contribution of each word among the top contributors;
    ``emotion``: the emotion's count.  Positions run 1, 2, 3 ... by value, then
    category, ascending.
    """
    words = contributors.groupBy("doc_id", F.col("word").alias("category")).agg(
        F.avg("contribution").alias("value")
    ).withColumn("kind", F.lit("word"))
    emotions = profile.select(
        "doc_id",
        F.lit("emotion").alias("kind"),
        F.col("emotion").alias("category"),
        F.col("n").cast("double").alias("value"),
    )
    rows = words.unionByName(emotions)
    w = Window.partitionBy("doc_id", "kind").orderBy("value", "category")
    return rows.select(
        "doc_id", "kind", "category", "value", F.row_number().over(w).cast("long").alias("position")
    )
