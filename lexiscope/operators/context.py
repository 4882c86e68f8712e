"""Analyses that look at a word's surroundings: negation, company kept, and quoted passages.

Long documents are never gathered in one task: tokens meet by position or by
block of positions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lexiscope.functions.text import tone
from lexiscope.operators.tokens import chunk_tokens
from lexiscope.plans.joins import small_side

# Words that turn the score of the next word round, besides those ending in n't.
NEGATIONS = ["not", "no", "never", "without", "cannot"]
# Tokens per block when words look for their neighbours.
BLOCK_TOKENS = 4096


def negation_corrected_arc(tokens: DataFrame, lexicon: DataFrame, chunk_size: int = 2000) -> DataFrame:
    """The sentiment arc, and the same with scores reversed right after a negation.

    Only the kept token directly before counts, also across lines and chunks.
    Scored tokens and negations (sent on to the next position) meet by
    position; all other tokens are dropped before the shuffle.
    """
    per_word = lexicon.groupBy("word").agg(F.count(F.lit(1)).alias("rows"), F.sum("score").alias("score"))
    word = F.col("word")
    negates = word.isin(NEGATIONS) | word.endswith("n't") | word.endswith("n’t")
    scored = F.struct("pos", "rows", "score", F.lit(False).alias("negated"))
    turned = F.struct(
        (F.col("pos") + 1).alias("pos"), F.lit(None).cast("long").alias("rows"),
        F.lit(None).cast("long").alias("score"), F.lit(True).alias("negated"),
    )
    marks = F.array_compact(F.array(F.when(F.col("rows").isNotNull(), scored), F.when(negates, turned)))
    placed = (
        tokens.join(small_side(per_word), "word", "left")
        .select("doc_id", F.inline(marks))
        .groupBy("doc_id", "pos")
        .agg(F.max("rows").alias("rows"), F.max("score").alias("score"), F.max("negated").alias("negated"))
        .where(F.col("rows").isNotNull())
    )
    sign = F.when(F.col("negated"), -1).otherwise(1)
    return (
        chunk_tokens(placed, chunk_size)
        .groupBy("doc_id", "chunk")
        .agg(
            F.sum("score").alias("score_sum"),
            F.sum(F.when(F.col("negated"), F.col("rows")).otherwise(0)).alias("n_negated"),
            F.sum(sign * F.col("score")).alias("corrected_sum"),
        )
        .select(
            "doc_id", "chunk", "score_sum", tone(F.col("score_sum")).alias("tone"),
            "n_negated", "corrected_sum", tone(F.col("corrected_sum")).alias("corrected_tone"),
        )
    )


def company_kept(tokens: DataFrame, lexicon: DataFrame, reach: int = 5) -> DataFrame:
    """(word, seed, n, near_positive, near_negative) for every word outside the lexicon, and its seeds.

    ``seed`` is 1 or -1 for words whose scores are all above or all below 0,
    and null for words that the lexicon lacks; other lexicon words are left
    out.  The last two columns count the seed tokens at most ``reach``
    positions away from each token of the word.
    """
    seeds = lexicon.groupBy("word").agg(
        F.when(F.min("score") > 0, 1).when(F.max("score") < 0, -1).otherwise(0).alias("seed")
    )
    block = lambda pos: F.floor(pos / F.lit(BLOCK_TOKENS))
    pos = F.col("pos")
    # A token close to a block's edge also stands in the next block, as a neighbour only.
    placed = tokens.join(small_side(seeds), "word", "left").select(
        "doc_id", "pos", "word", "seed",
        F.explode(F.array_distinct(F.array(block(pos), block(pos - reach), block(pos + reach)))).alias("block"),
    )
    near = Window.partitionBy("doc_id", "block").orderBy("pos").rangeBetween(-reach, reach)
    return (
        placed.withColumn("positive", F.count_if(F.col("seed") == 1).over(near))
        .withColumn("negative", F.count_if(F.col("seed") == -1).over(near))
        .where((F.col("block") == block(pos)) & F.coalesce(F.col("seed") != 0, F.lit(True)))
        .groupBy("word", "seed")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.sum("positive").alias("near_positive"),
            F.sum("negative").alias("near_negative"),
        )
    )


def lexicon_expansion(company: DataFrame) -> DataFrame:
    """Words outside the lexicon that occur near its words, and the side they lean to.

    ``company`` is the result of :func:`company_kept`, read twice.
    ``orientation`` is above 0 for words seen near positive words more often
    than the totals suggest, and null when a side has no seed tokens.
    """
    totals = company.agg(
        F.sum(F.when(F.col("seed") == 1, F.col("n"))), F.sum(F.when(F.col("seed") == -1, F.col("n")))
    ).first()
    orientation = F.lit(None).cast("double")
    if all(totals):
        positive, negative = map(float, totals)
        orientation = F.log2(
            (F.col("near_positive") + 1) * negative / ((F.col("near_negative") + 1) * positive)
        )
    return company.where(
        F.col("seed").isNull() & (F.col("near_positive") + F.col("near_negative") > 0)
    ).select("word", "n", "near_positive", "near_negative", orientation.alias("orientation"))


def peak_passages(
    peaks: DataFrame, numbered: DataFrame, corpus_lines: DataFrame, chunk_size: int = 2000
) -> DataFrame:
    """The text behind chosen chunks: whole lines from the chunk's first to its last.

    ``peaks`` is (doc_id, file, kind, chunk, score_sum), ``numbered`` the result
    of :func:`~lexiscope.operators.tokens.numbered_lines`.
    """
    first = F.expr(f"offset div {int(chunk_size)}")
    last = F.expr(f"(offset + size(words) - 1) div {int(chunk_size)}")
    spans = (
        numbered.where(F.size("words") > 0)
        .select("file", "line_no", first.alias("_first"), last.alias("_last"))
        .join(small_side(peaks), "file")
        .where(F.col("chunk").between(F.col("_first"), F.col("_last")))
        .groupBy(*peaks.columns)
        .agg(F.min("line_no").alias("first_line"), F.max("line_no").alias("last_line"))
    )
    # Repeated lines are exact copies, so the set holds each line once.
    quoted = F.array_sort(F.collect_set(F.struct("line_no", "text")))
    return (
        corpus_lines.join(small_side(spans), "file")
        .where(F.col("line_no").between(F.col("first_line"), F.col("last_line")))
        .groupBy(*spans.columns)
        .agg(F.array_join(F.transform(quoted, lambda line: line["text"]), "\n").alias("text"))
        .drop("file")
    )
