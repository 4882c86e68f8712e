"""Lexicon entries of any number of words, found across lines.

Entries are grouped by their tokens.  At every token, the runs of words that
start there are looked up, one run for each length that an entry has; so the
work depends on the number of different lengths, not on that of entries.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lexiscope.functions.text import kept_tokens, tone
from lexiscope.operators.tokens import chunk_tokens
from lexiscope.plans.joins import small_side

# Tokens per block when runs of words are formed.
BLOCK_TOKENS = 4096


def phrase_entries(lexicon: DataFrame) -> DataFrame:
    """(run, length, score) from (word, score): entries by their kept tokens, scores added up.

    Entries without kept tokens can never occur and are left out.
    """
    words = kept_tokens(F.col("word"))
    return (
        lexicon.select(words.alias("words"), "score")
        .where(F.size("words") > 0)
        .groupBy(F.array_join("words", " ").alias("run"), F.size("words").alias("length"))
        .agg(F.sum("score").cast("long").alias("score"))
    )


def phrase_occurrences(tokens: DataFrame, entries: DataFrame) -> DataFrame:
    """(doc_id, pos, length, score): entries where they occur, unless inside a longer one.

    ``tokens`` is (doc_id, pos, word), ``entries`` comes from :func:`phrase_entries`.
    Documents are cut into blocks; tokens close to an edge also stand in the
    next block, so that runs of words and longer entries reach across.
    """
    lengths = sorted(r.length for r in entries.select("length").distinct().collect()) or [1]
    reach = lengths[-1] - 1
    block = lambda pos: F.floor(pos / F.lit(max(BLOCK_TOKENS, 2 * reach)))
    pos = F.col("pos")
    blocks = F.array_distinct(F.array(block(pos), block(F.greatest(pos - reach, F.lit(0))), block(pos + reach)))
    in_order = Window.partitionBy("doc_id", "block").orderBy("pos")
    following = [F.col("word"), *(F.lead("word", k).over(in_order) for k in range(1, reach + 1))]

    def run(length: int) -> Column:
        """The words from here on, or null where the text ends first."""
        spaced = [x for word in range(length) for x in (F.lit(" "), F.col(f"w{word}"))][1:]
        return F.concat(*spaced)

    found = (
        tokens.select("doc_id", "pos", "word", F.explode(blocks).alias("block"))
        .select("doc_id", "block", "pos", *(w.alias(f"w{k}") for k, w in enumerate(following)))
        .select("doc_id", "block", "pos", F.explode(F.array(*(run(n) for n in lengths))).alias("run"))
        .join(small_side(entries), "run")
        .withColumn("end", F.col("pos") + F.col("length"))
    )
    here = F.max("end").over(in_order.rangeBetween(0, 0))
    earlier = F.max("end").over(in_order.rangeBetween(-max(reach, 1), -1))
    inside = (here > F.col("end")) | F.coalesce(earlier >= F.col("end"), F.lit(False))
    return (
        found.withColumn("inside", inside)
        .where(~F.col("inside") & (F.col("block") == block(pos)))
        .select("doc_id", "pos", "length", "score")
    )


def phrase_sentiment_arc(tokens: DataFrame, lexicon: DataFrame, chunk_size: int = 2000) -> DataFrame:
    """(doc_id, chunk, score_sum, phrase_sum, tone); an occurrence belongs to the chunk of its first token."""
    entries = phrase_entries(lexicon).checkpoint()
    phrases = F.when(F.col("length") > 1, F.col("score")).otherwise(0)
    return (
        chunk_tokens(phrase_occurrences(tokens, entries), chunk_size)
        .groupBy("doc_id", "chunk")
        .agg(F.sum("score").alias("score_sum"), F.sum(phrases).alias("phrase_sum"))
        .withColumn("tone", tone(F.col("score_sum")))
    )
