"""Corpus-wide word statistics, exact and approximate."""

from __future__ import annotations

import math
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lexiscope.plans.joins import small_side
from lexiscope.session import checkpoint_root, enough_tasks
from lexiscope.sources.stores import stored


def corpus_word_frequencies(words: DataFrame) -> DataFrame:
    """(word, n, n_docs): occurrences and documents of every kept word.

    Two partial aggregations: per (word, doc_id), then per word, so a very
    common word never gathers its raw occurrences in one task.
    """
    per_doc = words.groupBy("word", "doc_id").agg(F.count(F.lit(1)).alias("_n"))
    return per_doc.groupBy("word").agg(
        F.sum("_n").cast("long").alias("n"), F.count(F.lit(1)).alias("n_docs")
    )


def top_with_ties(rows: DataFrame, k: int, value: str = "n") -> DataFrame:
    """Rows whose rank by ``value`` descending (ties share a rank) is at most ``k``.

    The cut value is the k-th largest value, found with a distributed top-k
    (no single-partition window over all rows); every row reaching it is kept.
    ``rows`` is read twice (for the cut and for the filter), so it is
    checkpointed first rather than computed twice.
    """
    checkpoint_root(rows.sparkSession)
    rows = rows.checkpoint(eager=True)
    cut = rows.orderBy(F.col(value).desc()).limit(k).agg(F.min(value).alias("_cut")).scalar()
    return rows.where(F.col(value) >= cut)


# Scores closer than this, relative to their size, are ties.
TIE = 1e-9


def characteristic_words(words: DataFrame, k: int = 15) -> DataFrame:
    """(doc_id, word, n, n_docs, tf_idf): the ``k`` words that mark each document most, ties kept.

    ``tf_idf`` is the word's share of the document's tokens times the log of
    how rare it is among documents.  Words are counted per document once and the
    counts stored, so later steps see distinct words only.  Documents are dealt to
    more tasks as the corpus grows.
    """
    counts = stored(words.groupBy("word", "doc_id").agg(F.count(F.lit(1)).alias("n")), "word-counts")
    tasks = enough_tasks(counts)
    spread = counts.groupBy("word").agg(F.count(F.lit(1)).alias("n_docs"))
    documents = counts.agg(F.count_distinct("doc_id")).scalar()
    whole = Window.partitionBy("doc_id")
    ranked = whole.orderBy(F.col("tf_idf").desc()).rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    share = F.col("n") / F.sum("n").over(whole)
    rated = counts.join(small_side(spread), "word")
    rated = rated.repartition(tasks, "doc_id") if tasks else rated
    scored = rated.withColumn("tf_idf", share * F.log(documents / F.col("n_docs")))
    cut = F.coalesce(F.nth_value("tf_idf", k).over(ranked), F.lit(0.0))
    return (
        scored.withColumn("_cut", cut)
        .where(F.col("tf_idf") >= F.col("_cut") * (1 - TIE))
        .select("doc_id", "word", "n", "n_docs", "tf_idf")
    )


def top_unmatched(freqs: DataFrame, lexicon_words: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` most frequent words (ties kept) that no lexicon holds."""
    known = lexicon_words.select("word").distinct()
    return top_with_ties(freqs.join(known, "word", "left_anti"), k)


def _misra_gries(counters: int):
    """Per-task heavy-hitter summary with at most ``counters`` words.

    Each estimate undercounts by at most (task tokens) / (counters + 1).  The
    task's token total is emitted as a row with a null word.
    """

    def summarize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current = pd.Series(dtype="int64")
        total = 0
        for batch in batches:
            total += len(batch)
            current = current.add(batch["word"].value_counts(), fill_value=0)
            if len(current) > counters:
                delta = current.nlargest(counters + 1).iloc[-1]
                current = current[current > delta] - delta
        words = pd.DataFrame({"word": current.index.astype(object), "c": current.astype("int64").values})
        total_row = pd.DataFrame({"word": [None], "c": [total]})
        yield pd.concat([words, total_row], ignore_index=True)

    return summarize


def heavy_hitters(words: DataFrame, phi: float = 0.001, eps: float = 0.0001) -> DataFrame:
    """(word, n_est): every word with count >= phi * W, none below (phi - eps) * W.

    One pass over the tokens: each task keeps a Misra-Gries summary of
    ``ceil(1/eps)`` counters, the summaries are summed per word (their errors
    add up to at most eps * W), and words whose estimate reaches
    ``(phi - eps) * W`` are returned.  Estimates never exceed true counts.
    """
    counters = math.ceil(1.0 / eps)
    summaries = words.select("word").mapInPandas(_misra_gries(counters), "word string, c long")
    # At most (tasks x counters) rows, read for the total and for the filter:
    # materialise once so the pass over the tokens runs once.
    checkpoint_root(words.sparkSession)
    merged = summaries.groupBy("word").agg(F.sum("c").alias("n_est")).checkpoint(eager=True)
    total = merged.where(F.col("word").isNull()).agg(F.sum("n_est")).scalar()
    threshold = F.lit(phi - eps) * total
    return merged.where(F.col("word").isNotNull() & (F.col("n_est") >= threshold)).select(
        "word", F.col("n_est").cast("long").alias("n_est")
    )


def vocabulary_size(words: DataFrame, rsd: float = 0.01) -> DataFrame:
    """(doc_id, n_distinct_est): HyperLogLog++ estimate of distinct words per document."""
    return words.groupBy("doc_id").agg(
        F.approx_count_distinct("word", rsd).cast("double").alias("n_distinct_est")
    )
