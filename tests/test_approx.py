"""Approximate operators checked against brute force on rows the test builds."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from lexiscope.operators.words import heavy_hitters, vocabulary_size


def skewed_words(spark, n=60000, seed=5):
    """Made-up token stream: one word holds a third of all tokens, plus a long tail."""
    rnd = random.Random(seed)
    data = []
    for i in range(n):
        if i % 3 == 0:
            w = "hot"
        elif i % 7 == 0:
            w = f"warm{i % 13}"
        else:
            w = f"w{rnd.randint(0, 20000)}"
        data.append((i % 40, w))
    return spark.createDataFrame(data, "doc_id long, word string").repartition(6)


def test_heavy_hitters_bounds(spark):
    phi, eps = 0.01, 0.001
    words = skewed_words(spark)
    exact = dict(words.groupBy("word").count().collect())
    total = sum(exact.values())
    got = dict(heavy_hitters(words, phi, eps).collect())
    for w, n in exact.items():
        if n >= phi * total:
            assert w in got
        if n < (phi - eps) * total:
            assert w not in got
    for w, est in got.items():
        assert exact[w] - eps * total <= est <= exact[w]


def test_vocabulary_size_within_five_percent(spark):
    words = skewed_words(spark, n=40000)
    exact = dict(words.groupBy("doc_id").agg(F.countDistinct("word")).collect())
    for doc_id, est in vocabulary_size(words).collect():
        assert abs(est - exact[doc_id]) <= 0.05 * exact[doc_id]


def test_quantiles_rank_bound(spark, sf001):
    from lexiscope.jobs.sentiment import approx_chunk_score_quantiles, lexicon_comparison

    cmp = lexicon_comparison(spark, sf001).collect()
    q = approx_chunk_score_quantiles(spark, sf001).collect()
    assert len(q) == 21
    for r in q:
        values = sorted(x.score_sum for x in cmp if x.lexicon == r.lexicon)
        big_r = len(values)
        ranks = [i + 1 for i, v in enumerate(values) if v == r.value]
        assert any(abs(k - r.p * big_r) <= 0.01 * big_r for k in ranks)


def test_registered_heavy_hitters_on_corpus(spark, sf001):
    from lexiscope.jobs.corpus import approx_top_words, corpus_word_frequencies

    phi, eps = 0.001, 0.0001
    exact = dict((r.word, r.n) for r in corpus_word_frequencies(spark, sf001).collect())
    total = sum(exact.values())
    got = dict(approx_top_words(spark, sf001).collect())
    assert {w for w, n in exact.items() if n >= phi * total} <= set(got)
    for w, est in got.items():
        assert exact[w] >= (phi - eps) * total
        assert exact[w] - eps * total <= est <= exact[w]


def test_registered_vocabulary_size_on_corpus(spark, sf001):
    from lexiscope.jobs.corpus import approx_vocabulary_size, token_positions

    exact = dict(
        token_positions(spark, sf001).groupBy("doc_id").agg(F.countDistinct("word")).collect()
    )
    got = dict(approx_vocabulary_size(spark, sf001).collect())
    assert set(got) == set(exact)
    for doc_id, est in got.items():
        assert abs(est - exact[doc_id]) <= 0.05 * exact[doc_id]
