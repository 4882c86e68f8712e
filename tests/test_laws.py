"""Laws the analyses obey on real tables, checked at sf0.01."""

from __future__ import annotations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from lexiscope.jobs.common import Inputs
from lexiscope.operators import emotions as emo
from lexiscope.operators import sentiment as sen
from lexiscope.operators.tokens import file_token_positions, token_positions
from tests.helpers import rows


@pytest.fixture(scope="module")
def inputs(spark, sf001):
    return Inputs(spark, sf001)


def test_positions_are_gapless(inputs):
    per_doc = inputs.tokens.groupBy("doc_id").agg(
        F.count("*").alias("n"), F.min("pos").alias("lo"), F.max("pos").alias("hi"),
        F.countDistinct("pos").alias("d"),
    )
    bad = per_doc.where((F.col("lo") != 0) | (F.col("hi") != F.col("n") - 1) | (F.col("d") != F.col("n")))
    assert bad.count() == 0
    counts = dict(rows(inputs.token_counts.where("n_tokens > 0"), "doc_id", "n_tokens"))
    assert counts == dict(rows(per_doc, "doc_id", "n"))


def test_input_order_changes_nothing(spark, inputs):
    shuffled = inputs.corpus_lines.repartition(5, F.rand(3)).sortWithinPartitions(F.rand(4))
    again = token_positions(inputs.catalog, shuffled, partitions=3)
    assert rows(again, "doc_id", "pos", "word") == rows(inputs.tokens, "doc_id", "pos", "word")


def test_positions_run_on_over_blocks_of_sparse_lines(spark):
    lines = [("a.txt", 1 + 1500 * k, f"w{k} 7 x{k}") for k in range(40)] * 2
    lines += [("b.txt", 9000, "only")]
    found = file_token_positions(spark.createDataFrame(lines, "file string, line_no long, text string"))
    expected = [("a.txt", 2 * k + j, f"{c}{k}") for k in range(40) for j, c in enumerate("wx")]
    assert rows(found, "file", "pos", "word") == sorted([*expected, ("b.txt", 0, "only")])


def test_arc_total_independent_of_chunk_size(inputs):
    lex = inputs.scored("afinn")
    totals = []
    for n in (500, 2000, 7):
        arc = sen.sentiment_arc(inputs.tokens, lex, n)
        totals.append(rows(arc.groupBy("doc_id").agg(F.sum("score_sum")), "doc_id", "sum(score_sum)"))
    assert totals[0] == totals[1] == totals[2]
    contrib = sen.word_contributions(sen.word_score_counts(inputs.words, lex))
    by_doc = rows(contrib.groupBy("doc_id").agg(F.sum("contribution")), "doc_id", "sum(contribution)")
    assert by_doc == totals[0]


def test_emotion_words_roll_up_to_profile(inputs):
    table = emo.emotion_word_counts(inputs.words, inputs.emotions)
    rolled = table.groupBy("doc_id", "emotion").agg(F.sum("n").alias("n"))
    assert rows(rolled, "doc_id", "emotion", "n") == rows(
        emo.emotion_profile(inputs.words, inputs.emotions), "doc_id", "emotion", "n"
    )


def test_pages_cover_the_table(inputs):
    table = emo.emotion_word_counts(inputs.words, inputs.emotions)
    biggest = table.groupBy("doc_id").count().agg(F.max("count")).first()[0]
    pages = [emo.emotion_word_page(table, "", p) for p in range(1, biggest // 10 + 2)]
    union = pages[0]
    for p in pages[1:]:
        union = union.unionByName(p)
    assert rows(union, "doc_id", "emotion", "word", "n") == rows(table, "doc_id", "emotion", "word", "n")


def test_page_search_matches_every_term(spark):
    table = spark.createDataFrame(
        [(1, "joy", "Sun", 12), (1, "fear", "night", 2), (1, "joy", "moon", 3), (2, "joy", "sunny", 1)],
        "doc_id long, emotion string, word string, n long",
    )
    got = rows(emo.emotion_word_page(table, "JOY sun"), "doc_id", "word", "position")
    assert got == [(1, "Sun", 1), (2, "sunny", 1)]
    got = rows(emo.emotion_word_page(table, "1"), "doc_id", "word")
    assert got == [(1, "Sun"), (2, "sunny")]


def test_top_contributors_keep_ties(spark):
    contrib = spark.createDataFrame(
        [(1, "a", 1, 3, 3), (1, "b", -1, 3, -3), (1, "c", 1, 1, 1), (1, "d", 1, 1, 1)],
        "doc_id long, word string, score int, n long, contribution long",
    )
    assert len(rows(sen.top_contributors(contrib, 1), "word")) == 2
    assert len(rows(sen.top_contributors(contrib, 3), "word")) == 4


def test_arc_extremes_ties_go_to_smaller_chunk(spark):
    arc = spark.createDataFrame(
        [(1, 0, 2), (1, 1, 5), (1, 2, 5), (1, 3, -1), (1, 4, -1)],
        "doc_id long, chunk long, score_sum long",
    )
    r = sen.arc_extremes(arc).first()
    assert (r.n_chunks, r.best_chunk, r.best_sum, r.worst_chunk, r.worst_sum) == (5, 1, 5, 3, -1)


def test_category_order_positions(inputs):
    top = sen.top_contributors(
        sen.word_contributions(sen.word_score_counts(inputs.words, inputs.scored("bing"))), 15
    )
    order = sen.category_order(top, emo.emotion_profile(inputs.words, inputs.emotions))
    w = Window.partitionBy("doc_id", "kind")
    bad = order.withColumn("m", F.max("position").over(w)).withColumn("c", F.count("*").over(w))
    assert bad.where("m != c").count() == 0
