"""Arcs from stored running sums against arcs from tokens, and nearness searches.  Texts are made up for the tests."""

from __future__ import annotations

import random
import shutil

import pytest

from lexiscope.jobs.curves import arc_at_any_scale
from lexiscope.jobs.sentiment import sentiment_arc as arc_of_corpus
from lexiscope.operators import running_sums
from lexiscope.operators.sentiment import sentiment_arc
from lexiscope.operators.tokens import file_token_positions, numbered_lines
from tests.helpers import lines_df, rows

ENTRIES = [("a", "good", 2), ("a", "good", 1), ("a", "bad", -3), ("b", "dull", -1)]


def test_arcs_equal_those_from_tokens(spark, scratch):
    """Blocks with, without and with only one scored word; repeated entries add up."""
    draw = random.Random(1)
    texts = {
        "long.txt": "\n".join(" ".join(draw.choices(["good", "bad", "dull", "x"], [1, 1, 1, 9], k=7)) for _ in range(300)),
        "sparse.txt": " ".join(["x"] * 499 + ["good"] + ["x"] * 900 + ["bad"] + ["x"] * 99),
        "silent.txt": "x y z",
        "empty.txt": "",
    }
    lines = lines_df(spark, texts)
    lexicons = spark.createDataFrame(ENTRIES, "lexicon string, word string, score int")
    sums = running_sums.running_sums(numbered_lines(lines), lexicons)
    running_sums.write_running_sums(sums, scratch + "/sums")
    tokens = file_token_positions(lines).withColumnRenamed("file", "doc_id").cache()
    for name in ("a", "b"):
        stored = running_sums.read_running_sums(spark, scratch + "/sums", name)
        own = lexicons.where(lexicons.lexicon == name).drop("lexicon")
        for size in (1, 7, 499, 500, 501, 1000, 1250, 10**6):
            want = rows(sentiment_arc(tokens, own, size), "doc_id", "chunk", "score_sum", "tone")
            assert rows(running_sums.arc_from_sums(stored, size), "file", "chunk", "score_sum", "tone") == want
    with pytest.raises(ValueError):
        running_sums.arc_from_sums(stored, 0)


def test_stored_sums_answer_without_the_corpus(spark, sf0001, scratch):
    """The second folder has a manifest and nothing else."""
    sums = running_sums.running_sums(
        numbered_lines(spark.read.parquet(f"{sf0001}/corpus_lines.parquet")),
        spark.createDataFrame([("bing", "the", 1)], "lexicon string, word string, score int"),
    )
    running_sums.write_running_sums(sums, f"{scratch}/sums")
    shutil.copy(f"{sf0001}/manifest.parquet", f"{scratch}/manifest.parquet")
    found = arc_at_any_scale(spark, scratch, chunk_sizes=[900, 900], sums_dir=f"{scratch}/sums")
    assert found.columns[1:] == arc_of_corpus(spark, sf0001).columns
    assert found.select("doc_id", "chunk").distinct().count() == found.count() > 0
