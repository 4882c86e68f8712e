"""Phrases across lines and blocks, in searches and in arcs.  Texts are made up for the tests."""

from __future__ import annotations

from lexiscope.operators import phrases
from lexiscope.operators.tokens import numbered_lines
from tests.helpers import rows


def test_entries_inside_longer_ones_do_not_count(spark):
    edge = phrases.BLOCK_TOKENS
    text = ["or", "not", "to", "be", "to", "be", "x"]
    tokens = [(1, edge - 2 + k, word) for k, word in enumerate(text)]
    entries = [("to be", 1), ("Not to be,", -4), ("be", 7), ("be to", 10), ("12", 50), ("x y", 90), ("x", 2), ("x", 2)]
    found = phrases.phrase_occurrences(
        spark.createDataFrame(tokens, "doc_id long, pos long, word string"),
        phrases.phrase_entries(spark.createDataFrame(entries, "word string, score int")),
    )
    assert rows(found, "pos", "length", "score") == [
        (edge - 1, 3, -4), (edge + 1, 2, 10), (edge + 2, 2, 1), (edge + 4, 1, 4)
    ]
    none = spark.createDataFrame([("12", 1)], "word string, score int")
    tokens = spark.createDataFrame(tokens, "doc_id long, pos long, word string")
    assert phrases.phrase_sentiment_arc(tokens, none).isEmpty()
