"""Reports from prepared stores, and the effect of repairing the binary lexicon."""

from __future__ import annotations

from collections import Counter

from lexiscope.jobs import prepared
from lexiscope.jobs.lexicons import lexicon_preparation
from lexiscope.jobs.stores import corpus_preparation
from lexiscope.operators.lexicons import repaired_binary_lexicon, scored_lexicon
from lexiscope.operators.sentiment import arc_changes
from tests.helpers import lexicons_df, rows


def counted(df) -> Counter:
    return Counter(map(tuple, df.collect()))


def test_repair_drops_repeats_and_contradictions(spark):
    lexicons = lexicons_df(
        spark,
        [("good", "positive"), ("good", "positive"), ("odd", "positive"), ("odd", "negative"),
         ("bad", "negative"), ("meh", "neutral"), ("gone", None)],
        [], [],
    )
    repaired = repaired_binary_lexicon(lexicons.binary)
    assert rows(repaired, "word", "sentiment") == [("bad", "negative"), ("good", "positive")]
    assert rows(repaired_binary_lexicon(repaired), "word") == [("bad",), ("good",)]

    text = ["good", "bad", "odd", "meh", "bad", "x"]
    tokens = spark.createDataFrame([(1, k, w) for k, w in enumerate(text)], "doc_id long, pos long, word string")
    old = scored_lexicon(lexicons, "bing")
    new = repaired.selectExpr("word", "if(sentiment = 'positive', 1, -1) AS score")
    found = arc_changes(tokens, old, new, chunk_size=2)
    assert {tuple(r) for r in found.collect()} == {
        (1, 0, 1, 0, "positive", "positive"), (1, 1, -1, None, "negative", None)
    }
