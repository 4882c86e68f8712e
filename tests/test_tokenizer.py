"""Tokenizer cases: word boundaries, kept tokens and very long runs."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from lexiscope.functions.text import kept_tokens, word_tokens

CASES = [
    ("Don't stop", ["don't", "stop"]),
    ("don’t", ["don’t"]),
    ("well-known ill--natured", ["well", "known", "ill", "natured"]),
    ("_very_ good", ["_very_", "good"]),
    ("'Tis the boys' day", ["tis", "the", "boys", "day"]),
    ("In 1847, 3.14 and 1,000 on the 1st", ["in", "and", "on", "the", "1st"]),
    ("café é слово", ["café"]),
    ("e.g. end.Start", ["e.g", "end.start"]),
    ("a1.b 1.2x", ["a1", "b", "1.2x"]),
    ("one\r\ntwo", ["one", "two"]),
    ("a:b", ["a", "b"]),
    ("l·l", ["l", "l"]),
    ("co\u00adop", ["co", "op"]),
    ("abc漢字def", ["abc漢字def"]),
    ("\u0130stanbul", ["i\u0307stanbul"]),
    ("\ufeffHello world", ["hello", "world"]),
    ("", []),
    ("123 é слово", []),
]


@pytest.fixture(scope="module")
def tokenized(spark):
    df = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(CASES)], "i int, text string")
    out = df.select("i", kept_tokens(F.col("text")).alias("w")).collect()
    return {r.i: list(r.w) for r in out}


@pytest.mark.parametrize("index", range(len(CASES)))
def test_kept_tokens(tokenized, index):
    assert tokenized[index] == CASES[index][1]


def test_numbers_are_tokens_before_filtering(spark):
    df = spark.createDataFrame([("In 1847, 3.14 and 1,000",)], "text string")
    assert df.select(word_tokens(F.col("text"))).first()[0] == ["in", "1847", "3.14", "and", "1,000"]


def test_null_text_gives_no_tokens(spark):
    df = spark.createDataFrame([(None,)], "text string")
    assert df.select(kept_tokens(F.col("text"))).first()[0] == []


def test_very_long_run_does_not_overflow(spark):
    text = "a1" * 50000
    df = spark.createDataFrame([(text,)], "text string")
    out = df.select(kept_tokens(F.col("text"))).first()[0]
    assert out == [text]
