"""A five-document corpus small enough to work out by hand.

Lexicon scores here are made up for the test; they carry no meaning.
"""

from __future__ import annotations

import pytest

from lexiscope import session
from lexiscope.operators import emotions as emo
from lexiscope.operators import sentiment as sen
from lexiscope.operators.catalog import catalog_labels
from lexiscope.operators.lexicons import lexicon_emotions, scored_lexicon
from lexiscope.operators.tokens import doc_words, token_counts, token_positions
from lexiscope.operators.words import characteristic_words
from tests.helpers import lexicons_df, lines_df, manifest_df, rows

DOCS = {
    "one.txt": "Good, good; BAD 1847 day.\nThe cat sat down.\nEnvious love-hate story\nbad",
    "two.txt": "Don't fear the 1st _good_ café",
    "three.txt": "123 é слово",
    "four.txt": "",
    "five.txt": None,
}

BINARY = [
    ("good", "positive"),
    ("love", "positive"),
    ("envious", "positive"),
    ("bad", "negative"),
    ("hate", "negative"),
    ("fear", "negative"),
    ("envious", "negative"),
]
WEIGHTED = [("good", 3), ("bad", -2), ("love", 4), ("hate", -5), ("day", 0), ("sat down", -1)]
EMOTION = [
    ("english", "good", "positive", 1),
    ("english", "good", "joy", 1),
    ("english", "good", "joy", 1),
    ("english", "good", "trust", 1),
    ("english", "bad", "negative", 1),
    ("english", "bad", "sadness", 1),
    ("english", "love", "joy", 1),
    ("english", "hate", "anger", 1),
    ("english", "hate", "negative", 1),
    ("english", "fear", "fear", 1),
    ("english", "cat", "joy", 0),
    ("french", "good", "anger", 1),
]


@pytest.fixture(scope="module")
def corpus(spark):
    manifest = manifest_df(spark, list(DOCS))
    catalog = catalog_labels(manifest)
    lines = lines_df(spark, DOCS)
    lex = lexicons_df(spark, BINARY, WEIGHTED, EMOTION)
    return {
        "catalog": catalog,
        "lines": lines,
        "tokens": token_positions(catalog, lines),
        "words": doc_words(catalog, lines),
        "counts": token_counts(catalog, lines),
        "lex": lex,
        "emotions": lexicon_emotions(lex.emotion),
    }


def test_positions(corpus):
    got = rows(corpus["tokens"], "doc_id", "pos", "word")
    doc1 = "good good bad day the cat sat down envious love hate story bad".split()
    doc2 = ["don't", "fear", "the", "1st", "_good_", "café"]
    assert got == sorted([(1, i, w) for i, w in enumerate(doc1)] + [(2, i, w) for i, w in enumerate(doc2)])


def test_token_counts_cover_every_listed_document(corpus):
    assert rows(corpus["counts"], "doc_id", "n_tokens") == [(1, 13), (2, 6), (3, 0), (4, 0), (5, 0)]


@pytest.mark.parametrize(
    "name, expected",
    [
        ("bing", [(1, 0, 1), (1, 2, 0), (1, 3, -1), (2, 0, -1)]),
        ("afinn", [(1, 0, 4), (1, 2, -1), (1, 3, -2)]),
        ("nrc", [(1, 0, 1), (1, 2, -1), (1, 3, -1)]),
    ],
)
def test_arcs(corpus, name, expected):
    arc = sen.sentiment_arc(corpus["tokens"], scored_lexicon(corpus["lex"], name), 4)
    assert rows(arc, "doc_id", "chunk", "score_sum") == expected
    for r in arc.collect():
        assert r.tone == ("positive" if r.score_sum >= 0 else "negative")


def test_comparison_slices_equal_arcs(corpus):
    cmp = sen.lexicon_comparison(corpus["tokens"], corpus["lex"], 4)
    for name in ("bing", "afinn", "nrc"):
        arc = sen.sentiment_arc(corpus["tokens"], scored_lexicon(corpus["lex"], name), 4)
        want = rows(arc, "doc_id", "chunk", "score_sum", "tone")
        got = rows(cmp.where(f"lexicon = '{name}'"), "doc_id", "chunk", "score_sum", "tone")
        assert got == want


def test_word_counts_and_rankings(corpus):
    counts = sen.word_score_counts(corpus["words"], scored_lexicon(corpus["lex"], "bing"))
    assert rows(counts, "doc_id", "word", "score", "n") == sorted(
        [
            (1, "bad", -1, 2),
            (1, "good", 1, 2),
            (1, "envious", -1, 1),
            (1, "envious", 1, 1),
            (1, "hate", -1, 1),
            (1, "love", 1, 1),
            (2, "fear", -1, 1),
        ]
    )
    top1 = sen.top_contributors(sen.word_contributions(counts), 1)
    assert rows(top1, "doc_id", "word", "contribution") == [(1, "bad", -2), (1, "good", 2), (2, "fear", -1)]
    top3 = sen.top_frequent_words(counts, 3)
    assert top3.where("doc_id = 1").count() == 6
    cloud = sen.cloud_weights(top3, 3)
    got = sorted((r.doc_id, r.word, r.score, round(r.size, 6)) for r in cloud.collect())
    assert got == [(1, "bad", -1, 4.0), (1, "envious", -1, 2.2), (1, "good", 1, 4.0), (2, "fear", -1, 4.0)]


def test_emotions(corpus):
    profile = emo.emotion_profile(corpus["words"], corpus["emotions"])
    assert rows(profile, "doc_id", "emotion", "n") == [
        (1, "anger", 1),
        (1, "joy", 3),
        (1, "sadness", 2),
        (1, "trust", 2),
        (2, "fear", 1),
    ]
    table = emo.emotion_word_counts(corpus["words"], corpus["emotions"])
    assert rows(table, "doc_id", "emotion", "word", "n") == [
        (1, "anger", "hate", 1),
        (1, "joy", "good", 2),
        (1, "joy", "love", 1),
        (1, "sadness", "bad", 2),
        (1, "trust", "good", 2),
        (2, "fear", "fear", 1),
    ]
    labels = emo.with_emotion_labels(profile)
    assert {r.emotion: r.emotion_label for r in labels.collect()}["joy"] == "радость"


def test_totals_and_coverage(corpus):
    totals = sen.document_sentiment_totals(corpus["catalog"], corpus["words"], corpus["lex"])
    got = {(r.doc_id, r.lexicon): (r.n_tokens, r.matched, r.score_total) for r in totals.collect()}
    assert got[(1, "bing")] == (13, 8, 0)
    assert got[(1, "afinn")] == (13, 7, 1)
    assert got[(5, "nrc")] == (0, 0, 0)
    assert len(got) == 15
    cov = sen.lexicon_coverage(corpus["catalog"], corpus["words"], corpus["lex"])
    got = {(r.doc_id, r.lexicon): (r.covered, r.coverage) for r in cov.collect()}
    assert got[(1, "bing")] == (7, 7 / 13)
    assert got[(3, "bing")] == (0, None)


def test_lexicon_forms(corpus):
    lex = corpus["lex"]
    assert rows(scored_lexicon(lex, "nrc"), "word", "score") == [("bad", -1), ("good", 1), ("hate", -1)]
    with pytest.raises(ValueError):
        scored_lexicon(lex, "vader")


def test_word_counts_take_more_tasks_for_more_lines(spark, monkeypatch):
    docs = {f"{k}.txt": "\n".join(f"common word{k} line{n}" for n in range(10)) for k in range(20)}
    lines, catalog = lines_df(spark, docs), catalog_labels(manifest_df(spark, list(docs)))
    columns = ["doc_id", "word", "n", "n_docs", "tf_idf"]
    want = rows(characteristic_words(doc_words(catalog, lines), 3), *columns)
    monkeypatch.setattr(session, "ROWS_PER_TASK", 10)
    words = doc_words(catalog, lines)
    assert words.rdd.getNumPartitions() == 20
    assert rows(characteristic_words(words, 3), *columns) == want
