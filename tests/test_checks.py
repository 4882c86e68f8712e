"""Catalog, manifest and lexicon checks on small rows built here (all made up for the test)."""

from __future__ import annotations

import os
from collections import Counter

import pytest

from lexiscope.jobs.stores import corpus_preparation
from lexiscope.operators.catalog import (
    catalog_labels,
    catalog_lookup,
    manifest_validation,
    unlisted_corpus_files,
)
from lexiscope.operators.lexicons import lexicon_validation, unmatchable_lexicon_entries
from lexiscope.sources.stores import read_catalog, read_token_store
from lexiscope.sources.tables import MANIFEST_SCHEMA
from tests.helpers import lexicons_df, lines_df, rows


@pytest.fixture(scope="module")
def manifest(spark):
    made_up = [
        (900, "b.txt", "Bea", "Second", 1850, 2),
        (100, "a.txt", "Ann", "First", 1811, 1),
        (500, "a.txt", "Ann", "First again", 1811, 1),
        (700, "c.txt ", None, "Third", None, 9),
        (800, "gone.txt", "Cy", None, 18, 0),
    ]
    return spark.createDataFrame(made_up, MANIFEST_SCHEMA)


@pytest.fixture(scope="module")
def lines(spark):
    return lines_df(spark, {"a.txt": "one\ntwo", "b.txt": "three", "c.txt": "four", " A.TXT": "x"})


def test_ids_follow_manifest_order(manifest):
    cat = catalog_labels(manifest)
    assert rows(cat, "doc_id", "file") == [
        (1, "a.txt"), (2, "a.txt"), (3, "c.txt "), (4, "gone.txt"), (5, "b.txt"),
    ]
    labels = dict(rows(cat, "doc_id", "label"))
    assert labels[1] == "Ann — First (1811)"
    assert labels[3] == "NA — Third (NA)"
    genders = dict(rows(cat, "doc_id", "gender_label"))
    assert genders == {1: "female", 2: "female", 3: "male", 4: "male", 5: "male"}


@pytest.mark.parametrize(
    "key, found",
    [
        ("5", 5),
        (" 5 ", 5),
        ("5.9", 5),
        ("1", 1),
        ("abc", None),
        ("", None),
        (None, None),
        ("0", None),
        ("99999999999999999999", None),
        ("-1", None),
    ],
)
def test_lookup_by_text_key(manifest, key, found):
    got = [r.doc_id for r in catalog_lookup(catalog_labels(manifest), key).collect()]
    assert got == ([] if found is None else [found])


def test_manifest_validation_reasons(manifest, lines):
    got = {r.ord: list(r.reasons) for r in manifest_validation(manifest, lines).collect()}
    assert got == {
        100: ["duplicate_file"],
        500: ["duplicate_file"],
        700: ["missing_file", "null_field", "bad_gender"],
        800: ["missing_file", "null_field", "bad_gender"],
    }


def test_unlisted_files_suggest_a_listed_name(manifest, lines):
    got = rows(unlisted_corpus_files(manifest, lines), "file", "n_lines", "n_chars", "listed_as")
    assert got == [(" A.TXT", 1, 1, "a.txt"), ("c.txt", 1, 4, "c.txt ")]


def test_lexicon_validation_and_unmatchable(spark):
    lex = lexicons_df(
        spark,
        [("good", "positive"), ("good", "positive"), ("bad", None), ("meh", "neutral"), ("ok", "Positive")],
        [("nice", 2), ("nice", 2), ("gone", None), ("two words", -1)],
        [
            ("english", "joy", "joy", 1),
            ("english", "joy", "joy", 1),
            ("english", "Sad", "sadness", 1),
            ("english", "well-known", "positive", 1),
            ("french", "joie", "joy", 1),
        ],
    )
    got = Counter((r.lexicon, r.word, r.label, r.reason) for r in lexicon_validation(lex).collect())
    assert got == Counter(
        [
            ("bing", "good", "positive", "repeat"),
            ("bing", "bad", None, "null_label"),
            ("bing", "meh", "neutral", "other_label"),
            ("bing", "ok", "Positive", "other_label"),
            ("afinn", "nice", "2", "repeat"),
            ("afinn", "gone", None, "null_value"),
            ("nrc", "joy", "joy", "repeat"),
        ]
    )
    bad = {(r.lexicon, r.word): r.reason for r in unmatchable_lexicon_entries(lex).collect()}
    assert bad[("afinn", "two words")] == "several tokens"
    assert bad[("nrc", "well-known")] == "several tokens"
    assert bad[("emotions", "Sad")] == "changed"
    assert ("bing", "good") not in bad


def test_preparation_rerun_gives_same_stores(spark, sf0001, scratch):
    root = os.path.join(scratch, "prepared")
    first = rows(corpus_preparation(spark, sf0001, root), "doc_id", "file", "n_tokens", "missing")
    tokens1 = rows(read_token_store(spark, f"{root}/tokens"), "doc_id", "pos", "word")
    second = rows(corpus_preparation(spark, sf0001, root), "doc_id", "file", "n_tokens", "missing")
    tokens2 = rows(read_token_store(spark, f"{root}/tokens"), "doc_id", "pos", "word")
    assert first == second and tokens1 == tokens2
    assert read_catalog(spark, f"{root}/catalog").count() == len(first)
