"""Round trips through files and stores, each in a fresh folder."""

from __future__ import annotations

import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from lexiscope.jobs.common import Inputs
from lexiscope.operators.lexicons import lexicon_bundle
from lexiscope.operators.tokens import token_positions
from lexiscope.plans import merge
from lexiscope.plans.merge import TokenTable
from lexiscope.sources import files, stores
from lexiscope.sources.tables import MANIFEST_SCHEMA
from tests.helpers import lines_df, manifest_df, rows


def test_text_folder_keeps_names_and_bytes(spark, scratch):
    # File names and texts made up for the test (hidden names, '+', '%20', BOM, CR).
    contents = {
        "_leading.txt": "﻿first line\r\nsecond\n",
        "plus+sign.TXT": "a\n\nb\n",
        "space %20 name é.txt": "only\n",
        ".hidden.txt": "dot\n",
    }
    for name, text in contents.items():
        with open(os.path.join(scratch, name), "wb") as fh:
            fh.write(text.encode("utf-8"))
    got = dict(rows(files.read_text_folder(spark, scratch), "file", "text"))
    assert got == contents


def test_hidden_files_are_read_one_at_a_time(scratch):
    # File names and texts made up for the test.
    names = ["_one.txt", ".two.txt", "_three.txt"]
    for name in names:
        with open(os.path.join(scratch, name), "w", encoding="utf-8") as fh:
            fh.write(f"text of {name}")
    listed = pd.DataFrame({"path": [os.path.join(scratch, n) for n in names], "file": names})
    frames = list(files._read_whole_files(scratch)(iter([listed])))
    assert [list(f.itertuples(index=False, name=None)) for f in frames] == [[(n, f"text of {n}")] for n in names]


def test_manifest_csv_round_trip(spark, scratch):
    # Manifest rows made up for the test, with commas, quotes, padding and nulls.
    manifest = spark.createDataFrame(
        [
            (1, "a, b.txt", ' Padded "quoted" ', "Title, with comma", 1811, 1),
            (2, "é.txt", None, "", None, 9),
            (3, "plain.txt", "Ann", "Line\nbreak", 2091, None),
        ],
        MANIFEST_SCHEMA,
    )
    path = os.path.join(scratch, "manifest")
    manifest.coalesce(1).write.csv(
        path, header=True, quote='"', escape='"',
        ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False,
    )
    got = files.read_manifest_csv(spark, path)
    assert rows(got, *MANIFEST_SCHEMA.fieldNames()) == rows(manifest, *MANIFEST_SCHEMA.fieldNames())


def test_manifest_csv_rejects_bad_number(spark, scratch):
    path = os.path.join(scratch, "bad.csv")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("ord,file,author,title,year,gender\n1,a.txt,A,T,eighteen,1\n")
    with pytest.raises(Exception):
        files.read_manifest_csv(spark, path).collect()


def test_weighted_tsv(spark, scratch):
    path = os.path.join(scratch, "afinn.tsv")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("good\t3\n  two words \t -2 \nmissing\tNA\n")
    got = rows(files.read_weighted_tsv(spark, path), "word", "value")
    assert got == sorted([("good", 3), ("two words", -2), ("missing", None)], key=lambda r: r[0])
    bad = os.path.join(scratch, "bad.tsv")
    with open(bad, "w", encoding="utf-8") as fh:
        fh.write("good\tthree\n")
    with pytest.raises(Exception):
        files.read_weighted_tsv(spark, bad).collect()


def test_lexicon_table_scan_filters_language(spark, sf001):
    emotion = Inputs(spark, sf001).lexicons.emotion
    english = files.lexicon_table_scan(emotion, "english")
    assert english.where("lang != 'english'").count() == 0
    assert files.lexicon_table_scan(emotion, None).count() == emotion.count()
    assert files.lexicon_table_scan(emotion, "klingon").count() == 0


def test_token_store_round_trip_and_pruned_read(spark, sf001, scratch):
    i = Inputs(spark, sf001)
    path = os.path.join(scratch, "tokens")
    stores.write_token_store(i.tokens, path)
    stores.write_token_store(i.tokens, path)
    back = stores.read_token_store(spark, path)
    assert rows(back, "doc_id", "pos", "word") == rows(i.tokens, "doc_id", "pos", "word")
    some = stores.read_token_store(spark, path, [1, 3, None, 10**9])
    assert rows(some, "doc_id", "pos", "word") == rows(i.tokens.where("doc_id in (1, 3)"), "doc_id", "pos", "word")
    plan = some._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in plan and "doc_id" in plan


def test_catalog_and_bundle_round_trip(spark, sf001, scratch):
    i = Inputs(spark, sf001)
    stores.write_catalog(i.catalog, os.path.join(scratch, "catalog"))
    back = stores.read_catalog(spark, os.path.join(scratch, "catalog"))
    assert [(f.name, f.dataType) for f in back.schema] == [(f.name, f.dataType) for f in i.catalog.schema]
    assert rows(back, *back.columns) == rows(i.catalog, *back.columns)
    bundle = lexicon_bundle(i.lexicons)
    stores.write_lexicon_bundle(bundle, os.path.join(scratch, "bundle"))
    for name in ("bing", "afinn", "nrc"):
        one = stores.read_lexicon_bundle(spark, os.path.join(scratch, "bundle"), name)
        want = bundle.where(F.col("lexicon") == name)
        assert rows(one, *one.columns) == rows(want, *one.columns)


def test_token_table_merge_handles_late_and_repeated_lines(spark, scratch):
    docs = {
        "a.txt": "one two\nthree four five\nsix\nseven eight",
        "b.txt": "alpha beta\ngamma",
        "c.txt": "solo line",
    }
    lines = lines_df(spark, docs)
    catalog = manifest_df(spark, ["a.txt", "b.txt", "c.txt", "a.txt"])
    from lexiscope.operators.catalog import catalog_labels

    catalog = catalog_labels(catalog)
    table = TokenTable(spark, os.path.join(scratch, "table"))
    table.merge(lines.where("line_no % 2 = 0"))
    table.merge(lines.where("line_no % 2 = 1"))
    table.merge(lines.where("file = 'a.txt'"))
    want = rows(token_positions(catalog, lines), "doc_id", "pos", "word")
    assert rows(table.tokens(catalog), "doc_id", "pos", "word") == want
    stored = rows(table.file_tokens(), "file", "pos", "word")
    assert table.merge(lines) == 2  # the same lines again make no version
    assert rows(table.file_tokens(), "file", "pos", "word") == stored


def test_merge_writes_new_words_once(spark, scratch, monkeypatch):
    kept = []
    monkeypatch.setattr(merge, "stored", lambda df, name: kept.append(df.columns) or stores.stored(df, name))
    lines = lines_df(spark, {"a.txt": "one two\n12 34\nthree", "b.txt": "5\n6"})
    table = TokenTable(spark, os.path.join(scratch, "table"))
    table.merge(lines.where("line_no = 1").union(lines.where("line_no = 1")))
    assert table.merge(lines) == 2
    assert rows(table.file_tokens(), "file", "pos", "word") == [
        ("a.txt", 0, "one"), ("a.txt", 1, "two"), ("a.txt", 2, "three")
    ]
    assert not any({"words", "text"} & set(columns) for columns in kept)
