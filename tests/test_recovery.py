"""Merges that were stopped half-way, exact readers, and cluster settings."""

from __future__ import annotations

import os

import pytest

from lexiscope.operators.catalog import catalog_lookup
from lexiscope.operators.tokens import BLOCK_LINES
from lexiscope.plans.merge import TokenTable
from lexiscope.session import build_session
from lexiscope.sources.files import read_text_folder, read_weighted_tsv
from lexiscope.sources.tables import CORPUS_LINES_SCHEMA
from lexiscope.sources.versions import Versions
from tests.helpers import lines_df, rows


class Stopped(Exception):
    pass


EARLIER = {"a.txt": "one two", "b.txt": "other"}
LATER = {"a.txt": "one two\nthree", "c.txt": "new"}
BEFORE = [("a.txt", 0, "one"), ("a.txt", 1, "two"), ("b.txt", 0, "other")]
AFTER = [*BEFORE[:2], ("a.txt", 2, "three"), BEFORE[2], ("c.txt", 0, "new")]


@pytest.mark.parametrize("step", ["_write_segment", "_publish", "_write_version"])
@pytest.mark.parametrize("done", [False, True])
def test_a_stopped_merge_leaves_the_old_or_the_new_table(spark, scratch, monkeypatch, step, done):
    """The writer stops right before or right after a step; merging again completes it."""
    table = TokenTable(spark, scratch + "/table")
    assert table.merge(lines_df(spark, EARLIER)) == 1
    whole = getattr(TokenTable, step)

    def stopping(*args):
        if done:
            whole(*args)
        raise Stopped

    with monkeypatch.context() as patch:
        patch.setattr(TokenTable, step, stopping)
        with pytest.raises(Stopped):
            table.merge(lines_df(spark, LATER))
    read = lambda *version: rows(table.file_tokens(*version), "file", "pos", "word")
    assert read() == (AFTER if done and step != "_write_segment" else BEFORE)
    assert table.merge(lines_df(spark, LATER)) == 2
    assert read() == AFTER
    assert read(1) == BEFORE


def test_a_stop_while_publishing_leaves_the_old_version(spark, scratch, monkeypatch):
    table = TokenTable(spark, scratch + "/table")
    table.merge(lines_df(spark, EARLIER))

    class NoRename:
        def rename(self, *args):
            raise Stopped

    with monkeypatch.context() as patch:
        patch.setattr(table.versions, "_context", NoRename())
        with pytest.raises(Stopped):
            table.merge(lines_df(spark, LATER))
    assert table.versions.latest() == 1
    assert rows(table.file_tokens(), "file", "pos", "word") == BEFORE


def test_versions_are_never_replaced_or_made_up(spark, scratch):
    versions = Versions(spark, scratch + "/table")
    assert versions.latest() == 0
    versions.publish(1, {"n": 1})
    with pytest.raises(Exception):
        versions.publish(1, {"n": 2})
    assert versions.facts(1) == {"n": 1}
    for unknown in (0, 2, -1):
        with pytest.raises(ValueError):
            versions.facts(unknown)


def test_late_lines_shift_tokens_and_touch_only_their_block(spark, scratch):
    """Three blocks of one file; the late line falls into the second."""
    far = BLOCK_LINES
    line = lambda no, text: ("a.txt", no, text)
    table = TokenTable(spark, scratch + "/table")
    first = [line(1, "a b"), line(far + 5, "c"), line(2 * far + 1, "d"), line(2 * far + 2, "12")]
    table.merge(spark.createDataFrame(first, CORPUS_LINES_SCHEMA))
    late = [line(far + 2, "x y"), line(1, "a b")]
    assert table.merge(spark.createDataFrame(late, CORPUS_LINES_SCHEMA)) == 2
    words = [r[2] for r in rows(table.file_tokens(), "file", "pos", "word")]
    assert words == ["a", "b", "x", "y", "c", "d"]
    assert rows(table.index(), "block", "changed", "start") == [(0, 1, 0), (1, 2, 2), (2, 1, 5)]
    assert table.merge(spark.createDataFrame(late, CORPUS_LINES_SCHEMA)) == 2
    want = rows(table.file_tokens(), "file", "pos", "word")
    assert table.compact() == 3
    assert table.index().select("segment").distinct().count() == 1
    for version in (2, 3):
        assert rows(table.file_tokens(version), "file", "pos", "word") == want
    assert rows(table.changed_files(1), "file") == [("a.txt",)]
    assert table.changed_files(2).isEmpty()


def test_lexicon_words_keep_quotes_and_na(spark, scratch):
    with open(scratch + "/lexicon.tsv", "w", encoding="utf-8") as file:
        file.write('"q q"\t2\n\u00a0NA\u2003\t\t-1 \n"open\tNA\n')
    found = {r.word: r.value for r in read_weighted_tsv(spark, scratch + "/lexicon.tsv").collect()}
    assert found == {'"q q"': 2, "NA": -1, '"open': None}


def test_a_lexicon_value_that_is_no_number_fails(spark, scratch):
    with open(scratch + "/lexicon.tsv", "w", encoding="utf-8") as file:
        file.write("word\tmany\n")
    with pytest.raises(Exception):
        read_weighted_tsv(spark, scratch + "/lexicon.tsv").collect()


def test_empty_files_count(spark, scratch):
    os.mkdir(scratch + "/texts")
    for name, text in (("empty.txt", ""), ("full.txt", "word\n")):
        with open(f"{scratch}/texts/{name}", "w", encoding="utf-8") as file:
            file.write(text)
    found = read_text_folder(spark, scratch + "/texts")
    assert rows(found, "file", "text") == [("empty.txt", ""), ("full.txt", "word\n")]


def test_lookup_cuts_long_fractions(spark):
    catalog = spark.createDataFrame([(5,), (6,)], "doc_id long")
    assert rows(catalog_lookup(catalog, " 5.9999999999 "), "doc_id") == [(5,)]


def test_a_submitted_partition_number_survives(spark):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "37")
        assert build_session(None).conf.get("spark.sql.shuffle.partitions") == "37"
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
