"""Near names against all pairs, and intervals against plain drawing.

Names, authors and shares are made up for the tests.
"""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from lexiscope.jobs.stores import lost_book_recovery
from lexiscope.operators.emotions import emotion_gap_by_gender
from lexiscope.operators.names import nearest_names
from lexiscope.operators.tokens import file_token_counts
from lexiscope.plans import bootstrap
from lexiscope.plans.merge import TokenTable
from lexiscope.sources.tables import Tables
from tests.helpers import rows


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, start=1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, start=1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def nearest_plainly(asked, known, edits):
    best = ((a, *min((distance(a, k), k) for k in known)) for a in asked)
    return sorted((a, k, d) for a, d, k in best if d <= edits)


@pytest.mark.parametrize("edits", [0, 1, 2])
def test_near_names_equal_comparing_all_pairs(spark, edits):
    rng = random.Random(edits)
    word = lambda n: "".join(rng.choice("abé𝕏") for _ in range(n))
    asked = {word(rng.randrange(12)) for _ in range(120)} | {"", "a"}
    known = {word(rng.randrange(12)) for _ in range(120)} | {"b", "ab"}
    frame = lambda names: spark.createDataFrame([(n,) for n in names], "name string")
    found = nearest_names(frame(asked), frame([*known, "ab"]), edits)
    assert rows(found, "name", "nearest", "edits") == nearest_plainly(asked, known, edits)


def test_lost_books_join_the_token_table(spark, sf0001, scratch):
    tables = Tables(spark, sf0001)
    delivered = {r.file for r in tables.corpus_lines.select("file").distinct().collect()}
    listed = [r.file for r in tables.manifest.orderBy("ord").collect()]
    counts = dict(rows(file_token_counts(tables.corpus_lines), "file", "n_tokens"))
    near = {a: (k, d) for a, k, d in nearest_plainly(set(listed) - delivered, delivered - set(listed), 2)}
    want = []
    for doc_id, file in enumerate(listed, start=1):
        if file not in delivered:
            name, edits = near.get(file, (None, None))
            want.append((doc_id, file, name, edits, counts.get(name, 0) if name else None))
    got = lost_book_recovery(spark, sf0001, scratch + "/table")
    assert sorted(map(tuple, got.collect())) == want
    stored = TokenTable(spark, scratch + "/table").file_tokens().groupBy("file").count()
    for _, file, name, _, n_tokens in want:
        assert stored.where(F.col("file") == file).select("count").collect() == ([(n_tokens,)] if n_tokens else [])


def test_draws_add_up_and_repeat():
    drawn = lambda: np.hstack([bootstrap.cluster_draws(10, b, 300, 7, block_clusters=4) for b in range(3)])
    times = drawn()
    assert times.shape == (300, 10) and (times.sum(1) == 10).all()
    assert (times == drawn()).all()
    assert abs(times.mean(0) - 1).max() < 0.25


def gap_tables(spark, authors):
    """Shares of joy and fear, and a catalog; author k wrote k % 4 + 1 documents, some have no author."""
    rng = np.random.default_rng(3)
    shares, catalog = [], []
    for label, n, joy in (("female", authors, 0.5), ("male", authors // 2, 0.3)):
        for k in range(n):
            own = float(np.clip(rng.normal(joy, 0.1), 0, 1))
            for _ in range(k % 4 + 1):
                doc = len(catalog)
                catalog.append((doc, f"{label} {k}" if k % 5 else None, label))
                shares += [(doc, "joy", 1, own), (doc, "fear", 1, 1 - own)]
    catalog.append((len(catalog), "unknown", None))
    return (
        spark.createDataFrame(shares, "doc_id long, emotion string, n long, share double"),
        spark.createDataFrame(catalog, "doc_id long, author string, gender_label string"),
    )


def drawn_plainly(shares, catalog, draws=4000):
    joy = {r.doc_id: r.share for r in shares.where("emotion = 'joy'").collect()}
    rng, sides = np.random.default_rng(11), {}
    for r in catalog.where("gender_label is not null").collect():
        sides.setdefault(r.gender_label, {}).setdefault(r.author or r.doc_id, []).append(joy[r.doc_id])
    means = {}
    for side, own in sides.items():
        sums, sizes = (np.array([f(v) for v in own.values()]) for f in (sum, len))
        picks = rng.integers(len(own), size=(draws, len(own)))
        means[side] = sums[picks].sum(1) / sizes[picks].sum(1)
    return np.quantile(means["female"] - means["male"], [0.025, 0.975])


@pytest.mark.parametrize("authors", [6, bootstrap.BLOCK_CLUSTERS + 40])
def test_intervals_equal_plain_drawing_in_any_order(spark, authors):
    shares, catalog = gap_tables(spark, authors)
    found = {r.emotion: r for r in emotion_gap_by_gender(shares, catalog).collect()}
    low, high = drawn_plainly(shares, catalog)
    assert found["joy"].low == pytest.approx(low, abs=(high - low) / 10)
    assert found["joy"].high == pytest.approx(high, abs=(high - low) / 10)
    assert found["fear"].gap == pytest.approx(-found["joy"].gap)
    assert len(found) == 8 and found["anger"].gap == found["anger"].low == 0
    other = emotion_gap_by_gender(shares.orderBy(F.rand(1)).repartition(7), catalog.orderBy(F.rand(2)))
    assert {r.emotion: r for r in other.collect()} == found


def test_a_gender_without_documents_has_no_figures(spark):
    shares, catalog = gap_tables(spark, 6)
    alone = emotion_gap_by_gender(shares, catalog.where("gender_label = 'male'")).collect()
    assert all(r.female_share is None and r.gap is None and r.low is None for r in alone)
    assert all(r.male_share is not None for r in alone)
    none = emotion_gap_by_gender(shares, catalog.where("false")).collect()
    assert len(none) == 8 and all(r.male_share is None for r in none)
