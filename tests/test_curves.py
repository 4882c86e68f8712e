"""Turning points and aligned courses against plain versions."""

from __future__ import annotations

import itertools
import math
import random

import numpy as np
import pytest

from lexiscope.jobs.corpus_sql import DUCKDB_WORD_PATTERN, with_corpus
from lexiscope.jobs.curves import translation_arc_alignment
from lexiscope.operators import curves
from tests.oracle import duck


def divisions(n, parts, shortest):
    for cuts in itertools.combinations(range(1, n), parts - 1):
        ends = [0, *cuts, n]
        if all(b - a >= shortest for a, b in zip(ends, ends[1:])):
            yield ends


def uneven(values, ends):
    return sum(sum((v - np.mean(values[a:b])) ** 2 for v in values[a:b]) for a, b in zip(ends, ends[1:]))


@pytest.mark.parametrize("parts", [1, 2, 3, 4])
def test_divisions_equal_trying_all(parts):
    """Few levels make many equally good divisions; the earliest cuts count."""
    rng = random.Random(parts)
    for levels in (1, 2, 50):
        for _ in range(8):
            values = [rng.randrange(-levels, levels) for _ in range(14)]
            tried = [(uneven(values, ends), ends) for ends in divisions(14, parts, 3)]
            least = min(tried)[0]
            want = min(ends for cost, ends in tried if cost <= least + 1e-9)
            assert curves.best_division(np.array(values), parts, 3) == want[:-1]


def test_planted_shifts_are_found(spark):
    moods = [5] * 20 + [-3] * 30 + [9] * 15 + [0] * 35
    rows = [(1, [m + k % 2 for k, m in enumerate(moods)]), (2, None)]
    found = curves.turning_points(spark.createDataFrame(rows, "doc_id long, curve array<long>")).collect()
    assert [(r.doc_id, r.part, r.first_percent) for r in found] == [(1, 1, 0), (1, 2, 20), (1, 3, 50), (1, 4, 65)]
    with pytest.raises(ValueError):
        curves.turning_points(spark.createDataFrame(rows, "doc_id long, curve array<long>"), parts=11)


def warped_plainly(a, b):
    cost = {}
    for i, j in itertools.product(range(len(a)), range(len(b))):
        before = [cost[p] for p in ((i - 1, j), (i, j - 1), (i - 1, j - 1)) if p in cost]
        cost[i, j] = abs(a[i] - b[j]) + min(before, default=0)
    return cost[len(a) - 1, len(b) - 1]


def test_warped_distances_equal_plain_ones():
    a, b = np.random.default_rng(1).normal(size=(2, 6, 12))
    want = [warped_plainly(x, y) for x, y in zip(a, b)]
    assert curves.warped_distance(a, b) == pytest.approx(want)


def test_a_stretched_course_aligns(spark):
    own = [math.floor(20 * math.sin(k / 9)) for k in range(100)]
    late = [own[max(0, k - 6)] for k in range(100)]
    rows = [(1, 1, own, late), (2, 1, own, own), (3, 1, own, [4] * 100), (4, 1, None, own)]
    pairs = spark.createDataFrame(rows, "edition_id long, doc_id long, own array<long>, original array<long>")
    found = {r.edition_id: (r.straight, r.aligned) for r in curves.aligned_curves(pairs).collect()}
    assert found[1][1] < found[1][0] / 3
    assert found[2] == (0.0, 0.0)
    assert found[3] == found[4] == (None, None)


CURVES_SQL = with_corpus(
    """
, polar AS (
  SELECT DISTINCT lang, word, CASE sentiment WHEN 'positive' THEN 1 ELSE -1 END AS score
  FROM emotion_lexicon WHERE value > 0 AND sentiment IN ('positive', 'negative')
), placed AS (
  SELECT e.edition_id, e.lang, min(c.doc_id) AS doc_id FROM editions e JOIN catalog c USING (file)
  WHERE e.lang IN (SELECT lang FROM emotion_lexicon WHERE value > 0) GROUP BY 1, 2
), words AS (
  SELECT edition_id, list_filter(regexp_extract_all(lower(text), '""" + DUCKDB_WORD_PATTERN + """'),
         lambda w: regexp_matches(w, '[a-z]')) AS ws, line_no
  FROM (SELECT DISTINCT * FROM edition_lines)
), all_words AS (SELECT edition_id, flatten(list(ws ORDER BY line_no)) AS ws FROM words GROUP BY 1),
own AS (
  SELECT edition_id, (generate_subscripts(ws, 1) - 1) * 100 // len(ws) AS p, unnest(ws) AS word FROM all_words
), texts AS (
  SELECT 'own' AS side, p.edition_id, p.doc_id, o.p, l.score FROM placed p JOIN own o USING (edition_id)
  JOIN polar l ON l.lang = p.lang AND l.word = o.word
  UNION ALL
  SELECT 'original', p.edition_id, p.doc_id, t.pos * 100 // c.n_tokens, l.score FROM placed p JOIN tokens t USING (doc_id)
  JOIN token_counts c USING (doc_id) JOIN polar l ON l.lang = 'english' AND l.word = t.word
)
SELECT edition_id, doc_id, side, p, sum(score) AS s FROM texts GROUP BY ALL
UNION ALL SELECT edition_id, doc_id, side, 0, 0 FROM placed, (VALUES ('own'), ('original')) v(side)
"""
)


def test_translations_against_plain_curves(spark, sf0001):
    sums = {}
    for edition, doc, side, p, s in duck(sf0001).sql(CURVES_SQL).fetchall():
        sums.setdefault((edition, doc), {}).setdefault(side, np.zeros(100))[int(p)] += float(s)
    want = {}
    for key, sides in sums.items():
        a, b = sides["own"], sides["original"]
        want[key] = (None, None)
        if a.std() and b.std():
            a, b = ((c - c.mean()) / c.std() for c in (a, b))
            want[key] = pytest.approx((np.abs(a - b).sum(), warped_plainly(a, b)))
    got = {(r.edition_id, r.doc_id): (r.straight, r.aligned) for r in translation_arc_alignment(spark, sf0001).collect()}
    assert got == want
