"""Exact similar-document search against a brute force over every pair."""

from __future__ import annotations

import math
import random

import numpy as np

from lexiscope.functions.text import EMOTIONS
from lexiscope.plans.similarity import cells_of, similar_documents, space_tree


def brute_force(vectors: dict[int, list[float]], k: int):
    out = []
    for a, va in vectors.items():
        na = math.sqrt(sum(x * x for x in va))
        scored = []
        for b, vb in vectors.items():
            if a == b:
                continue
            dot = 0.0
            for x, y in zip(va, vb):
                dot += x * y
            nb = math.sqrt(sum(y * y for y in vb))
            scored.append((-round(dot / (na * nb), 12), b))
        scored.sort()
        out += [(a, b, round(-s, 9), r + 1) for r, (s, b) in enumerate(scored[:k])]
    return sorted(out)


def test_matches_brute_force_with_copies_and_ties(spark):
    # Emotion profiles made up for the test.
    rnd = random.Random(9)
    vectors = {}
    doc = 1
    for _ in range(120):  # one profile shared by many documents
        vectors[doc] = [3.0, 1.0, 0.0, 0.0, 2.0, 0.0, 0.0, 1.0]
        doc += 1
    base = [5.0, 2.0, 1.0, 0.0, 0.0, 4.0, 0.0, 3.0]
    for p in range(40):  # permutations and multiples of one profile
        v = base[:]
        rnd.shuffle(v)
        vectors[doc] = [x * (1 + p % 3) for x in v]
        doc += 1
    for _ in range(300):  # a spread of random profiles, some with one emotion only
        v = [float(rnd.randint(0, 6)) if rnd.random() < 0.6 else 0.0 for _ in EMOTIONS]
        if sum(v) == 0:
            v[rnd.randrange(8)] = 1.0
        vectors[doc] = v
        doc += 1
    rows = [(d, e, int(n)) for d, v in vectors.items() for e, n in zip(EMOTIONS, v) if n > 0]
    profile = spark.createDataFrame(rows, "doc_id long, emotion string, n long")
    want = brute_force(vectors, 5)
    for cell_size in (2, 10_000):
        got = similar_documents(profile, k=5, cell_size=cell_size).collect()
        assert sorted((r.doc_id, r.other_doc_id, round(r.similarity, 9), r.rank) for r in got) == want


def test_points_fall_into_small_cells():
    points = np.random.default_rng(1).random((3000, 8))
    points[:1000] = points[0]  # copies cannot be told apart and share a cell
    sizes = np.unique(cells_of(space_tree(points, 20), points), return_counts=True)[1]
    assert sorted(sizes)[-1] >= 1000 and sorted(sizes)[-2] <= 20


def test_fewer_documents_than_k(spark):
    profile = spark.createDataFrame(
        [(1, "joy", 2), (2, "joy", 1), (2, "fear", 1), (3, "anger", 4)],
        "doc_id long, emotion string, n long",
    )
    got = sorted((r.doc_id, r.other_doc_id, r.rank) for r in similar_documents(profile, k=5).collect())
    assert [g for g in got if g[0] == 1] == [(1, 2, 1), (1, 3, 2)]
    assert len(got) == 6


def test_copies_have_similarity_one(spark):
    # Profiles made up for the test: 2 and 3 are copies, 4 is a multiple of them.
    profile = spark.createDataFrame(
        [(2, "joy", 3), (2, "fear", 7), (3, "joy", 3), (3, "fear", 7), (4, "joy", 6), (4, "fear", 14)],
        "doc_id long, emotion string, n long",
    )
    got = {(r.doc_id, r.other_doc_id): r.similarity for r in similar_documents(profile, k=2).collect()}
    assert got[(2, 3)] == 1.0 and got[(3, 2)] == 1.0 and got[(2, 4)] == 1.0
