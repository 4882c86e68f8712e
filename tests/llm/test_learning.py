"""What is learned from labels, against plain versions; held-out labels must not matter.

All texts and labels here are made up for the tests.
"""

from __future__ import annotations

import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from lexiscope.llm import jobs, language, packing, ranking

WORDS = {"aa": "kalo miru tane soki", "bb": "strng wprch dlfft grmpf"}


def folds(k: int, n: int) -> int:
    return zlib.crc32(str(k).encode()) % n


def plain_profile(texts: list[str], length: int) -> list[str]:
    """Most frequent n-grams of one to three letters with "_" for word edges, ties by character codes."""
    counts = Counter()
    for text in texts:
        for word in text.split():
            edged = f"_{word}_"
            counts.update(word)
            counts.update(edged[k : k + 2] for k in range(len(edged) - 1))
            counts.update(edged[k : k + 3] for k in range(len(edged) - 2))
    code = lambda gram: (len(gram), [0 if c == "_" else ord(c) for c in gram])
    return sorted(counts, key=lambda g: (-counts[g], code(g)))[:length]


def test_distance_adds_up_the_ranks_moved(spark):
    draw = random.Random(3)
    rows = [(k, " ".join(draw.choices(w.split(), k=9)), c) for k in range(20) for c, w in WORDS.items()]
    profiles = language.learn_profiles(spark.createDataFrame(rows, "doc_id long, text string, lang string"), length=30)
    plain = {c: plain_profile([t for _, t, own in rows if own == c], 30) for c in WORDS}
    model = language.RankOrder(profiles, 30)
    for text in ("kalo grmpf miru", "tane", "soki strng wprch strng", "zzz"):
        own = plain_profile([text], 30)
        moved = {
            c: sum(abs(p.index(g) - k) if g in p else 30 for k, g in enumerate(own)) for c, p in plain.items()
        }
        best = min(sorted(moved), key=moved.get)
        assert model.identify(text) == (best, pytest.approx(1 - moved[best] / (30 * len(own))))


def test_no_other_weights_lose_less_on_the_pairs():
    draw = np.random.default_rng(8)
    good = draw.random(300) < 0.6
    rows = draw.normal(size=(300, 3)) + good[:, None] * np.array([1, 0, -0.5])
    model = ranking.fit(rows, good)
    x = (rows - model.mean) / model.scale

    def loss(weights):
        apart = (x @ weights)[good][:, None] - (x @ weights)[~good][None]
        return np.log1p(np.exp(-apart)).mean()

    steps = [sign * 0.2 * axis for axis in np.eye(3) for sign in (1, -1)]
    assert all(loss(model.weights) < loss(model.weights + step) for step in steps)


def test_cut_is_taken_from_all_labelled_texts(spark):
    draw = random.Random(2)
    rows = [(k, "#! " * draw.randrange(1, 40) if k % 4 == 0 else " ".join(f"w{j}" for j in range(draw.randrange(5, 60))))
            for k in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = docs.select("doc_id", F.when(F.col("doc_id") % 4 == 0, 0).otherwise(1).alias("quality"))
    model = ranking.learn_strength(docs, labels, training_texts=60)
    strengths = np.sort(model.of(np.array([ranking.features(t) for _, t in rows])))
    assert model.cut == pytest.approx((strengths[99] + strengths[100]) / 2)


def test_held_out_labels_change_nothing(spark, scratch):
    draw = random.Random(6)
    docs, marks = [], []
    for k in range(300):
        lang = draw.choice(sorted(WORDS))
        bad = draw.random() < 0.3
        docs.append((k, " ".join(draw.choices(WORDS[lang].split(), k=20)) + " #!" * 30 * bad, lang))
        marks.append((k, int(not bad)))

    def found(name, other_lang, other_mark):
        tables = {
            "documents": ([(k, t, other_lang(k, c)) for k, t, c in docs], "doc_id long, text string, lang string"),
            "labels": ([(k, other_mark(k, q)) for k, q in marks], "doc_id long, quality int"),
        }
        for table, (rows, schema) in tables.items():
            spark.createDataFrame(rows, schema).write.parquet(f"{scratch}/{name}/{table}.parquet")
        results = [job(spark, f"{scratch}/{name}") for job in (jobs.document_languages, jobs.document_quality_scores)]
        return [sorted(map(tuple, df.collect())) for df in results]

    as_given = found("given", lambda k, c: c, lambda k, q: q)
    changed = found(
        "changed", lambda k, c: "zz" if folds(k, 3) == 1 else c, lambda k, q: 1 - q if folds(k, 5) == 0 else q
    )
    assert as_given == changed
    languages, scores = as_given
    assert [r[1] for r in languages] == [folds(k, 3) == 1 for k in range(300)]
    assert [r[1] for r in scores] == [folds(k, 5) == 0 for k in range(300)]
    assert sum(r[2] == docs[r[0]][2] for r in languages) > 290
    assert sum(r[3] == marks[r[0]][1] for r in scores) > 290


def test_few_more_sequences_than_the_tokens_need():
    lengths = np.random.default_rng(1).integers(1, 1200, 4000)
    needed = -(-lengths.sum() // 2048)
    assert needed <= len(set(packing.best_fit(lengths, packing.Capacities()))) <= 1.02 * needed
