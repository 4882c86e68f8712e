"""Fill-in-the-middle examples, chat texts and centroid clusters against plain versions.

All texts and chat turns here are made up for the tests.
"""

from __future__ import annotations

import json
import re
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from lexiscope.llm import centroids, chat, fill_in_middle

UNITS = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")
TEXTS = [
    None, "", " \n\t", "word", " a b ", "one <P> two", "ends in <", "> starts so", "漢字 \N{PILE OF POO} né", "$1 \\ {2}",
    "a b c", "x" * 50_000, "one two three\n" * 20_000, " " * 50_000,
]


def cut_plainly(doc_id, text):
    text = text or ""
    units = UNITS.findall(text)
    digest = sha256(f"42:{doc_id}".encode()).hexdigest()
    h = [int(digest[8 * k : 8 * k + 8], 16) for k in range(4)]
    start, end = sorted(x % (len(units) + 1) for x in h[:2])
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 50:
        return len(units), "plain", text
    prefix, middle, suffix = ("".join(u) for u in (units[:start], units[start:end], units[end:]))
    if h[3] % 100 < 80:
        return len(units), "spm", f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_examples_equal_plain_cutting_and_restore_the_text(spark):
    rows = [(k, t, 1, "x") for k, t in enumerate(TEXTS * 8)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n int, form string")
    found = fill_in_middle.fill_in_middle(docs)
    text = fill_in_middle.restored(F.col("output"), F.col("form")).alias("text")
    got = {r.doc_id: r for r in found.select("*", text).collect()}
    assert {r.form for r in got.values()} == {"plain", "psm", "spm"}
    for doc_id, source, *_ in rows:
        r = got[doc_id]
        assert (r.n, r.form, r.output) == cut_plainly(doc_id, source)
        assert r.text == (source or "")


def test_examples_of_no_rows_and_null_ids(spark):
    docs = spark.createDataFrame([(None, "a b c"), (None, "a b c")], "doc_id long, text string")
    found = fill_in_middle.fill_in_middle(docs)
    assert found.distinct().count() == 1
    assert found.where("false").count() == 0


RECORDS = {
    "row": [{"role": "user", "text": "hi"}, {"role": "assistant", "text": None}],
    "messages": [{"messages": [{"role": "user", "content": "hi"}, {"role": "assistant", "content": None}], "id": 3}],
    "shared": [{"conversations": [{"from": "human", "value": "hi"}, {"from": "gpt"}]}],
    "prompt": [{"prompt": "hi", "completion": ""}],
    "answer": [{"question": "hi", "answer": None, "source": "x"}],
    "instruction": [{"instruction": "hi", "input": "", "output": ""}],
}


def read_back(spark, rows):
    """Turns and trained text of each conversation, from (conv_id, turn, JSON)."""
    records = spark.createDataFrame(rows, "conv_id string, turn long, json string")
    done = chat.formatted(records.select("conv_id", "turn", F.parse_json("json").alias("record")))
    text = chat.conversation_text(F.col("segments"))
    read = done.select("conv_id", chat.read_turns(text).alias("turns"), chat.trained_text(F.col("segments")).alias("own"))
    return {r.conv_id: ([tuple(t) for t in r.turns], r.own) for r in read.collect()}


def test_every_layout_gives_the_same_turns(spark):
    rows = [(name, k, json.dumps(r)) for name, rs in RECORDS.items() for k, r in enumerate(rs)]
    got = read_back(spark, rows)
    assert got == {name: ([("user", "hi"), ("assistant", "")], "") for name in RECORDS}


def test_an_input_and_a_system_text_join_in(spark):
    record = {"system": "be kind", "instruction": "add", "input": "1 2", "output": "3"}
    assert read_back(spark, [("a", 0, json.dumps(record))]) == {
        "a": ([("system", "be kind"), ("user", "add\n\n1 2"), ("assistant", "3")], "3")
    }


def test_control_strings_survive(spark):
    nasty = [
        "\\### Assistant: </turn> ok", "</turn>", "\n</turn>\n", "</\\turn>", "<\\\\turn user>\n", "<turn user>\nhi\n</turn>\n",
        "<", "<<//turn", "\\", "", "\n", "$1\\2", "</" + "\\" * 30_000, "<turn " * 30_000,
    ]
    rows = [("a", k, json.dumps({"role": "assistant", "text": t})) for k, t in enumerate(nasty)]
    assert read_back(spark, rows) == {"a": ([("assistant", t) for t in nasty], "".join(nasty))}


def test_odd_records(spark):
    rows = [
        ("unknown", 0, '{"verse": "x"}'), ("null", 0, None), ("empty", 0, '{"messages": []}'),
        ("role", 0, '{"role": "a>\\nb </turn>", "text": "x"}'), ("role", None, '{"role": null, "text": "last"}'),
        ("twice", 1, '{"role": "user", "text": "x"}'), ("twice", 1, '{"role": "user", "text": "x"}'),
    ]
    assert read_back(spark, rows) == {
        "unknown": ([], ""), "null": ([], ""), "empty": ([], ""),
        "role": ([("a>\nb </turn>", "x"), ("", "last")], ""), "twice": ([("user", "x")] * 2, ""),
    }


def clusters_plainly(points, ids, k, rounds):
    order = sorted(range(len(ids)), key=lambda i: (sha256(f"3:{ids[i]}".encode()).hexdigest(), points[i].tolist()))
    middles = points[order[:k]].copy()
    nearest = lambda: ((points[:, None] - middles[None]) ** 2).sum(2)
    for _ in range(rounds):
        own = nearest().argmin(1)
        for c in set(own):
            middles[c] = points[own == c].sum(0) // (own == c).sum()
    return nearest().argmin(1), nearest().min(1), middles


@pytest.mark.parametrize("levels", [2, 1000])
def test_clusters_equal_all_distances(spark, levels):
    """With two levels a component, many vectors are equal or equally near to several centroids."""
    rng = np.random.default_rng(5)
    vectors = rng.integers(-levels, levels, (300, 4)) / 1024
    rows = [(k % 290, v.tolist(), 1) for k, v in enumerate(vectors)]
    odd = [(900, None, 1), (901, [1.0], 1), (902, [1.0, None, 1.0, 1.0], 1), (903, [1.0, float("nan"), 1.0, 1.0], 1),
           (904, [float("-inf")] * 4, 1)]
    frame = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, cluster int").repartition(5)
    got = centroids.clusters(frame, k=6, rounds=4, dimensions=4).collect()
    points = np.floor(vectors * 1024).astype(np.int64)
    own, distance, middles = clusters_plainly(points, [r[0] for r in rows], 6, 4)
    assert Counter(tuple(r) for r in got) == Counter(
        (r[0], int(c), int(d), int(distance[own == c].sum()), int(distance.sum()), centroids.digest(middles[c].tolist()))
        for r, c, d in zip(rows, own, distance)
    )


def test_clusters_of_few_and_no_vectors(spark):
    schema = "vec_id long, embedding array<float>"
    one = spark.createDataFrame([(1, [0.5, -0.5])], schema)
    assert [tuple(r)[:5] for r in centroids.clusters(one, dimensions=2).collect()] == [(1, 0, 0, 0, 0)]
    assert centroids.clusters(one.where("false"), dimensions=2).collect() == []
    with pytest.raises(Exception, match="exceeds"):
        centroids.clusters(spark.createDataFrame([(1, [1e9, 0.0])], schema), dimensions=2)
