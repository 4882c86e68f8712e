"""Nearest neighbours by cosine with an inverted multi-index.

Vectors are scaled to length one and cut into two halves, each quantised to its
own set of centroids; a pair of centroids is a cell.  A query visits cells in
the order of the summed distances of its halves, found with a heap, until the
cells hold a given share of all vectors, and of all distinct directions too: a cell
full of copies says little about the other vectors.  Everything in the visited cells is
ranked by the exact cosine of the original vectors.
"""

from __future__ import annotations

import math
from collections.abc import Iterable
from heapq import heappop, heappush

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from lexiscope.llm.texts import spread
from lexiscope.sources.stores import stored

CENTROIDS = 64
# Expected number of vectors that the centroids are fitted on.
TRAINING_VECTORS = 10_000
# Share of all vectors, and of all distinct directions, that the visited cells hold, and the fewest visited.
VISITED_SHARE = 0.45
VISITED_LEAST = 1000
# Vectors and queries that meet in one task.
ENTRIES_PER_TASK = 20_000
QUERIES_PER_TASK = 2_000


def squared_distances(rows: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return (rows**2).sum(1)[:, None] + (centres**2).sum(1) - 2 * rows @ centres.T


def centroids(rows: np.ndarray, count: int, rounds: int = 20) -> np.ndarray:
    """Plain k-means; an empty group starts again from a random row."""
    draw = np.random.default_rng(11)
    centres = rows[draw.choice(len(rows), min(count, len(rows)), replace=False)]
    for _ in range(rounds):
        own = squared_distances(rows, centres).argmin(1)
        sums = np.zeros_like(centres)
        np.add.at(sums, own, rows)
        sizes = np.bincount(own, minlength=len(centres))
        empty = sizes == 0
        centres = sums / np.maximum(sizes, 1)[:, None]
        centres[empty] = rows[draw.integers(len(rows), size=empty.sum())]
    return centres


def visited_cells(
    first: np.ndarray, second: np.ndarray, sizes: np.ndarray, distinct: np.ndarray, share: float
) -> dict:
    """Cells by growing summed distance until they hold enough vectors: first -> seconds.

    Enough is ``share`` of all vectors and of the distinct ones, ``VISITED_LEAST`` at least.
    """
    wanted, wanted_kinds = (
        min(n, max(VISITED_LEAST, math.ceil(share * n))) for n in (int(sizes.sum()), int(distinct.sum()))
    )
    a, b = np.argsort(first, kind="stable"), np.argsort(second, kind="stable")
    near_a, near_b = first[a].tolist(), second[b].tolist()
    a, b, sizes, distinct = a.tolist(), b.tolist(), sizes.tolist(), distinct.tolist()
    heap, held, kinds, cells = [(near_a[0] + near_b[0], 0, 0)], 0, 0, {}
    while heap and (held < wanted or kinds < wanted_kinds):
        _, i, j = heappop(heap)
        if size := sizes[a[i]][b[j]]:
            held += size
            kinds += distinct[a[i]][b[j]]
            cells.setdefault(a[i], []).append(b[j])
        if j == 0 and i + 1 < len(a):
            heappush(heap, (near_a[i + 1] + near_b[0], i + 1, 0))
        if j + 1 < len(b):
            heappush(heap, (near_a[i] + near_b[j + 1], i, j + 1))
    return cells


def best_in_block(
    queries: np.ndarray, query_ids: np.ndarray, entries: np.ndarray, entry_ids: np.ndarray,
    allowed: Iterable[np.ndarray], k: int,
) -> list[tuple[int, int, float]]:
    """Up to ``k`` (query id, entry id, cosine) per query, ties to the smaller entry id."""
    entry_norms, found = np.sqrt((entries**2).sum(1)), []
    unit = entries / entry_norms[:, None]
    for q, query_id, may in zip(queries, query_ids, allowed):
        norm = np.sqrt((q**2).sum())
        rough = np.where(may & (entry_ids != query_id), unit @ (q / norm), -np.inf)
        if len(rough) > k:
            # Rounding differs by position: all near the k-th best are ranked anew, one way.
            near = np.flatnonzero(rough >= np.partition(rough, -k)[-k] - 1e-9)
        else:
            near = np.arange(len(rough))
        near = near[rough[near] > -np.inf]
        exact = (entries[near] * q).sum(1) / (entry_norms[near] * norm)
        for at in np.lexsort((entry_ids[near], -exact))[:k]:
            found.append((query_id, entry_ids[near[at]], exact[at]))
    return found


def usable(vectors: DataFrame) -> DataFrame:
    """(vec_id, v) without null, zero or partly null or non-finite vectors, v in double precision."""
    v = F.col("embedding").cast("array<double>")
    bad = F.exists(v, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vectors.where(v.isNotNull() & ~bad & F.exists(v, lambda x: x != 0)).select(
        "vec_id", v.alias("v")
    )


def nearest(
    vectors: DataFrame, is_query: Column, k: int = 5, visited_share: float = VISITED_SHARE
) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` nearest found for each row where ``is_query``.

    ``vectors`` has vec_id and embedding, all of one length.  A row is not its own
    neighbour.  With few vectors every one is compared.  No usable rows give no rows.
    """
    spark, rows = vectors.sparkSession, usable(vectors)
    total = rows.count()
    sample = rows.where(spread(F.col("vec_id"), min(1.0, TRAINING_VECTORS / max(1, total))))
    sample = np.array([r.v for r in sample.orderBy("vec_id").collect()])
    if not len(sample):
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    half = sample.shape[1] // 2
    sample /= np.sqrt((sample**2).sum(1))[:, None]
    firsts, seconds = centroids(sample[:, :half], CENTROIDS), centroids(sample[:, half:], CENTROIDS)

    def directions(frame: pd.DataFrame) -> np.ndarray:
        unit = np.stack(frame.v)
        return unit / np.sqrt((unit**2).sum(1))[:, None]

    def distances(unit: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return squared_distances(unit[:, :half], firsts), squared_distances(unit[:, half:], seconds)

    def quantised(frames):
        for frame in frames:
            if len(frame):
                unit = directions(frame)
                first, second = distances(unit)
                # Rounded, so that copies of another length are the same direction; 0.0 drops signs of zeros.
                prints = [xxhash.xxh64_intdigest(u.tobytes()) for u in unit.round(6) + 0.0]
                yield frame.assign(
                    first=first.argmin(1), second=second.argmin(1),
                    direction=np.array(prints, np.uint64).astype(np.int64),
                )

    index = stored(
        rows.mapInPandas(
            quantised, "vec_id long, v array<double>, first int, second int, direction long"
        ),
        "index",
    )
    sizes, distinct = np.zeros((2, len(firsts), len(seconds)), np.int64)
    copies = index.groupBy("first", "second", "direction").agg(F.count("*").alias("n"))
    held = copies.groupBy("first", "second").agg(F.sum("n").alias("n"), F.count("*").alias("kinds"))
    for r in held.collect():
        sizes[r.first, r.second], distinct[r.first, r.second] = r.n, r.kinds
    # A first centroid with many vectors is dealt to several tasks, and so are many queries.
    parts = np.ceil(sizes.sum(1) / ENTRIES_PER_TASK).astype(int).tolist()
    queries = rows.where(is_query)
    blocks = max(1, math.ceil(queries.count() / QUERIES_PER_TASK))

    def visits(frames):
        for frame in frames:
            if not len(frame):
                continue
            found = []
            for query_id, v, first, second in zip(frame.vec_id, frame.v, *distances(directions(frame))):
                for cell, others in visited_cells(first, second, sizes, distinct, visited_share).items():
                    found += [(query_id, v, cell, part, others) for part in range(parts[cell])]
            yield pd.DataFrame(found, columns=["query_id", "q", "first", "part", "seconds"])

    asked = queries.mapInPandas(
        visits, "query_id long, q array<double>, first int, part int, seconds array<int>"
    ).withColumn("block", F.pmod(F.xxhash64("query_id"), F.lit(blocks)).cast("int"))
    held = index.drop("direction").withColumn(
        "part", F.pmod(F.xxhash64("vec_id"), F.array(*map(F.lit, parts))[F.col("first")]).cast("int")
    ).withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))

    def compare(asked: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(asked) and len(held):
            held = held.sort_values("vec_id")
            member = np.zeros((len(asked), len(seconds)), bool)
            for row, own in enumerate(asked.seconds):
                member[row, own] = True
            found = best_in_block(
                np.stack(asked.q), asked.query_id.to_numpy(), np.stack(held.v), held.vec_id.to_numpy(),
                (m[held.second.to_numpy()] for m in member), k,
            )
        return pd.DataFrame(found, columns=["query_id", "vec_id", "score"])

    keys = ["first", "part", "block"]
    best = asked.groupBy(*keys).cogroup(held.groupBy(*keys)).applyInPandas(
        compare, "query_id long, vec_id long, score double"
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
