"""The course of a text in a hundred equal steps: its turning points, and how well two courses match.

A curve holds the sum of scores in each percent of a text.  However long the
text, it has 100 values, so each task works on whole curves.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexiscope.plans.joins import small_side

STEPS = 100
# Sums of squares that differ by less than this share count as equal.
SAME = 1e-9


def score_curves(numbered: DataFrame, lexicon: DataFrame, key: str = "file", by: tuple[str, ...] = ()) -> DataFrame:
    """(``key``, curve) for each text with kept tokens; steps without scores are 0.

    ``numbered`` is (``key``, offset, words, ...) and is read twice; ``lexicon``
    is (word, score) and may have more columns, named in ``by``, to match.  A
    text without any scored word has a null curve.
    """
    sizes = numbered.groupBy(key).agg(F.max(F.col("offset") + F.size("words")).alias("n")).where("n > 0")
    summed = lexicon.groupBy(*by, "word").agg(F.sum("score").alias("score"))
    step = F.expr(f"((offset + i) * {STEPS}) div n").cast("int")
    sums = (
        numbered.select(key, *by, "offset", F.posexplode("words").alias("i", "word"))
        .join(small_side(summed), [*by, "word"])
        .join(small_side(sizes), key)
        .groupBy(key, step.alias("step"))
        .agg(F.sum("score").cast("long").alias("score"))
    )
    entries = sums.groupBy(key).agg(F.map_from_entries(F.collect_list(F.struct("step", "score"))).alias("scores"))
    curve = F.transform(
        F.sequence(F.lit(0), F.lit(STEPS - 1)),
        lambda s: F.coalesce(F.try_element_at("scores", s), F.lit(0).cast("long")),
    )
    return sizes.select(key).join(entries, key, "left").select(
        key, F.when(F.col("scores").isNotNull(), curve).alias("curve")
    )


def best_division(values: np.ndarray, parts: int, shortest: int) -> list[int]:
    """First steps of the ``parts`` stretches whose values lie closest to their means.

    No stretch is shorter than ``shortest``.  Among equally good divisions, the
    one whose second part starts first counts, then the third, and so on.
    """
    n = len(values)
    values = [int(v) for v in values]
    sums, squares = np.cumsum([0, *values], dtype=float), np.cumsum([0, *(v * v for v in values)], dtype=float)
    start, end = np.arange(n + 1)[:, None], np.arange(n + 1)[None]
    length = np.maximum(end - start, 1)
    total = sums[None] - sums[:, None]
    # Whole numbers up to the last division, so that an even stretch costs exactly nothing.
    cost = ((squares[None] - squares[:, None]) * length - total**2) / length
    cost[end - start < shortest] = np.inf
    # rest[k][a]: least cost of cutting everything from step a on into k parts.
    rest = [np.where(np.arange(n + 1) == n, 0.0, np.inf)]
    for _ in range(parts):
        rest.append((cost + rest[-1][None]).min(1))
    limit = rest[parts][0] * (1 + SAME)
    firsts, spent = [0], 0.0
    for left in range(parts - 1, 0, -1):
        whole = spent + cost[firsts[-1]] + rest[left]
        cut = int(np.flatnonzero(whole <= limit)[0])
        spent += cost[firsts[-1], cut]
        firsts.append(cut)
    return firsts


def turning_points(curves: DataFrame, parts: int = 4, shortest: int = 10) -> DataFrame:
    """(doc_id, part, first_percent, last_percent, mean_score) from (doc_id, curve); null curves give no row."""
    if parts < 1 or parts * shortest > STEPS:
        raise ValueError(f"{parts} parts of at least {shortest} steps do not fit into {STEPS}")

    def divide(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = []
            for doc_id, curve in zip(frame.doc_id, frame.curve):
                firsts = best_division(curve, parts, shortest)
                for part, (a, b) in enumerate(zip(firsts, [*firsts[1:], STEPS]), start=1):
                    rows.append((doc_id, part, a, b - 1, float(np.mean(curve[a:b]))))
            yield pd.DataFrame(rows, columns=["doc_id", "part", "first_percent", "last_percent", "mean_score"])

    return curves.where("curve is not null").select("doc_id", "curve").mapInPandas(
        divide, "doc_id long, part int, first_percent int, last_percent int, mean_score double"
    )


def standardized(curves: np.ndarray) -> np.ndarray:
    """Rows minus their mean, divided by their standard deviation; NaN for constant rows."""
    centred = curves - curves.mean(1, keepdims=True)
    spread = np.where((curves == curves[:, :1]).all(1), np.nan, centred.std(1))
    return centred / spread[:, None]


def warped_distance(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each pair of rows, the least sum of differences along a path that may stretch either.

    All pairs advance together, one cell of the table at a time.
    """
    n = a.shape[1]
    above = np.full((n, len(a)), np.inf)
    for i in range(n):
        gaps = np.abs(a[:, i, None] - b).T
        row = np.empty_like(above)
        for j in range(n):
            least = above[j]
            if j:
                least = np.minimum(np.minimum(least, above[j - 1]), row[j - 1])
            row[j] = gaps[j] if i == j == 0 else gaps[j] + least
        above = row
    return above[-1]


def aligned_curves(pairs: DataFrame) -> DataFrame:
    """(edition_id, doc_id, straight, aligned) from (edition_id, doc_id, own, original), two curves a row.

    ``straight`` compares the curves step by step, ``aligned`` after the best
    stretching.  Both are null if a curve is null or constant.
    """

    def compare(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        none = np.zeros(STEPS)
        for frame in frames:
            a, b = (
                standardized(np.stack([none if c is None else c for c in frame[side]]).astype(float))
                for side in ("own", "original")
            )
            known = np.isfinite(a[:, 0] + b[:, 0])
            straight, aligned = np.full((2, len(frame)), np.nan)
            straight[known] = np.abs(a[known] - b[known]).sum(1)
            aligned[known] = np.minimum(warped_distance(a[known], b[known]), straight[known])
            yield frame[["edition_id", "doc_id"]].assign(straight=straight, aligned=aligned)

    found = pairs.mapInPandas(compare, "edition_id long, doc_id long, straight double, aligned double")
    return found.select("edition_id", "doc_id", *(F.nanvl(c, F.lit(None)).alias(c) for c in ("straight", "aligned")))
