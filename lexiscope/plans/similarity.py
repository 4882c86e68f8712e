"""Exact top-k most similar documents by emotion profile, without all pairs.

Each document with an emotion profile has a vector of its eight emotion
counts; similarity is the cosine of two vectors.  For every document the k
others with the largest similarity are returned, ties broken by the smaller
document id.

Comparing every pair does not scale, and copies (the same file listed twice,
or identical profiles) can make one group of equal vectors very large.  The
plan therefore works on *distinct* vectors:

1. Documents are grouped by their exact count vector.  Each group keeps only
   its k+1 smallest document ids (a ``row_number() <= k+1`` filter, which
   Spark limits within each task before the shuffle), because no document
   needs more partners than that from any one group.
2. Distinct vectors are put in small cells: a k-d tree, built from a bounded
   sample of their directions, halves the space again and again.  Every cell
   then gets the box that holds all of its vectors.
3. Each vector is compared with those in its own cell, which gives a first k-th
   best similarity.
4. Two directions with similarity ``s`` lie ``sqrt(2 - 2 * s)`` apart.  So only
   cells whose box is at least that near can hold a better partner, and the
   vector is compared with all vectors in them.  No other cell can matter.
5. Each document merges the partners of its own group with the cross-group
   answer of its vector.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lexiscope.functions.text import EMOTIONS
from lexiscope.session import checkpoint_root

# Expected number of vectors that the tree is built from, and of vectors in a cell while the sample is large enough.
SAMPLED_VECTORS = 100_000
CELL_VECTORS = 64
# Fewest sampled vectors in a cell.
LEAST_SAMPLED = 8

# Margin against rounding when comparing a distance with a found similarity.
_MARGIN = 1e-9

# A cut of the space as (axis, value, tree below the value, tree from it on); None for a cell.
Tree = tuple[int, float, "Tree", "Tree"] | None


def _dot(a: Column, b: Column) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda s, x: s + x)


# Decimal places kept of each similarity, so that mathematically equal
# values (identical or proportional profiles) tie exactly despite rounding
# noise, and identical profiles get exactly 1.
SIMILARITY_DECIMALS = 12


def cosine(a: Column, b: Column) -> Column:
    """Cosine of two count vectors (arrays of doubles), rounded to 12 decimals."""
    raw = _dot(a, b) / (F.sqrt(_dot(a, a)) * F.sqrt(_dot(b, b)))
    return F.round(raw, SIMILARITY_DECIMALS)


def profile_vectors(profile: DataFrame) -> DataFrame:
    """(doc_id, vec): the eight emotion counts of each document, 0 where absent."""
    wide = profile.groupBy("doc_id").pivot("emotion", EMOTIONS).agg(F.first("n"))
    vec = F.array(*[F.coalesce(F.col(e), F.lit(0)).cast("double") for e in EMOTIONS])
    return wide.select("doc_id", vec.alias("vec"))


def _directions(vectors: pd.Series) -> np.ndarray:
    points = np.array(vectors.tolist(), float).reshape(-1, len(EMOTIONS))
    return points / np.sqrt((points**2).sum(1, keepdims=True))


def space_tree(points: np.ndarray, size: int) -> Tree:
    """Halves ``points`` along the axis where they spread most, until at most ``size`` are left."""
    spread = np.ptp(points, axis=0) if len(points) > size else np.zeros(1)
    if not spread.max():
        return None
    axis = int(spread.argmax())
    values = points[:, axis]
    cut = np.median(values)
    if cut == values.min():
        cut = values[values > cut].min()
    low = values < cut
    return axis, float(cut), space_tree(points[low], size), space_tree(points[~low], size)


def cells_of(tree: Tree, points: np.ndarray) -> np.ndarray:
    """Number of the cell that each point falls into."""
    cells = np.ones(len(points), np.int64)

    def place(part: Tree, rows: np.ndarray) -> None:
        if part is not None and len(rows):
            axis, cut, below, above = part
            low = points[rows, axis] < cut
            cells[rows] = 2 * cells[rows] + ~low
            place(below, rows[low])
            place(above, rows[~low])

    place(tree, np.arange(len(points)))
    return cells


def _in_cells(vectors: DataFrame, cell_size: int) -> DataFrame:
    """``vectors`` (gid, vec, ...) with the ``cell`` of each."""
    share = min(1.0, SAMPLED_VECTORS / max(1, vectors.count()))
    sampled = vectors.where(F.pmod(F.xxhash64("gid"), F.lit(1 << 30)) < share * (1 << 30))
    sample = _directions(pd.Series([r.vec for r in sampled.select("vec").collect()], dtype=object))
    tree = space_tree(sample, max(LEAST_SAMPLED, round(cell_size * share)))

    @F.pandas_udf("long")
    def cell(vec: pd.Series) -> pd.Series:
        return pd.Series(cells_of(tree, _directions(vec)))

    return vectors.withColumn("cell", cell("vec"))


def _other_cells(placed: DataFrame) -> Column:
    """Cells, without a vector's own, that can hold one at least as similar as ``s_k``."""
    x = [F.col("vec")[i] / F.sqrt(_dot(F.col("vec"), F.col("vec"))) for i in range(len(EMOTIONS))]
    boxes = placed.groupBy("cell").agg(
        F.array(*map(F.min, x)).alias("low"), F.array(*map(F.max, x)).alias("high")
    ).collect()  # one row for each cell of the tree, which the sample bounds
    names = np.array([r.cell for r in boxes], np.int64)
    low, high = (np.array([r[side] for r in boxes], float).reshape(-1, len(EMOTIONS)) for side in ("low", "high"))

    @F.pandas_udf("array<long>")
    def near(vec: pd.Series, own: pd.Series, s_k: pd.Series) -> pd.Series:
        found = []
        for point, cell, similarity in zip(_directions(vec), own, s_k):
            apart = (np.maximum(np.maximum(low - point, point - high), 0) ** 2).sum(1)
            found.append(names[(apart <= 2 - 2 * similarity + _MARGIN) & (names != cell)])
        return pd.Series(found, dtype=object)

    return near("vec", "cell", "s_k")


def _best_partners(asking: DataFrame, placed: DataFrame, k: int) -> DataFrame:
    """(gid, other_doc_id, similarity): the k best documents with other vectors in the cells asked for."""
    others = placed.select(
        "cell", F.col("gid").alias("other"), F.col("vec").alias("other_vec"), F.slice("first_ids", 1, k).alias("ids")
    )
    pairs = asking.select("cell", "gid", "vec").join(others.hint("merge"), "cell").where("gid != other")
    return _top(pairs.select(
        "gid", F.explode("ids").alias("other_doc_id"), cosine(F.col("vec"), F.col("other_vec")).alias("similarity")
    ), k)


def _top(partners: DataFrame, k: int) -> DataFrame:
    best = Window.partitionBy("gid").orderBy(F.col("similarity").desc(), "other_doc_id")
    return partners.withColumn("_r", F.row_number().over(best)).where(F.col("_r") <= k).drop("_r")


def similar_documents(profile: DataFrame, k: int = 5, cell_size: int = CELL_VECTORS) -> DataFrame:
    """(doc_id, other_doc_id, similarity, rank) for the k most similar others."""
    checkpoint_root(profile.sparkSession)
    # Eight numbers per document, read by every step: materialise once so
    # the steps do not replay tokenizing the corpus.
    docs = profile_vectors(profile).checkpoint(eager=True)

    # 1. Groups of identical vectors, each with its k+1 smallest members.
    groups = docs.groupBy("vec").agg(F.min("doc_id").alias("gid"))
    members = docs.join(groups, "vec", "inner").select("gid", "doc_id")
    first = (
        members.withColumn(
            "_r", F.row_number().over(Window.partitionBy("gid").orderBy("doc_id"))
        )
        .where(F.col("_r") <= k + 1)
        .groupBy("gid")
        .agg(F.array_sort(F.collect_list("doc_id")).alias("first_ids"))
    )
    vectors = groups.join(first, "gid", "inner").checkpoint(eager=True)

    # 2-4. The best partners in each vector's own cell, then in all cells near enough.
    placed = _in_cells(vectors, cell_size).checkpoint(eager=True)
    nearby = _best_partners(placed, placed, k).checkpoint(eager=True)
    reached = nearby.groupBy("gid").agg(F.count("*").alias("n"), F.min("similarity").alias("s"))
    s_k = F.when(F.col("n") >= k, F.col("s")).otherwise(-1.0)
    asking = placed.join(reached, "gid", "left").withColumn("s_k", s_k)
    asking = asking.select("gid", "vec", F.explode(_other_cells(placed)).alias("cell"))
    partners = _top(nearby.unionByName(_best_partners(asking, placed, k)), k)

    # 5. Merge each document's own-group partners with its vector's answer.
    own = (
        members.join(vectors.select("gid", "vec", "first_ids"), "gid", "inner")
        .select(
            "doc_id",
            F.explode(F.filter("first_ids", lambda x: x != F.col("doc_id"))).alias("other_doc_id"),
            cosine(F.col("vec"), F.col("vec")).alias("similarity"),
        )
    )
    cross = members.join(partners, "gid", "inner").select("doc_id", "other_doc_id", "similarity")
    w = Window.partitionBy("doc_id").orderBy(F.col("similarity").desc(), "other_doc_id")
    both = own.unionByName(cross).withColumn("rank", F.row_number().over(w).cast("int"))
    return both.where(F.col("rank") <= k).select("doc_id", "other_doc_id", "similarity", "rank")
