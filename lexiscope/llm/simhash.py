"""Near-duplicate groups by SimHash fingerprints.

Each bit of a 64-bit fingerprint is the majority vote of that bit over the
hashes of a text's shingles, so similar texts get fingerprints that differ in
few bits.  Fingerprints within ``max_bits`` of each other are linked.

Finding the links takes two steps, neither of which forms pairs.  A fingerprint
is first mapped to the numbers of set bits in its segments.  The Manhattan
distance of two such points never exceeds the bit distance, so fingerprints can
only be linked if their points lie within ``max_bits``; then some grid point is
at most half as far from each.  Entering every point at the grid points around
it finds all fingerprints with such company.  Some share a grid point by chance;
a second grid, whose segments take the bits in another order, leaves few of these,
however many fingerprints there are.  The rest are verified exactly: two
fingerprints are linked only if some fingerprint lies half-way between them,
which at most a fixed number of others share.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from lexiscope.llm.components import connected_components
from lexiscope.llm.texts import words
from lexiscope.sources.stores import stored

SHINGLE_WORDS = 3
MAX_BITS = 2
HASH_SEED = 42
SEGMENTS = 16
SEGMENT_BITS = 64 // SEGMENTS
# Bits of each segment as masks: neighbouring bits in one grid, bits far apart in the other.
GRIDS = (
    [sum(1 << (s * SEGMENT_BITS + b) for b in range(SEGMENT_BITS)) for s in range(SEGMENTS)],
    [sum(1 << (s + b * SEGMENTS) for b in range(SEGMENT_BITS)) for s in range(SEGMENTS)],
)
VOTES_AT_ONCE = 1 << 15


def fingerprint(text: str | None, width: int = SHINGLE_WORDS) -> int:
    """Majority fingerprint of the lower-cased (A-Z) ``width``-word shingles, repeats included.

    A text with fewer words is a single shingle; one without words gives 0.
    """
    tokens = [w.lower() for w in words(text)]
    if not tokens:
        return 0
    line = b" ".join(tokens)
    ends = (np.cumsum([len(w) + 1 for w in tokens]) - 1).tolist()
    starts = [0, *(e + 1 for e in ends[:-1])]
    digest = xxhash.xxh64_intdigest
    hashes = [digest(line[a:b], HASH_SEED) for a, b in zip(starts, ends[width - 1 :])]
    hashes = np.array(hashes or [digest(line, HASH_SEED)], "<u8")
    votes = np.zeros(64, np.int64)
    for at in range(0, len(hashes), VOTES_AT_ONCE):
        bits = np.unpackbits(hashes[at : at + VOTES_AT_ONCE].view(np.uint8), bitorder="little")
        votes += bits.reshape(-1, 64).sum(0, dtype=np.int64)
    majority = np.packbits(2 * votes > len(hashes), bitorder="little")
    return int(majority.view("<u8")[0])


def fingerprint_of(text: Column, width: int = SHINGLE_WORDS) -> Column:
    """Fingerprint of each text as a (signed) long."""

    @F.pandas_udf("long")
    def prints(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(t, width) for t in texts], np.uint64).astype(np.int64))

    return prints(text)


def steps(segments: int, radius: int) -> np.ndarray:
    """All whole-number moves in ``segments`` directions of Manhattan length up to ``radius``."""
    found = {(0,) * segments}
    edge = found
    for _ in range(radius):
        edge = {
            (*m[:k], m[k] + d, *m[k + 1 :]) for m in edge for k in range(segments) for d in (1, -1)
        }
        found = found | edge
    return np.array(sorted(found), np.int8)


def grid_points(
    prints: np.ndarray, moves: np.ndarray, segments: list[int] = GRIDS[0]
) -> tuple[np.ndarray, np.ndarray]:
    """(row, cell): the cells around each fingerprint's segment counts, as packed numbers."""
    parts = prints.astype(np.uint64)[:, None] & np.array(segments, np.uint64)
    points = np.bitwise_count(parts).astype(np.int8)
    cells = points[:, None, :] + moves[None]
    row, move = np.nonzero(((cells >= 0) & (cells <= SEGMENT_BITS)).all(2))
    weights = np.int64(1) << (np.arange(SEGMENTS, dtype=np.int64) * 3)
    return row, cells[row, move].astype(np.int64) @ weights


def with_company(prints: DataFrame, moves: np.ndarray, segments: list[int]) -> DataFrame:
    """Those of the distinct fingerprints that share a cell of one grid with another."""

    def cells(frames):
        for frame in frames:
            own = frame.fingerprint.to_numpy()
            for at in range(0, len(own), 2000):
                row, cell = grid_points(own[at : at + 2000], moves, segments)
                yield pd.DataFrame({"fingerprint": own[at : at + 2000][row], "cell": cell})

    others = F.count("*").over(Window.partitionBy("cell")) - 1
    grid = prints.mapInPandas(cells, "fingerprint long, cell long").withColumn("others", others)
    return grid.where("others > 0").select("fingerprint").distinct()


def halfway_masks(max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Bit masks with up to half of ``max_bits`` (rounded up) bits, and which round down too."""
    masks = [
        (sum(1 << b for b in bits), size <= max_bits // 2)
        for size in range((max_bits + 1) // 2 + 1) for bits in combinations(range(64), size)
    ]
    return np.array([m for m, _ in masks], np.uint64), np.array([near for _, near in masks])


def links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links that connect all fingerprints within ``max_bits``, from distinct ``fingerprint``.

    Every link is exact; of several that join the same fingerprints only some are given.
    """
    moves = steps(SEGMENTS, (max_bits + 1) // 2)
    masks, near = halfway_masks(max_bits)

    def halfways(frames):
        for frame in frames:
            own = frame.fingerprint.to_numpy()
            middle = (own.astype(np.uint64)[:, None] ^ masks).astype(np.int64)
            yield pd.DataFrame({
                "fingerprint": np.repeat(own, len(masks)),
                "middle": middle.ravel(),
                "near": np.tile(near, len(own)),
            })

    candidates = prints
    for k, segments in enumerate(GRIDS):
        candidates = stored(with_company(candidates, moves, segments), f"company-{k}")
    hub = F.min(F.when(F.col("near"), F.col("fingerprint"))).over(Window.partitionBy("middle"))
    return (
        candidates.mapInPandas(halfways, "fingerprint long, middle long, near boolean")
        .select("fingerprint", hub.alias("hub"))
        .where("fingerprint != hub")
        .distinct()
    )


def near_duplicates(
    docs: DataFrame, width: int = SHINGLE_WORDS, max_bits: int = MAX_BITS
) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every row of ``docs``.

    ``component_id`` is the smallest doc_id that can be reached over links.
    Texts without words, null ones included, share the fingerprint 0.
    """
    prints = stored(
        docs.select("doc_id", fingerprint_of(F.col("text"), width).alias("fingerprint")), "prints"
    )
    kinds = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
    roots = connected_components(links(kinds.select("fingerprint"), max_bits))
    rooted = kinds.join(roots, kinds.fingerprint == roots.node, "left").select(
        "fingerprint", "first", F.coalesce("root", "fingerprint").alias("root")
    )
    firsts = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    classes = stored(rooted.join(firsts, "root").select("fingerprint", "component_id"), "classes")
    return prints.join(classes, "fingerprint").select("doc_id", "fingerprint", "component_id")
