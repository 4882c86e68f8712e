"""Intervals for the difference of two groups' mean shares, by drawing whole clusters again and again.

A cluster is all that belongs together, such as the documents of one author.
Each replicate draws as many clusters of a group as it has.  Clusters are
numbered and dealt to blocks; a replicate first draws how many come from each
block and then, in the task that holds the block, how often each cluster was drawn.  Seeds
depend only on the replicate and the block, and sums are whole numbers, so the
same input gives the same interval in whatever order its rows come.
"""

from __future__ import annotations

from collections.abc import Sequence
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexiscope.plans.joins import small_side
from lexiscope.plans.sequence import exclusive_running_sum, ranged

REPLICATES = 4000
BLOCK_CLUSTERS = 512
# Shares are added up in steps of this size.
UNIT = 2.0**-36


def cluster_draws(
    size: int, block: int, replicates: int, seed: int, block_clusters: int = BLOCK_CLUSTERS
) -> np.ndarray:
    """How often each cluster of a block is drawn in each replicate, when ``size`` of ``size`` are drawn."""
    sizes = np.full(-(-size // block_clusters), block_clusters)
    sizes[-1] = size - block_clusters * (len(sizes) - 1)
    per_block = np.random.default_rng([seed]).multinomial(size, sizes / size, replicates)[:, block]
    own = np.random.default_rng([seed, block])
    return own.multinomial(per_block, np.full(sizes[block], 1 / sizes[block]))


def resampled_means(rows: DataFrame, measures: Sequence[str], replicates: int = REPLICATES) -> DataFrame:
    """(side, replicate, measures...): mean of each measure over the drawn clusters' rows.

    ``rows`` has ``side``, a ``cluster`` that sorts, and the measures as doubles.
    Replicate -1 is the mean over the rows as they are.
    """
    sums = [F.sum(F.round(F.col(m) / UNIT).cast("decimal(38,0)")).cast("long").alias(m) for m in measures]
    clusters = rows.groupBy("side", "cluster").agg(F.count("*").alias("n"), *sums)
    numbered = exclusive_running_sum(ranged(clusters, ["side", "cluster"]), ["side"], ["cluster"], F.lit(1), "number")
    sizes = clusters.groupBy("side").agg(F.count("*").alias("size"))
    columns = ["n", *measures]

    def draw(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values("number")
        side, block, size = frame.side.iloc[0], int(frame.block.iloc[0]), int(frame["size"].iloc[0])
        times = cluster_draws(size, block, replicates, crc32(side.encode()))
        times = np.vstack([np.ones(len(frame), np.int64), times])
        drawn = pd.DataFrame(times @ frame[columns].to_numpy(np.int64), columns=columns)
        drawn.insert(0, "replicate", np.arange(-1, replicates))
        drawn.insert(0, "side", side)
        return drawn

    whole = ", ".join(f"{c} long" for c in columns)
    return (
        numbered.join(small_side(sizes), "side")
        .withColumn("block", F.floor(F.col("number") / BLOCK_CLUSTERS))
        .groupBy("side", "block")
        .applyInPandas(draw, f"side string, replicate long, {whole}")
        .groupBy("side", "replicate")
        .agg(*((F.sum(F.col(m).cast("decimal(38,0)")).cast("double") * UNIT / F.sum("n")).alias(m) for m in measures))
    )
