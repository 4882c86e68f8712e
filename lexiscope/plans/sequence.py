"""Ordered numbering without a single-task window.

A running sum over ``Window.partitionBy(group).orderBy(order)`` sends every
row of a group to one task.  When one group (one very long book, or the whole
manifest) holds a large share of the rows, that task becomes the job.

``ranged`` range-partitions the rows on ``group + order``, so a large group
spans many partitions.  ``exclusive_running_sum`` then sums ``weight`` in two
levels: within each (partition, group) piece, which is at most one partition
of rows, and across the pieces of a group, a table with at most
``partitions + groups`` rows.  Adding the two gives, for each row, the sum of
``weight`` over the rows before it in its group.

The numbered rows are checkpointed before the two levels branch off.  Range
bounds come from sampling, so two separately planned range exchanges may cut
the keys differently; reading one materialised copy keeps piece numbers
consistent, and the copy in the shared checkpoint folder also survives the
loss of an executor.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lexiscope.session import checkpoint_root

PIECE = "_piece"


def ranged(df: DataFrame, keys: Sequence[str], partitions: int | None = None) -> DataFrame:
    """Range-partition ``df`` on ``keys`` (balanced even for a dominant group)."""
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    return df.repartitionByRange(n, *keys)


def exclusive_running_sum(
    ranged_df: DataFrame,
    group: Sequence[str],
    order: Sequence[str],
    weight: Column,
    out: str,
) -> DataFrame:
    """Add ``out``: the sum of ``weight`` over earlier rows of the same group.

    ``ranged_df`` must come from :func:`ranged` on ``group + order`` (possibly
    followed by row-local steps or a de-duplication on those keys), so that
    partition numbers increase with the key.  ``order`` must be unique within
    a group.
    """
    group = list(group)
    order = list(order)
    checkpoint_root(ranged_df.sparkSession)
    with_piece = (
        ranged_df.withColumn(PIECE, F.spark_partition_id())
        .withColumn("_w", weight.cast("long"))
        .checkpoint(eager=True)
    )
    within = Window.partitionBy(PIECE, *group).orderBy(*order).rowsBetween(
        Window.unboundedPreceding, -1
    )
    rows = with_piece.withColumn("_in_piece", F.coalesce(F.sum("_w").over(within), F.lit(0)))

    pieces = with_piece.groupBy(PIECE, *group).agg(F.sum("_w").alias("_piece_total"))
    if not group:
        # One total per partition: a proven bound, so the offsets are summed
        # on the driver and applied as a literal map instead of a window
        # that would gather the table into a single partition.
        totals = sorted((r[PIECE], r["_piece_total"]) for r in pieces.collect())
        offsets, running = [], 0
        for piece, total in totals:
            offsets += [F.lit(piece), F.lit(running).cast("long")]
            running += total
        piece_offset = (
            F.element_at(F.create_map(*offsets), F.col(PIECE)) if offsets else F.lit(0)
        )
        return rows.withColumn(out, piece_offset.cast("long") + F.col("_in_piece")).drop(
            PIECE, "_w", "_in_piece"
        )
    across = Window.partitionBy(*group).orderBy(PIECE).rowsBetween(
        Window.unboundedPreceding, -1
    )
    piece_offsets = pieces.select(
        PIECE,
        *group,
        F.coalesce(F.sum("_piece_total").over(across), F.lit(0)).alias("_piece_offset"),
    )
    joined = rows.join(piece_offsets, [PIECE, *group], "inner")
    return joined.withColumn(out, F.col("_piece_offset") + F.col("_in_piece")).drop(
        PIECE, "_w", "_in_piece", "_piece_offset"
    )
