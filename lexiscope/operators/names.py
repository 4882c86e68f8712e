"""Matching names that differ by a few typing errors, without comparing all pairs.

If two names differ by at most ``k`` edits, and one of them is cut into ``k + 1``
pieces, at least one piece is untouched and stands in the other name, shifted by
at most ``k`` characters.  Names therefore meet by piece, and only those that
share one are compared in full.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _piece(name: Column, start: Column, end: Column) -> Column:
    """Characters from ``start`` up to ``end``, both counted from 0."""
    return F.substring(name, (start + 1).cast("int"), (end - start).cast("int"))


def nearest_names(asked: DataFrame, known: DataFrame, edits: int = 2) -> DataFrame:
    """(name, nearest, edits): the nearest known name within ``edits``; of equally near ones the first.

    Both inputs have one column, ``name``.  An edit inserts, deletes or replaces a
    character.  Names without a near one have no row.
    """
    parts = edits + 1

    def cut(length: Column, part: Column) -> Column:
        return F.floor(length * part / parts)

    part = F.explode(F.sequence(F.lit(0), F.lit(edits))).alias("part")
    size = F.length("name").alias("size")
    pieces = known.distinct().select(F.col("name").alias("nearest"), size, part).select(
        "nearest", "size", "part",
        _piece(F.col("nearest"), cut(F.col("size"), F.col("part")), cut(F.col("size"), F.col("part") + 1)).alias("piece"),
    )
    shift = F.explode(F.sequence(F.lit(-edits), F.lit(edits)))
    start = cut(F.col("size"), F.col("part")) + F.col("shift")
    end = cut(F.col("size"), F.col("part") + 1) + F.col("shift")
    probes = (
        asked.distinct()
        .select("name", F.length("name").alias("own"), shift.alias("longer"))
        .select("name", "own", (F.col("own") + F.col("longer")).alias("size"), part)
        .select("*", shift.alias("shift"))
        .where((F.col("size") >= 0) & (start >= 0) & (end <= F.col("own")))
        .select("name", "size", "part", _piece(F.col("name"), start, end).alias("piece"))
        .distinct()
    )
    distance = F.levenshtein("name", "nearest", edits)
    return (
        probes.join(pieces, ["size", "part", "piece"])
        .select("name", "nearest").distinct()
        .withColumn("edits", distance)
        .where("edits >= 0")
        .groupBy("name")
        .agg(F.min(F.struct("edits", "nearest")).alias("best"))
        .select("name", "best.nearest", "best.edits")
    )
