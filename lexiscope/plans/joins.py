"""Joins whose small side is broadcast only after its size has been checked."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest number of rows that a lookup table (a lexicon, the catalog, a set of
# request settings) may have before its join falls back to a shuffle join.
BROADCAST_ROW_LIMIT = 2_000_000
# Most characters that its rows may hold together, written as JSON.
BROADCAST_TEXT_LIMIT = 256_000_000


def small_side(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """``df`` marked for broadcast when it has at most ``limit`` rows and these are not too wide.

    Measuring runs one job over ``df``; callers pass lookup tables only.  A
    larger table is marked for a sort-merge join instead: the optimizer's size
    estimate for exploded tokens can be small enough that it would otherwise
    broadcast the token side, and a sort-merge join lets adaptive execution
    split skewed keys.
    """
    width = F.length(F.to_json(F.struct("*")))
    rows, characters = df.agg(F.count("*"), F.coalesce(F.sum(width), F.lit(0))).first()
    if rows <= limit and characters <= BROADCAST_TEXT_LIMIT:
        return F.broadcast(df)
    return df.hint("merge")
