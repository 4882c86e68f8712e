"""Sentiment arcs at any chunk size from stored running sums, without reading tokens.

The text is cut into blocks of 500 tokens.  For each block with a scored word
and each lexicon, the store holds the sum of all scores and the running sums
before each position up to the last scored one.  A chunk adds up the pieces of
blocks that it covers; the score of a piece is the difference of two running
sums.  Chunk sizes that are a multiple of the block's read the blocks' sums only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lexiscope.functions.text import tone
from lexiscope.plans.joins import small_side

BLOCK_TOKENS = 500
SUMS_DDL = (
    "file string, block bigint, score bigint, matches bigint, "
    "before array<struct<score: bigint, matches: bigint>>, lexicon string"
)


def running_sums(numbered: DataFrame, lexicons: DataFrame) -> DataFrame:
    """(lexicon, file, block, score, matches, before) from numbered lines (file, offset, words).

    ``lexicons`` is (lexicon, word, score).  ``before[i]`` adds up the scores of
    the block's first ``i`` tokens and counts those with a score.  Blocks without
    scored words have no row.
    """
    per_word = lexicons.groupBy("lexicon", "word").agg(F.sum("score").cast("long").alias("score"))
    pos = F.col("offset") + F.col("i")
    scored = (
        numbered.select("file", "offset", F.posexplode("words").alias("i", "word"))
        .join(small_side(per_word), "word")
        .select("lexicon", "file", F.floor(pos / F.lit(BLOCK_TOKENS)).alias("block"),
                (pos % BLOCK_TOKENS).cast("int").alias("at"), "score")
    )
    key = ["lexicon", "file", "block"]
    # A block's scores travel together, so that its names are shuffled once and not with every score.
    together = scored.groupBy(*key).agg(F.collect_list(F.struct("at", "score")).alias("scores"))
    scored = together.select(*key, F.inline("scores"))
    in_order = Window.partitionBy(*key).orderBy("at")
    sums = F.struct(F.sum("score").over(in_order).alias("score"), F.count("*").over(in_order).alias("matches"))
    # A sum holds for all positions after its own up to the next scored one.
    lasts = F.coalesce(F.lead("at").over(in_order) - F.col("at"), F.lit(1))
    entries = scored.select(*key, "at", sums.alias("sums"), lasts.alias("lasts")).groupBy(*key).agg(
        F.array_sort(F.collect_list(F.struct("at", "sums", "lasts"))).alias("entries")
    )
    none = F.struct(F.lit(0).cast("long").alias("score"), F.lit(0).cast("long").alias("matches"))
    start = F.array_repeat(none, F.col("entries")[0]["at"] + 1)
    rest = F.flatten(F.transform("entries", lambda e: F.array_repeat(e["sums"], e["lasts"])))
    total = F.element_at("entries", -1)["sums"]
    return entries.select(
        *key, total["score"].alias("score"), total["matches"].alias("matches"), F.concat(start, rest).alias("before")
    )


def write_running_sums(sums: DataFrame, path: str) -> None:
    """Stores running sums under the new folder ``path``, by lexicon and in text order."""
    (
        sums.repartitionByRange("lexicon", "file", "block")
        .sortWithinPartitions("lexicon", "file", "block")
        .write.partitionBy("lexicon").parquet(path)
    )


def read_running_sums(spark: SparkSession, path: str, lexicon: str) -> DataFrame:
    return spark.read.schema(SUMS_DDL).parquet(path).where(F.col("lexicon") == lexicon)


def arc_from_sums(sums: DataFrame, chunk_size: int) -> DataFrame:
    """(file, chunk, score_sum, tone) of one lexicon's running sums: each chunk with a scored word."""
    if int(chunk_size) <= 0:
        raise ValueError("chunk_size must be a positive integer")
    size = F.lit(int(chunk_size)).cast("long")
    start = F.col("block") * BLOCK_TOKENS
    if chunk_size % BLOCK_TOKENS == 0:
        pieces = sums.select("file", F.floor(start / size).alias("chunk"), "score", "matches")
    else:
        known = F.size("before") - 1  # tokens up to the last scored one
        chunks = F.sequence(F.floor(start / size), F.floor((start + known - 1) / size))

        def sums_before(pos: Column) -> Column:
            return F.col("before")[F.least(F.greatest(pos - start, F.lit(0)), known).cast("int")]

        first, end = sums_before(F.col("chunk") * size), sums_before((F.col("chunk") + 1) * size)
        pieces = sums.select("file", "block", "before", F.explode(chunks).alias("chunk")).select(
            "file", "chunk", *((end[x] - first[x]).alias(x) for x in ("score", "matches"))
        )
    return (
        pieces.where("matches > 0")
        .groupBy("file", "chunk")
        .agg(F.sum("score").alias("score_sum"))
        .withColumn("tone", tone(F.col("score_sum")))
    )
