"""A token table kept up to date as corpus lines arrive, with every earlier state readable.

Tokens are stored per line, in blocks of line numbers, with their place inside the
block only.  Beside them stands a small index: the tokens of each block, the
tokens of its file before it, and the segment (a folder of its own) that holds
its current lines.  A line that arrives late thus rewrites its own block;
all later tokens of the file shift by way of the index.

Each merge writes a new segment and a new index and then publishes both as the
next version in one step (:mod:`lexiscope.sources.versions`).  Nothing that a
version refers to is changed later.  A merge that was stopped leaves no trace in
any version, and merging the same lines again completes it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lexiscope.functions.text import kept_tokens
from lexiscope.operators.tokens import attach_documents, numbered_tokens, sum_before, with_blocks
from lexiscope.plans.joins import small_side
from lexiscope.sources.stores import stored
from lexiscope.sources.tables import CORPUS_LINES_SCHEMA
from lexiscope.sources.versions import Versions

BLOCK = ["file", "block"]
LINES_DDL = "file string, block bigint, line_no bigint, in_block bigint, words array<string>, segment string"
# ``changed`` is the version that last gave the block new lines.
INDEX_DDL = "file string, block bigint, n_tokens bigint, start bigint, segment string, changed int"


class TokenTable:
    """Tokens by file and block under ``root``; methods read the latest version unless told otherwise."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.versions = Versions(spark, self.root)

    def index(self, version: int | None = None) -> DataFrame:
        """One row per stored block; none before the first merge."""
        version = self.versions.latest() if version is None else version
        if version == 0:
            return self.spark.createDataFrame([], INDEX_DDL)
        return self.spark.read.schema(INDEX_DDL).parquet(self.versions.facts(version)["index"])

    def _stored_lines(self, index: DataFrame, version: int) -> DataFrame:
        """Current lines of the blocks in ``index``, with the index's ``start``."""
        if version == 0:
            return self.spark.createDataFrame([], LINES_DDL).withColumn("start", F.lit(0).cast("long"))
        lines = self.spark.read.schema(LINES_DDL).parquet(*self.versions.facts(version)["segments"])
        return lines.join(small_side(index.select(*BLOCK, "segment", "start")), [*BLOCK, "segment"])

    def numbered_lines(self, version: int | None = None, files: DataFrame | None = None) -> DataFrame:
        """(file, line_no, offset, words): stored lines and the position of their first token.

        ``files`` (file) leaves only the lines of those files to read.
        """
        version = self.versions.latest() if version is None else version
        index = self.index(version)
        if files is not None:
            index = index.join(small_side(files), "file", "left_semi")
        offset = (F.col("start") + F.col("in_block")).alias("offset")
        return self._stored_lines(index, version).select("file", "line_no", offset, "words")

    def file_tokens(self, version: int | None = None, files: DataFrame | None = None) -> DataFrame:
        """(file, pos, word) of every file received up to ``version``."""
        return numbered_tokens(self.numbered_lines(version, files))

    def tokens(self, catalog: DataFrame, version: int | None = None) -> DataFrame:
        """(doc_id, pos, word) of every listed document."""
        listed = catalog.select("file").distinct()
        return attach_documents(self.file_tokens(version, listed), catalog).select("doc_id", "pos", "word")

    def changed_files(self, since: int) -> DataFrame:
        """Files that got new tokens after version ``since``."""
        return self.index().where(F.col("changed") > since).select("file").distinct()

    def merge(self, new_lines: DataFrame) -> int:
        """Adds ``new_lines`` (file, line_no, text) and returns the version that holds them.

        Only new lines are tokenized.  Lines received before change nothing; if
        there are no others, no version is made.
        """
        version = self.versions.latest()
        index = self.index(version)
        incoming = with_blocks(new_lines.select(*CORPUS_LINES_SCHEMA.fieldNames()))
        touched = index.join(small_side(incoming.select(*BLOCK).distinct()), BLOCK, "left_semi") if version else index
        in_order = Window.partitionBy(*BLOCK).orderBy("line_no", "late")
        before = F.lag(F.struct("line_no")).over(in_order)
        known = self._stored_lines(touched, version).select(*BLOCK, "line_no", "words", F.lit(False).alias("late"))
        # Stored words and new texts are shuffled once, together; new lines are split into words where they meet.
        merged = (
            known.unionByName(incoming.withColumn("late", F.lit(True)), allowMissingColumns=True)
            .withColumn("repeated", before.eqNullSafe(F.struct("line_no")))
            .where("not repeated")
            .withColumn("words", F.when(F.col("late"), kept_tokens(F.col("text"))).otherwise(F.col("words")))
            .withColumn("in_block", sum_before(in_order, F.size("words")))
            .withColumn("fresh", F.max(F.col("late") & (F.size("words") > 0)).over(Window.partitionBy(*BLOCK)))
            .where("fresh and size(words) > 0")
        )
        path, segment = self._write_segment(merged)
        totals = stored(segment.groupBy(*BLOCK, "segment").agg(F.sum(F.size("words")).alias("n_tokens")), "block-totals")
        if totals.isEmpty():
            self.versions.discard(path)
            return version
        self._publish(index.join(totals, BLOCK, "left_anti"), totals, path, version + 1)
        return version + 1

    def compact(self) -> int:
        """Gathers all current lines in one segment, as a new version with the same tokens.

        Keeps reads fast after many small merges; earlier versions stay as they are.
        """
        version = self.versions.latest()
        if version == 0:
            return 0
        index = self.index(version)
        path, segment = self._write_segment(self._stored_lines(index, version))
        moved = index.drop("segment", "start").withColumn("segment", F.lit(path))
        self._write_version(moved, [path], version + 1)
        return version + 1

    def _write_segment(self, lines: DataFrame) -> tuple[str, DataFrame]:
        path = f"{self.root}/segments/{uuid.uuid4().hex}"
        columns = [*BLOCK, "line_no", "in_block", "words", F.lit(path).alias("segment")]
        lines.select(*columns).sortWithinPartitions(*BLOCK, "line_no").write.parquet(path)
        return path, self.spark.read.schema(LINES_DDL).parquet(path)

    def _publish(self, kept: DataFrame, totals: DataFrame, path: str, version: int) -> None:
        new = totals.withColumn("changed", F.lit(version))
        segments = self.versions.facts(version - 1)["segments"] if version > 1 else []
        self._write_version(kept.drop("start").unionByName(new), [*segments, path], version)

    def _write_version(self, blocks: DataFrame, segments: list[str], version: int) -> None:
        """Writes the index with fresh running totals, then publishes it with its segments."""
        start = sum_before(Window.partitionBy("file").orderBy("block"), F.col("n_tokens"))
        path = f"{self.root}/index/{uuid.uuid4().hex}"
        names = ["file", "block", "n_tokens", "start", "segment", "changed"]
        blocks.withColumn("start", start).select(*names).write.parquet(path)
        self.versions.publish(version, {"index": path, "segments": segments})
