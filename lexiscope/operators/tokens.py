"""From corpus lines to ordered, kept tokens.

Lines are de-duplicated on (file, line_no) first: repeated deliveries of a
line are exact copies and must count once.  Positions number a file's kept
tokens from 0 in (line_no, index-in-line) order; dropped tokens (no ASCII
letter) take no position.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lexiscope.functions.text import is_kept, kept_tokens, word_tokens
from lexiscope.plans.joins import small_side
from lexiscope.session import enough_tasks


def distinct_lines(
    corpus_lines: DataFrame, partitions: int | None = None, text_key: str = "file"
) -> DataFrame:
    """One row per (``text_key``, line_no); repeated rows are exact copies.

    Lines are hash-partitioned on the key first, so the whole de-duplication
    (a sort-based aggregate, since the text is kept) runs after the shuffle
    in every task instead of pre-sorting text where it is read; repeats are
    rare, so a map-side pass would save little.
    """
    keys = [text_key, "line_no"]
    spread = corpus_lines.repartition(partitions, *keys) if partitions else corpus_lines.repartition(*keys)
    return spread.dropDuplicates(keys)


def tokenize(corpus_lines: DataFrame) -> DataFrame:
    """(file, line_no, idx, word): every token of every distinct line."""
    return distinct_lines(corpus_lines).select(
        "file", "line_no", F.posexplode(word_tokens(F.col("text"))).alias("idx", "word")
    )


def token_filter(tokens: DataFrame) -> DataFrame:
    """Tokens holding at least one ASCII letter; other columns unchanged."""
    return tokens.where(is_kept(F.col("word")))


def line_words(corpus_lines: DataFrame, text_key: str = "file") -> DataFrame:
    """(``text_key``, line_no, words): the kept tokens of each distinct line, in order."""
    return distinct_lines(corpus_lines, text_key=text_key).select(
        text_key, "line_no", kept_tokens(F.col("text")).alias("words")
    )


# Line numbers per block.  A block is what one task numbers in one go, so a file
# of any length is spread over many tasks.
BLOCK_LINES = 4096


def with_blocks(corpus_lines: DataFrame) -> DataFrame:
    """``corpus_lines`` with the block that each line number lies in."""
    return corpus_lines.withColumn("block", F.expr(f"line_no div {BLOCK_LINES}"))


def block_words(corpus_lines: DataFrame, partitions: int | None = None) -> DataFrame:
    """(file, block, line_no, words): each distinct line once, with its kept tokens.

    Lines are shuffled once, by file and block of line numbers; repeated lines meet there.
    """
    key = ["file", "block"]
    blocked = with_blocks(corpus_lines)
    blocked = blocked.repartition(partitions, *key) if partitions else blocked.repartition(*key)
    return blocked.dropDuplicates(["file", "block", "line_no"]).select(
        *key, "line_no", kept_tokens(F.col("text")).alias("words")
    )


def sum_before(window: Window, n: Column) -> Column:
    """Sum of ``n`` over the earlier rows of an ordered window; 0 for the first."""
    earlier = window.rowsBetween(Window.unboundedPreceding, -1)
    return F.coalesce(F.sum(n).over(earlier), F.lit(0)).cast("long")


def numbered_lines(corpus_lines: DataFrame, partitions: int | None = None) -> DataFrame:
    """(file, line_no, offset, words): every line and the position of its first kept token.

    A line's offset is the tokens of its file's earlier blocks, from a small
    table of block totals, plus those before it in the block.  Lines without
    kept tokens stay, with no words: dropping them here would make Spark
    tokenize each line again for the test.
    """
    key = ["file", "block"]
    # Lines without a file or number have no position.  Left out here, they leave both readers
    # of ``words`` with the same shuffle, which Spark then runs once.
    words = block_words(corpus_lines, partitions).where("file is not null and block is not null")
    totals = words.groupBy(*key).agg(F.sum(F.size("words")).alias("n"))
    starts = totals.select(
        *key, sum_before(Window.partitionBy("file").orderBy("block"), F.col("n")).alias("start")
    )
    in_block = sum_before(Window.partitionBy(*key).orderBy("line_no"), F.size("words"))
    return (
        words.withColumn("in_block", in_block)
        .join(starts, key)
        .select("file", "line_no", (F.col("start") + F.col("in_block")).alias("offset"), "words")
    )


def numbered_tokens(lines: DataFrame) -> DataFrame:
    """(file, pos, word) from the rows of :func:`numbered_lines`."""
    return lines.select("file", "offset", F.posexplode("words").alias("i", "word")).select(
        "file", (F.col("offset") + F.col("i")).alias("pos"), "word"
    )


def file_token_positions(corpus_lines: DataFrame, partitions: int | None = None) -> DataFrame:
    """(file, pos, word): each file's kept tokens numbered from 0 across lines."""
    return numbered_tokens(numbered_lines(corpus_lines, partitions))


def attach_documents(per_file: DataFrame, catalog: DataFrame) -> DataFrame:
    """Replace ``file`` by ``doc_id``: one copy per manifest row listing the file."""
    listings = small_side(catalog.select("file", "doc_id"))
    return per_file.join(listings, "file", "inner").drop("file")


def listed_lines(catalog: DataFrame, corpus_lines: DataFrame) -> DataFrame:
    """The lines of files that the catalog lists; others go before any text is shuffled."""
    return corpus_lines.join(small_side(catalog.select("file").distinct()), "file", "left_semi")


def token_positions(
    catalog: DataFrame,
    corpus_lines: DataFrame,
    partitions: int | None = None,
) -> DataFrame:
    """(doc_id, pos, word) for every listed document with kept tokens."""
    per_file = file_token_positions(listed_lines(catalog, corpus_lines), partitions)
    tokens = attach_documents(per_file, catalog)
    return tokens.select("doc_id", "pos", "word")


def document_lines(catalog: DataFrame, corpus_lines: DataFrame) -> DataFrame:
    """(doc_id, offset, words): the numbered lines of every listed document."""
    lines = numbered_lines(listed_lines(catalog, corpus_lines)).select("file", "offset", "words")
    return attach_documents(lines, catalog).select("doc_id", "offset", "words")


def doc_words(catalog: DataFrame, corpus_lines: DataFrame) -> DataFrame:
    """(doc_id, word): one row per kept token, without positions.

    For order-free analyses (counts, profiles, frequencies) this skips the
    ordered numbering and its extra shuffle.  Neighbouring lines stay together, so
    that a task that counts words meets few documents, and tasks do not grow with the corpus.
    """
    tasks = enough_tasks(corpus_lines)
    lines = block_words(listed_lines(catalog, corpus_lines), tasks)
    words = lines.select("file", F.explode("words").alias("word"))
    return attach_documents(words, catalog).select("doc_id", "word")


def chunk_tokens(tokens: DataFrame, chunk_size: int) -> DataFrame:
    """Add ``chunk = pos div chunk_size``; chunks are numbered from 0."""
    if int(chunk_size) <= 0:
        raise ValueError("chunk_size must be a positive integer")
    return tokens.withColumn("chunk", F.expr(f"pos div {int(chunk_size)}"))


def file_token_counts(corpus_lines: DataFrame) -> DataFrame:
    """(file, n_tokens): kept tokens per corpus file."""
    return (
        line_words(corpus_lines)
        .groupBy("file")
        .agg(F.sum(F.size("words")).cast("long").alias("n_tokens"))
    )


def token_counts(catalog: DataFrame, corpus_lines: DataFrame) -> DataFrame:
    """(doc_id, n_tokens) for every manifest row; 0 when the file is missing or wordless."""
    counts = file_token_counts(corpus_lines)
    return (
        catalog.select("doc_id", "file")
        .join(counts, "file", "left")
        .select("doc_id", F.coalesce("n_tokens", F.lit(0)).cast("long").alias("n_tokens"))
    )
