"""The book catalog: ids, labels, lookups and checks of the hand-typed manifest."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexiscope.plans.sequence import exclusive_running_sum, ranged

LABEL_DASH = " — "  # em dash between author and title


def catalog_ids(manifest: DataFrame) -> DataFrame:
    """Number manifest rows 1, 2, 3 ... in ascending ``ord`` without gaps.

    Uses the range-partitioned running count, so no single task sees the whole
    manifest.  A file listed twice gets two ids.
    """
    numbered = exclusive_running_sum(
        ranged(manifest, ["ord"]), [], ["ord"], F.lit(1), "_before"
    )
    return numbered.select((F.col("_before") + 1).alias("doc_id"), *manifest.columns)


def catalog_labels(manifest: DataFrame) -> DataFrame:
    """The catalog: ids, decoded author gender and a display label per row.

    Gender 1 is female and any other non-null code male.  The label is
    ``author — title (year)`` with ``NA`` for each null part; strings are used
    exactly as given.
    """
    ids = catalog_ids(manifest)
    gender_label = F.when(F.col("gender") == 1, F.lit("female")).when(
        F.col("gender").isNotNull(), F.lit("male")
    )
    label = F.concat(
        F.coalesce(F.col("author"), F.lit("NA")),
        F.lit(LABEL_DASH),
        F.coalesce(F.col("title"), F.lit("NA")),
        F.lit(" ("),
        F.coalesce(F.col("year").cast("string"), F.lit("NA")),
        F.lit(")"),
    )
    return ids.select(
        "doc_id",
        "file",
        "author",
        "title",
        "year",
        "gender",
        gender_label.alias("gender_label"),
        label.alias("label"),
    )


def catalog_choices(catalog: DataFrame) -> DataFrame:
    """The label-to-id pairs a user picks a book from."""
    return catalog.select("doc_id", "label")


def parse_doc_key(key: str | None):
    """Column holding the id a form sends as text: trimmed, decimal, truncated."""
    if key is None:
        return F.lit(None).cast("long")
    # Plain decimals lose their fraction as text, since a cast to fewer places would round.
    whole = F.regexp_replace(F.trim(F.lit(key)), r"\.[0-9]*$", "")
    return whole.try_cast("decimal(38,9)").try_cast("long")


def catalog_lookup(catalog: DataFrame, key: str | None) -> DataFrame:
    """The catalog row whose id equals ``key`` read as a number; none otherwise."""
    return catalog.where(F.col("doc_id") == parse_doc_key(key))


def distinct_line_counts(corpus_lines: DataFrame) -> DataFrame:
    """(file, n_lines): distinct line numbers per corpus file."""
    return (
        corpus_lines.select("file", "line_no")
        .distinct()
        .groupBy("file")
        .agg(F.count(F.lit(1)).alias("n_lines"))
    )


def catalog_text_join(catalog: DataFrame, corpus_lines: DataFrame) -> DataFrame:
    """Pair each listed book with its lines and flag listed files with no text."""
    counts = distinct_line_counts(corpus_lines)
    joined = catalog.select("doc_id", "file").join(counts, "file", "left")
    n_lines = F.coalesce(F.col("n_lines"), F.lit(0)).cast("long")
    return joined.select(
        "doc_id", "file", n_lines.alias("n_lines"), (n_lines == 0).alias("missing")
    )


def manifest_validation(manifest: DataFrame, corpus_lines: DataFrame) -> DataFrame:
    """Manifest rows failing a check, with the failing checks in a fixed order.

    Checks: another row lists the same file; no corpus line has the file;
    author, title, year or gender is null; gender is neither 1 nor 2.
    Strings compare exactly.
    """
    listed = manifest.groupBy("file").agg(F.count(F.lit(1)).alias("_listings"))
    present = corpus_lines.select("file").distinct().withColumn("_present", F.lit(True))
    rows = manifest.join(listed, "file", "left").join(present, "file", "left")
    checks = F.array(
        F.when(F.col("_listings") > 1, F.lit("duplicate_file")),
        F.when(F.col("_present").isNull(), F.lit("missing_file")),
        F.when(
            F.col("author").isNull()
            | F.col("title").isNull()
            | F.col("year").isNull()
            | F.col("gender").isNull(),
            F.lit("null_field"),
        ),
        F.when(
            F.col("gender").isNotNull() & ~F.col("gender").isin(1, 2), F.lit("bad_gender")
        ),
    )
    reasons = F.filter(checks, lambda r: r.isNotNull())
    return rows.select("ord", "file", reasons.alias("reasons")).where(F.size("reasons") > 0)


def _outer_trim_lower(col):
    return F.lower(F.regexp_replace(col, r"^(?U)\s+|(?U)\s+$", ""))


def unlisted_corpus_files(manifest: DataFrame, corpus_lines: DataFrame) -> DataFrame:
    """Corpus files no manifest row names, with a likely listed name.

    ``listed_as`` is the smallest manifest file (code-point order) equal to the
    corpus file after trimming outer white space and lower-casing both.
    """
    listed = manifest.select("file").distinct()
    lines = corpus_lines.dropDuplicates(["file", "line_no"])
    per_file = lines.groupBy("file").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.sum(F.char_length("text")).cast("long").alias("n_chars"),
    )
    unlisted = per_file.join(listed, "file", "left_anti")
    candidates = listed.groupBy(_outer_trim_lower(F.col("file")).alias("_key")).agg(
        F.min("file").alias("listed_as")
    )
    return (
        unlisted.withColumn("_key", _outer_trim_lower(F.col("file")))
        .join(candidates, "_key", "left")
        .select("file", "n_lines", "n_chars", "listed_as")
    )
