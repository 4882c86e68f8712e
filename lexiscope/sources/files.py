"""Readers for user-supplied files: a folder of texts, a CSV manifest, a TSV lexicon."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexiscope.sources.tables import EMOTION_LEXICON_SCHEMA, MANIFEST_SCHEMA


def _skipped_files(folder: str) -> list[tuple[str, str]]:
    """(path, name) of the files in ``folder`` whose names Spark's file listing skips.

    Spark treats names starting with ``_`` or ``.`` as hidden; only names are
    listed here, on the driver, so the cost grows with the number of files.
    """
    fs, root = pafs.FileSystem.from_uri(folder) if "://" in folder else (
        pafs.LocalFileSystem(), folder.removeprefix("file:")
    )
    infos = fs.get_file_info(pafs.FileSelector(root, recursive=False))
    return [
        (info.path, info.base_name)
        for info in infos
        if info.type == pafs.FileType.File and (info.base_name[:1] in ("_", ".") or info.size == 0)
    ]


def _read_whole_files(folder: str):
    """Task-side reader: each row's file read whole and decoded as UTF-8, one file in memory at a time."""
    uri = folder if "://" in folder else None

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        fs = pafs.FileSystem.from_uri(uri)[0] if uri else pafs.LocalFileSystem()
        for batch in batches:
            for path, name in zip(batch["path"], batch["file"]):
                with fs.open_input_stream(path) as fh:
                    yield pd.DataFrame({"file": [name], "text": [fh.read().decode("utf-8", errors="replace")]})

    return read


def read_text_folder(spark: SparkSession, folder: str) -> DataFrame:
    """(file, text): every file of ``folder`` read whole, one row per file.

    Spark's whole-text reader handles ordinary names.  File names come from
    the scan's metadata, which percent-encodes them; a literal ``+`` is
    protected before decoding so names come back exactly.  Names that Spark
    skips as hidden (a leading ``_`` or ``.``) and empty files are listed separately
    and read inside tasks, so that every file of the folder counts.  The text is
    unchanged: byte-order marks and carriage returns stay.
    """
    raw = spark.read.text(folder, wholetext=True).select(
        "value", F.col("_metadata.file_name").alias("_name")
    )
    name = F.url_decode(F.replace(F.col("_name"), F.lit("+"), F.lit("%2B")))
    visible = raw.select(name.alias("file"), F.col("value").alias("text"))
    skipped = _skipped_files(folder)
    if not skipped:
        return visible
    paths = spark.createDataFrame(skipped, "path string, file string")
    tasks = max(1, min(len(skipped), int(spark.conf.get("spark.sql.shuffle.partitions", "200"))))
    texts = paths.repartition(tasks).mapInPandas(_read_whole_files(folder), "file string, text string")
    return visible.unionByName(texts)


# Marks a quoted empty field while parsing, so that it stays an empty string
# instead of being taken for the null that an empty unquoted field means.
_EMPTY_MARK = "\u0000empty\u0000"


def read_manifest_csv(spark: SparkSession, path: str) -> DataFrame:
    """A headed CSV manifest with the fixed schema; a malformed field fails the read.

    Values are kept byte for byte (no trimming); an empty unquoted field is
    null and a quoted empty field (``""``) is the empty string.
    """
    raw = spark.read.csv(
        path,
        schema=MANIFEST_SCHEMA,
        header=True,
        mode="FAILFAST",
        encoding="UTF-8",
        quote='"',
        escape='"',
        emptyValue=_EMPTY_MARK,
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        multiLine=True,
        enforceSchema=False,
    )
    cols = []
    for field in MANIFEST_SCHEMA.fields:
        col = F.col(field.name)
        if field.dataType.typeName() == "string":
            col = F.when(col == _EMPTY_MARK, F.lit("")).otherwise(col)
        cols.append(col.alias(field.name))
    return raw.select(*cols)


def read_weighted_tsv(spark: SparkSession, path: str) -> DataFrame:
    """A headerless ``word<TAB>value`` lexicon; white space around a field is ignored.

    A value of ``NA`` is null, and any other text that is no number fails the
    read.  Quotes are ordinary characters, and ``NA`` is an ordinary word.
    """
    fields = F.split(F.regexp_replace("value", "\r$", ""), "\t", 2)
    trimmed = lambda field: F.regexp_replace(field, r"(?U)^\s++|\s++$", "")
    value = trimmed(fields[1])
    return spark.read.text(path).where("value != ''").select(
        trimmed(fields[0]).alias("word"), F.when(value != "NA", value).cast("int").alias("value")
    )


def lexicon_table_scan(emotion: DataFrame, language: str | None = "english") -> DataFrame:
    """Rows of a categorical lexicon, of one language when ``language`` is given."""
    rows = emotion.select(*EMOTION_LEXICON_SCHEMA.fieldNames())
    if language is None:
        return rows
    return rows.where(F.col("lang") == F.lit(language))
