"""Reading the tables and measuring texts, shared by the operators of this package."""

from __future__ import annotations

from collections import Counter
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SYMBOLS = "#*$%&|<>"


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def fold(doc_id: Column, folds: int) -> Column:
    """The fold of a document: CRC-32 of its id as text, modulo ``folds``."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds


def spread(key: Column, share: Column | float) -> Column:
    """True for about ``share`` of the distinct keys, always the same ones."""
    return F.pmod(F.xxhash64(key), F.lit(1 << 30)) < share * F.lit(float(1 << 30))


def words(text: str | None) -> list[bytes]:
    """The runs of characters other than ASCII white space, as UTF-8."""
    return text.encode("utf-8", "surrogatepass").split() if text else []


class Surface(NamedTuple):
    """What the surface of one text shows."""

    n_words: int = 0
    word_chars: int = 0
    n_symbols: int = 0
    n_dup_lines: int = 0
    n_repeat_words: int = 0
    n_lines: int = 0
    n_capitals: int = 0
    n_exclaims: int = 0
    n_digits: int = 0
    n_distinct_words: int = 0


def repeated_words(tokens: list[bytes], width: int = 3) -> int:
    """Words inside any ``width``-word window that the text holds more than once."""
    windows = list(zip(*(tokens[k:] for k in range(width))))
    if len(set(windows)) == len(windows):
        return 0
    times = Counter(windows)
    again = np.fromiter((times[w] > 1 for w in windows), bool, len(windows))
    covered = np.zeros(len(tokens), bool)
    for k in range(width):
        covered[k : k + len(windows)] |= again
    return int(covered.sum())


def surface(text: str | None) -> Surface:
    """Counts over one whole text; a null or empty text has none of anything."""
    if not text:
        return Surface()
    raw = text.encode("utf-8", "surrogatepass")
    tokens = raw.split()
    lines = [line for line in raw.split(b"\n") if line.strip()]
    points = np.frombuffer(raw, np.uint8)
    return Surface(
        n_words=len(tokens),
        word_chars=len(text) - sum(text.count(c) for c in " \t\n\x0b\x0c\r"),
        n_symbols=sum(text.count(c) for c in SYMBOLS),
        n_dup_lines=len(lines) - len(set(lines)),
        n_repeat_words=repeated_words(tokens),
        n_lines=len(lines),
        n_capitals=int(((points >= 65) & (points <= 90)).sum()),
        n_exclaims=text.count("!"),
        n_digits=int(((points >= 48) & (points <= 57)).sum()),
        n_distinct_words=len(set(tokens)),
    )
