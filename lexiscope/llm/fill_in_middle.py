"""Fill-in-the-middle examples: texts cut in three, with the middle moved to the end.

A text is a sequence of units, each a word with the white space before it.  The
number of units is counted first; the two cuts are drawn from it by a hash of
the row's key.  One pattern per row, with the numbers of units written into it as
possessive counts, then captures prefix, middle and suffix in a single match.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNIT = r"(?:[\x20\x09-\x0D]*+[^\x20\x09-\x0D]++|[\x20\x09-\x0D]++)"
MARKERS = {"prefix": "<P>", "suffix": "<S>", "middle": "<M>"}
ANY_MARKER = "|".join(MARKERS.values())

# Order of the parts in the output, each behind its marker.
FORMS = {"psm": ("prefix", "suffix", "middle"), "spm": ("suffix", "prefix", "middle")}


class Rates(NamedTuple):
    """Percentages of texts to cut, and of suffix-first ones among those."""

    cut: int = 50
    suffix_first: int = 80


def draws(key: Column, seed: int) -> list[Column]:
    """Four numbers of 32 bits from the SHA-256 of seed and key; a null key counts as an empty one."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digest, 8 * k + 1, 8), 16, 10).cast("long") for k in range(4)]


def _template(form: str) -> str:
    """Replacement that writes the captured parts in the order of ``form``."""
    group = {"prefix": "$1", "middle": "$2", "suffix": "$3"}
    return "".join(MARKERS[part] + group[part] for part in FORMS[form])


def fill_in_middle(docs: DataFrame, seed: int = 42, rates: Rates = Rates()) -> DataFrame:
    """``docs`` (doc_id, text) as (doc_id, n, form, output), one row for each.

    ``n`` is the number of units.  Null and empty texts, texts that hold a marker
    and those that the draw leaves whole have the form ``plain`` and stay as they
    are.  Rows with the same id are cut by the same draws.
    """
    first, second, whether, order = draws(F.col("doc_id"), seed)
    text = F.coalesce(F.col("text"), F.lit(""))
    counted = docs.select("doc_id", text.alias("text")).select(
        "doc_id", "text", F.regexp_count("text", F.lit(UNIT)).cast("long").alias("n")
    )
    plain = (F.col("text") == "") | F.col("text").rlike(ANY_MARKER) | (whether % 100 >= rates.cut)
    form = F.when(plain, "plain").when(order % 100 < rates.suffix_first, "spm").otherwise("psm")
    cuts = [h % (F.col("n") + 1) for h in (first, second)]
    placed = counted.select(
        "*", form.alias("form"), F.least(*cuts).alias("start"), F.greatest(*cuts).alias("end")
    )
    pattern = F.concat(
        F.lit(rf"(?s)\A({UNIT}{{"), F.col("start").cast("string"),
        F.lit(rf"}}+)({UNIT}{{"), (F.col("end") - F.col("start")).cast("string"), F.lit(r"}+)(.*+)\z"),
    )
    moved = F.regexp_replace(
        "text", pattern, F.when(F.col("form") == "spm", _template("spm")).otherwise(_template("psm"))
    )
    return placed.select(
        "doc_id", "n", "form", F.when(F.col("form") == "plain", F.col("text")).otherwise(moved).alias("output")
    )


def parts(output: Column, form: Column) -> Column:
    """Struct of prefix, middle and suffix of an output; null for plain ones."""
    pieces = F.split(output, ANY_MARKER)

    def struct(name: str) -> Column:
        return F.struct(*(pieces[FORMS[name].index(p) + 1].alias(p) for p in ("prefix", "middle", "suffix")))

    return F.when(form == "spm", struct("spm")).when(form == "psm", struct("psm"))


def restored(output: Column, form: Column) -> Column:
    """The text from which :func:`fill_in_middle` made the output."""
    cut = parts(output, form)
    return F.when(form == "plain", output).otherwise(F.concat(cut["prefix"], cut["middle"], cut["suffix"]))
