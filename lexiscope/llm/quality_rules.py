"""Quality rules whose cutoffs carry a bound on false rejections.

Each rule rejects texts in which one surface measure is too high.  Cutoffs are
set per stratum (a language, say) from labelled texts.  Half of the good texts
propose nested sets of cutoffs, from lenient to strict, as upper quantiles of
each measure.  The other half tests each set as a whole: an exact binomial
upper bound on its share of rejected good texts must stay under the allowed
rate.  The error level is divided by the number of tests in all strata, so the
promise holds for every stratum at once.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexiscope.llm.texts import Surface, surface
from lexiscope.plans.joins import small_side
from lexiscope.sources.stores import stored

# Base limits: fewer words, or a larger share of repeated words, always fail.
MIN_WORDS = 50
MAX_REPEATED_SHARE = 0.5

# Shares of good texts that may lie above each measure's cutoff, lenient first.
TAILS = (0.0, 0.0005, 0.002, 0.005, 0.01)
MAX_FALSE_REJECTION = 0.05
CONFIDENCE = 0.95

MEASURES = {
    "symbols": "n_symbols / n_words",
    "capitals": "n_capitals / word_chars",
    "exclaims": "n_exclaims / n_words",
    "digits": "n_digits / word_chars",
    "dup_lines": "n_dup_lines / n_lines",
    "repeats": "n_repeat_words / n_words",
    "word_length": "word_chars / n_words",
}

Cutoffs = dict[str, dict[str, float]]


def surface_of(text: Column) -> Column:
    """Struct of the surface counts of each text; all 0 for a null one."""

    @F.pandas_udf(", ".join(f"{name} long" for name in Surface._fields))
    def measure(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([surface(t) for t in texts], columns=Surface._fields)

    return measure(text)


def base_failed() -> Column:
    repeated = F.col("n_repeat_words") > MAX_REPEATED_SHARE * F.col("n_words")
    return (F.col("n_words") < MIN_WORDS) | repeated


def measured(docs: DataFrame, stratum: str = "lang") -> DataFrame:
    """(doc_id, stratum, surface counts) for every row; a null stratum is the stratum ''."""
    return docs.select(
        "doc_id",
        F.coalesce(F.col(stratum), F.lit("")).alias("stratum"),
        surface_of(F.col("text")).alias("s"),
    ).select("doc_id", "stratum", "s.*")


def binomial_upper_bound(hits: int, trials: int, error: float) -> float:
    """Exact (Clopper-Pearson) upper bound of a rate at one-sided level ``error``."""
    if hits >= trials:
        return 1.0

    def at_most_hits(p: float) -> float:
        logs = [
            math.lgamma(trials + 1) - math.lgamma(k + 1) - math.lgamma(trials - k + 1)
            + k * math.log(p) + (trials - k) * math.log1p(-p)
            for k in range(hits + 1)
        ]
        return sum(map(math.exp, logs))

    low, high = hits / trials, 1.0
    for _ in range(60):
        middle = (low + high) / 2
        if middle in (0.0, 1.0):
            break
        low, high = (middle, high) if at_most_hits(middle) > error else (low, middle)
    return high


def _rejected(cutoffs: Column) -> Column:
    """Whether any measure exceeds its entry in an array of cutoffs."""
    over = [F.expr(f"try_divide({e.replace(' / ', ', ')})") > cutoffs[k]
            for k, e in enumerate(MEASURES.values())]
    return F.coalesce(F.greatest(*over), F.lit(False))


def certified_cutoffs(
    measures: DataFrame,
    labels: DataFrame,
    max_false_rejection: float = MAX_FALSE_REJECTION,
    confidence: float = CONFIDENCE,
) -> Cutoffs:
    """Cutoffs of each stratum, by measure, learned from all labelled rows.

    ``measures`` comes from :func:`measured`; ``labels`` has doc_id and quality
    (1 good, 0 bad; null rows are ignored).  Among the sets that pass the test,
    the most lenient one that still rejects nearly as many bad texts as any is
    taken.  A stratum with too few good texts to prove anything gets none.
    """
    known = labels.where("quality is not null").select("doc_id", "quality").distinct()
    rows = measures.where(~base_failed()).join(known, "doc_id")
    rows = rows.withColumn("proposes", F.pmod(F.xxhash64("doc_id"), F.lit(2)) == 0)
    levels = F.array(*(F.lit(1 - t) for t in TAILS))
    proposals = rows.where("proposes and quality = 1").groupBy("stratum").agg(
        *(F.percentile_approx(F.expr(f"try_divide({e.replace(' / ', ', ')})"), levels, 10000)
          .alias(name) for name, e in MEASURES.items())
    ).collect()
    if not proposals:
        return {}
    sets = [
        (p.stratum, k, [p[name][k] for name in MEASURES])
        for p in proposals if all(p[name] for name in MEASURES) for k in range(len(TAILS))
    ]
    # Strata times tails rows: as many as there are languages, so safe to broadcast.
    tried = measures.sparkSession.createDataFrame(
        sets, "stratum string, strictness int, cutoffs array<double>"
    )
    results = (
        rows.where("not proposes or quality = 0")
        .join(F.broadcast(tried), "stratum")
        .groupBy("stratum", "strictness", "cutoffs")
        .agg(
            F.count_if(F.col("quality") == 1).alias("good"),
            F.count_if((F.col("quality") == 1) & _rejected(F.col("cutoffs"))).alias("lost"),
            F.count_if((F.col("quality") == 0) & _rejected(F.col("cutoffs"))).alias("caught"),
        )
        .orderBy("stratum", "strictness")
        .collect()
    )
    error = (1 - confidence) / max(1, len(sets))
    passed: dict[str, list] = {}
    for r in results:
        if r.good and binomial_upper_bound(r.lost, r.good, error) <= max_false_rejection:
            passed.setdefault(r.stratum, []).append(r)
    chosen = {}
    for stratum, options in passed.items():
        enough = 0.98 * max(r.caught for r in options)
        best = next(r for r in options if r.caught >= enough)
        chosen[stratum] = dict(zip(MEASURES, best.cutoffs))
    return chosen


def judged(measures: DataFrame, cutoffs: Cutoffs) -> DataFrame:
    """``measures`` with ``base_failed`` and ``kept``; strata without cutoffs only face the base."""
    verdict = F.lit(False)
    if cutoffs:
        by_stratum = F.create_map(*(
            x for stratum, c in cutoffs.items()
            for x in (F.lit(stratum), F.array(*(F.lit(float(c[name])) for name in MEASURES)))
        ))
        verdict = _rejected(by_stratum[F.col("stratum")])
    return measures.withColumn("base_failed", base_failed()).withColumn(
        "kept", ~F.col("base_failed") & ~verdict
    )


def quality_verdicts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row for each row of ``docs``: surface counts, ``base_failed`` and ``kept``."""
    measures = stored(measured(docs), "surface")
    return judged(measures, certified_cutoffs(measures, labels))


def kept_rows(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose own text passes the rules, with the columns of ``docs``.

    Only labelled rows are measured to learn the cutoffs; all rows are then
    judged where they are, so null and repeated ids change nothing.
    """
    known = small_side(labels.where("quality is not null").select("doc_id").distinct())
    measures = stored(measured(docs.join(known, "doc_id", "left_semi")), "surface")
    cutoffs = certified_cutoffs(measures, labels)
    rows = docs.select(
        F.struct("*").alias("row"), F.coalesce("lang", F.lit("")).alias("stratum"),
        surface_of(F.col("text")).alias("s"),
    ).select("row", "stratum", "s.*")
    return judged(rows, cutoffs).where("kept").select("row.*")
