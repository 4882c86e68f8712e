"""Language identification by rank-order profiles.

A profile lists the most frequent letter n-grams (one to three letters, word
edges included) of a language, most frequent first.  A text gets the language
whose profile disagrees least with the text's own ranking: the out-of-place
distance adds up how many ranks each n-gram has moved, and the profile length
for an n-gram that the profile lacks.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from lexiscope.llm.texts import spread

UNDETERMINED = "und"
PROFILE_LENGTH = 400
# Expected number of labelled texts per language that the profiles are learned from.
TEXTS_PER_LANGUAGE = 1000
EDGE = np.uint64(1)

Profiles = dict[str, np.ndarray]


@lru_cache(1)
def letter_table() -> np.ndarray:
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def grams(text: str | None) -> np.ndarray:
    """Codes of every 1-, 2- and 3-gram of a text's lower-cased letters, repeats included."""
    if not text:
        return np.zeros(0, np.uint64)
    points = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    letter = letter_table()[points]
    if not letter.any():
        return np.zeros(0, np.uint64)
    after_letter = np.concatenate(([False], letter[:-1]))
    chars = np.where(letter, points + 2, 1)[letter | after_letter].astype(np.uint64)
    chars = np.concatenate(([EDGE], chars, [EDGE] if letter[-1] else [])).astype(np.uint64)
    width = np.uint64(21)
    pairs = (chars[:-1] << width) | chars[1:]
    triples = (pairs[:-1] << width) | chars[2:]
    return np.concatenate((chars[chars != EDGE], pairs, triples[chars[1:-1] != EDGE]))


def ranking(codes: np.ndarray, length: int) -> np.ndarray:
    """The ``length`` most frequent codes, most frequent first, ties by code."""
    kinds, times = np.unique(codes, return_counts=True)
    return kinds[np.argsort(-times, kind="stable")[:length]]


def learn_profiles(
    docs: DataFrame,
    text: str = "text",
    lang: str = "lang",
    key: str = "doc_id",
    length: int = PROFILE_LENGTH,
    texts_per_language: int = TEXTS_PER_LANGUAGE,
) -> Profiles:
    """One profile for each non-null language of ``docs``, from a bounded spread of its texts.

    A language without any letter in its texts gets no profile; no rows give no profiles.
    """
    labelled = docs.select(F.col(key).alias("k"), F.col(text).alias("t"), F.col(lang).alias("l"))
    labelled = labelled.where("l is not null and t is not null")
    totals = {r.l: r["count"] for r in labelled.groupBy("l").count().collect()}
    if not totals:
        return {}
    shares = F.create_map(
        *(F.lit(x) for k, n in totals.items() for x in (k, min(1.0, texts_per_language / n)))
    )

    def counted(frames):
        for frame in frames:
            for language, own in zip(frame.l, frame.t):
                codes, n = np.unique(grams(own), return_counts=True)
                yield pd.DataFrame({"l": language, "code": codes.astype(np.int64), "n": n})

    counts = (
        labelled.where(spread(F.col("k"), shares[F.col("l")]))
        .select("l", "t")
        .mapInPandas(counted, "l string, code long, n long")
        .groupBy("l", "code")
        .agg(F.sum("n").alias("n"))
    )
    by_count = Window.partitionBy("l").orderBy(F.desc("n"), "code")
    top = counts.withColumn("rank", F.row_number().over(by_count)).where(F.col("rank") <= length)
    profiles: dict[str, list] = {}
    for row in top.orderBy("l", "rank").collect():
        profiles.setdefault(row.l, []).append(row.code)
    return {k: np.array(v, np.int64).astype(np.uint64) for k, v in profiles.items()}


class RankOrder:
    """Compares texts with a set of profiles."""

    def __init__(self, profiles: Profiles, length: int = PROFILE_LENGTH):
        self.length = length
        self.profiles = []
        for lang in sorted(profiles):
            order = np.argsort(profiles[lang])
            self.profiles.append((lang, profiles[lang][order], order))

    def identify(self, text: str | None) -> tuple[str, float]:
        """Language and closeness in 0..1; undetermined and 0 without letters or profiles."""
        own = ranking(grams(text), self.length)
        if not len(own) or not self.profiles:
            return UNDETERMINED, 0.0
        ranks, best = np.arange(len(own)), None
        for lang, codes, places in self.profiles:
            at = np.minimum(np.searchsorted(codes, own), len(codes) - 1)
            moved = np.where(codes[at] == own, np.abs(places[at] - ranks), self.length).sum()
            if best is None or moved < best[1]:
                best = lang, moved
        return best[0], 1.0 - float(best[1]) / (self.length * len(own))


def language_of(text: Column, profiles: Profiles, length: int = PROFILE_LENGTH) -> Column:
    """Struct (lang, score) for each text."""

    @F.pandas_udf("lang string, score double")
    def identify(texts: pd.Series) -> pd.DataFrame:
        model = RankOrder(profiles, length)
        return pd.DataFrame([model.identify(t) for t in texts], columns=["lang", "score"])

    return identify(text)
