"""Log probabilities of whole texts, by word counts alone and by a language model.

The model mixes two predictions of each word: the attention model spells it from
the subwords before it, and the word counts know whole words.

Word counts and the attention model cover all training texts.  The model first
meets a few texts in one task, so that all tasks start from common ground; each
task then reads its share of all texts, and the weights are averaged.

The most frequent words travel to every task as a table of bounded size; the
others meet their counts in a join, so the vocabulary may grow without limit.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Iterator
from copy import deepcopy

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexiscope.llm.attention_lm import AttentionModel, Subwords, subword_classes
from lexiscope.llm.subwords import WordIds
from lexiscope.llm.texts import spread, words
from lexiscope.sources.stores import stored

SMOOTHING = 0.1
# Words whose counts are sent to every task.
FREQUENT_WORDS = 100_000
# Expected number of texts that the attention model meets before it reads all of them.
FIRST_TEXTS = 1500
# Words that one task trains on, about; more words are dealt to more tasks.
WORDS_PER_TASK = 2_000_000
# Texts whose windows are shuffled together in training.
TEXTS_SHUFFLED = 256
# Weights that travel in one row when the tasks' models are averaged.
WEIGHTS_PER_ROW = 1 << 16
TEXTS_AT_ONCE = 32
# Weight of the word counts in the mixture; the attention model has the rest.
COUNTS_WEIGHT = 0.5


def lowered(text: str | None) -> list[bytes]:
    """The words of a text with A-Z in lower case."""
    return [w.lower() for w in words(text)]


def word_counts(texts: DataFrame) -> DataFrame:
    """(word, n) over all rows of ``texts``."""

    def counted(frames):
        for frame in frames:
            for at in range(0, len(frame), 2000):
                times: Counter = Counter()
                for text in frame.text[at : at + 2000]:
                    times.update(lowered(text))
                yield pd.DataFrame({
                    "word": [w.decode("utf-8", "replace") for w in times], "n": list(times.values())
                })

    return (
        texts.select("text").mapInPandas(counted, "word string, n long")
        .groupBy("word").agg(F.sum("n").alias("n"))
    )


def subword_counts(counts: DataFrame, tokenizer: str, ends: int) -> tuple[np.ndarray, np.ndarray]:
    """How often each subword id occurs in texts with these word counts, and how often it ends a word.

    The end of a text, which occurs ``ends`` times, is one more id after those of the tokenizer.
    """

    def split(frames):
        ids_of = WordIds(tokenizer)
        for frame in frames:
            own = [np.frombuffer(i, "<u4") for i in ids_of.of_words([w.encode() for w in frame.word])]
            own, times = zip(*((i, n) for i, n in zip(own, frame.n) if len(i))) if any(map(len, own)) else ([], [])
            if own:
                n = np.bincount(np.concatenate(own), np.repeat(times, [len(i) for i in own]))
                last = np.bincount([i[-1] for i in own], times, len(n))
                at = np.flatnonzero(n)
                yield pd.DataFrame({"id": at, "n": n[at].astype(np.int64), "last": last[at].astype(np.int64)})

    found = counts.mapInPandas(split, "id long, n long, last long").groupBy("id").agg(F.sum("n"), F.sum("last"))
    size = WordIds(tokenizer).tokenizer.get_vocab_size()
    result = np.zeros((2, size + 1))
    for subword, *n in found.collect():  # at most one row for each id of the tokenizer
        result[:, subword] = n
    result[:, size] = ends
    return result[0], result[1]


def text_codes(words_ids: list[bytes], subwords: Subwords) -> np.ndarray:
    """Codes of a text for the attention model, from the ids of each of its words; the end of the text comes last."""
    ids = np.frombuffer(b"".join(words_ids), "<u4")
    codes = np.empty(len(ids) + 1, np.int64)
    codes[:-1] = 2 * subwords.class_of[ids]
    codes[-1] = 2 * subwords.class_of[-1] + 1
    last = np.cumsum([len(i) // 4 for i in words_ids if i], dtype=np.int64) - 1
    codes[last] += 1
    return codes


def averaged(
    texts: DataFrame, model: AttentionModel, learn: Callable[[AttentionModel, Iterator], int]
) -> None:
    """Lets every task ``learn`` from its texts, and gives the model the mean of their weights.

    ``learn`` returns how many windows a task has read, by which its weights count.
    """

    def trained(frames):
        own = deepcopy(model)
        if seen := learn(own, frames):
            row = own.flat_weights()
            for part, at in enumerate(range(0, len(row), WEIGHTS_PER_ROW)):
                values = row[at : at + WEIGHTS_PER_ROW].astype("<f4").tobytes()
                yield pd.DataFrame({"part": [part], "seen": [seen], "weights": [values]})

    def mean(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values(["seen", "weights"])
        rows = np.stack([np.frombuffer(w, "<f4") for w in frame.weights])
        found = np.average(rows, 0, frame.seen.to_numpy(float)).astype("<f4").tobytes()
        return pd.DataFrame({"part": frame.part[:1], "weights": [found]})

    parts = (
        texts.mapInPandas(trained, "part int, seen long, weights binary")
        .groupBy("part").applyInPandas(mean, "part int, weights binary").collect()
    )
    if parts:
        model.set_weights(np.concatenate([np.frombuffer(r.weights, "<f4") for r in sorted(parts)]))


def train(
    model: AttentionModel, training: DataFrame, texts: int, n_words: int, subwords: Subwords, tokenizer: str
) -> None:
    """Trains on some texts in one task, then on all ``texts`` texts in as many tasks as they need."""

    def batches(frames):
        ids_of = WordIds(tokenizer)
        for frame in frames:
            for at in range(0, len(frame), TEXTS_SHUFFLED):
                own = frame.text[at : at + TEXTS_SHUFFLED]
                yield [text_codes(ids_of.of_words(lowered(t)), subwords) for t in own]

    first = training.where(spread(F.col("doc_id"), min(1.0, FIRST_TEXTS / max(1, texts))))
    first = first.select("doc_id", "text").repartition(1).sortWithinPartitions("doc_id", "text")
    averaged(first, model, lambda own, frames: own.fit(t for batch in batches(frames) for t in batch))
    tasks = max(1, math.ceil(n_words / WORDS_PER_TASK))
    averaged(
        training.select("text").coalesce(tasks), model, lambda own, frames: own.read(batches(frames))
    )


def text_scores(docs: DataFrame, held_out: Column, tokenizer: str) -> DataFrame:
    """(doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score) for every row.

    Rows where ``held_out`` is false are learned from.  A text is its words and
    one end; a null text is just the end.  Without any training text every base
    probability is 1 and the model is untrained.
    """
    rows = docs.select("doc_id", "text", held_out.alias("held_out"))
    training = rows.where("not held_out")
    counts = stored(word_counts(training), "word_counts")
    texts = training.count()
    kinds, total = counts.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    total, kinds = total + texts, kinds + (texts > 0)
    room = total + SMOOTHING * (kinds + 1)

    def log_share(n: float) -> float:
        return math.log10((n + SMOOTHING) / room)

    frequent = {
        r.word.encode(): log_share(r.n) for r in counts.orderBy(F.desc("n"), "word").limit(FREQUENT_WORDS).collect()
    }
    subwords = subword_classes(*subword_counts(counts, tokenizer, texts))

    model = AttentionModel(subwords.log_class, subwords.end_odds)
    train(model, training, texts, total, subwords, tokenizer)
    end = log_share(texts)

    def spelled(ids: list[list[bytes]]) -> np.ndarray:
        """Log10 probability that the attention model gives each word, ends included."""
        each = model.score([text_codes(own, subwords) for own in ids])
        sums = np.concatenate(([0.0], np.cumsum(each, dtype=np.float64))) / math.log(10)
        return np.diff(sums[np.cumsum([0, *(n for own in ids for n in (*(len(i) // 4 for i in own), 1))])])

    def scored(frames):
        ids_of = WordIds(tokenizer)
        for frame in frames:
            for at in range(0, len(frame), TEXTS_AT_ONCE):
                part = frame[at : at + TEXTS_AT_ONCE]
                tokens = [lowered(t) for t in part.text]
                model_says = spelled([ids_of.of_words(own) for own in tokens])
                rows, done = [], 0
                for own in tokens:
                    says = model_says[done : done + len(own) + 1]
                    done += len(own) + 1
                    known = np.array([*(frequent.get(w, np.nan) for w in own), end])
                    rare = np.flatnonzero(np.isnan(known))
                    both = np.log10(COUNTS_WEIGHT * 10**known + (1 - COUNTS_WEIGHT) * 10**says)
                    rows.append((
                        len(known), len(known) - len(rare) - (texts == 0),
                        math.fsum(known[~np.isnan(known)]), np.nansum(both),
                        [own[k].decode("utf-8", "replace") for k in rare], says[rare],
                    ))
                names = ["n_tokens", "n_frequent", "base", "mixed", "rare", "rare_says"]
                found = pd.DataFrame(rows, columns=names)
                yield found.assign(doc_id=part.doc_id.array, held_out=part.held_out.array)

    scores = stored(
        rows.mapInPandas(
            scored,
            "doc_id long, held_out boolean, n_tokens long, n_frequent long, base double, "
            "mixed double, rare array<string>, rare_says array<float>",
        ).withColumn("row", F.monotonically_increasing_id()),
        "scores",
    )
    n = F.coalesce("n", F.lit(0))
    known = (n + SMOOTHING) / F.lit(room)
    mixed = COUNTS_WEIGHT * known + (1 - COUNTS_WEIGHT) * F.pow(F.lit(10.0), "rare_says")
    others = (
        scores.select("row", F.explode(F.arrays_zip("rare", "rare_says")).alias("r"))
        .select("row", F.col("r.rare").alias("word"), "r.rare_says")
        .join(counts, "word", "left")
        .groupBy("row")
        .agg(
            F.sum(F.log10(known)).alias("rare_base"),
            F.sum(F.log10(mixed)).alias("rare_mixed"),
            F.count_if(n > 0).alias("n_rare"),
        )
    )
    return scores.drop("rare", "rare_says").join(others, "row", "left").select(
        "doc_id", "held_out", "n_tokens",
        (F.col("n_frequent") + F.coalesce("n_rare", F.lit(0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("base") + F.coalesce("rare_base", F.lit(0.0))).alias("base_score"),
        (F.col("mixed") + F.coalesce("rare_mixed", F.lit(0.0))).alias("score"),
    )
