"""Packing documents into training sequences under several capacities.

A sequence has room for a number of tokens, a number of documents, and an
attention cost (the sum of the squared piece lengths, which is what attention
within documents costs).  Pieces are placed longest first.  Among the sequences
that can take a piece under every capacity, the best is the one whose remaining
capacities would be smallest by weighted norm, or whose remaining capacities
point most in the direction of the piece by weighted dot product.
"""

from __future__ import annotations

import math
import zlib
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexiscope.llm.subwords import WordIds
from lexiscope.sources.stores import stored

END_ID = (0).to_bytes(4, "little")
# Expected number of pieces that one task packs together.
PIECES_PER_GROUP = 20_000


class Capacities(NamedTuple):
    """Room of a sequence; by default only the tokens bind."""

    tokens: int = 2048
    documents: int | None = None
    attention: int | None = None

    def vector(self) -> np.ndarray:
        return np.array(
            [self.tokens, self.documents or self.tokens, self.attention or self.tokens**2], float
        )


def token_pieces(docs: DataFrame, tokenizer: str, longest: int) -> DataFrame:
    """(doc_id, piece, start, length, ids_crc32) of every document, cut only beyond ``longest``.

    A document is its subword ids and an end id; a null or empty one is just the end id.
    """

    def cut(frames):
        ids_of = WordIds(tokenizer)
        for frame in frames:
            rows = []
            for doc_id, text in zip(frame.doc_id, frame.text):
                ids = ids_of(text) + END_ID
                for piece, at in enumerate(range(0, len(ids), 4 * longest)):
                    own = ids[at : at + 4 * longest]
                    rows.append((doc_id, piece, at // 4, len(own) // 4, zlib.crc32(own)))
            yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select("doc_id", "text").mapInPandas(
        cut, "doc_id long, piece int, start long, length long, ids_crc32 long"
    )


def best_fit(
    lengths: np.ndarray, room: Capacities, rule: str = "norm", weights=(1.0, 1e-3, 1e-3)
) -> np.ndarray:
    """Sequence number for each piece length, from 0.

    ``rule`` is ``norm`` or ``dot``.  A piece that exceeds a capacity by itself
    gets a sequence of its own.
    """
    full, weights = room.vector(), np.asarray(weights, float)
    needs = np.stack([lengths, np.ones(len(lengths)), lengths.astype(float) ** 2], 1) / full
    chosen = np.zeros(len(lengths), np.int64)
    left = np.empty((len(lengths), 3))
    name = np.empty(len(lengths), np.int64)
    open_bins = bins = 0
    least = needs.min(0, initial=1.0)
    for k in np.argsort(-lengths, kind="stable"):
        need = needs[k]
        after = left[:open_bins] - need
        fits = np.flatnonzero((after >= -1e-12).all(1))
        if len(fits):
            if rule == "dot":
                value = -((left[fits] * need) @ weights)
            else:
                value = (after[fits] ** 2) @ weights
            at = fits[value.argmin()]
            left[at] = after[at]
        else:
            at = open_bins
            left[at], name[at] = 1.0 - need, bins
            open_bins += 1
            bins += 1
        chosen[k] = name[at]
        if (left[at] < least - 1e-12).any():  # no piece fits any more
            open_bins -= 1
            left[at], name[at] = left[open_bins], name[open_bins]
    return chosen


def packed(
    docs: DataFrame, tokenizer: str, room: Capacities = Capacities(), rule: str = "norm"
) -> DataFrame:
    """Places every piece of every document: (doc_id, piece, start, length, ids_crc32,
    sequence_id, offset).

    Pieces are dealt to groups of bounded size by a hash, and each group is
    packed on its own, so the sequences left part empty are few per group.
    """
    pieces = stored(token_pieces(docs, tokenizer, room.tokens), "pieces")
    groups = max(1, math.ceil(pieces.count() / PIECES_PER_GROUP))

    def pack(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values(["doc_id", "piece"], ignore_index=True)
        own = best_fit(frame.length.to_numpy(), room, rule)
        frame["sequence_id"] = frame.packed_with.to_numpy(np.int64) * (1 << 32) + own
        frame["offset"] = frame.groupby("sequence_id").length.cumsum() - frame.length
        return frame.drop(columns="packed_with")

    return (
        pieces.withColumn("packed_with", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups)))
        .groupBy("packed_with")
        .applyInPandas(
            pack,
            "doc_id long, piece int, start long, length long, ids_crc32 long, "
            "sequence_id long, offset long",
        )
    )
