"""Byte-level BPE encoding and decoding.

A text is split by the tokenizer's pattern.  Each distinct piece starts as an
array of single bytes; merging the two neighbours whose joined bytes have the
lowest rank, again and again until no neighbours have a rank, gives its ids.
Pieces repeat a lot, so their ids are kept.  Decoding joins the bytes of the ids.
"""

from __future__ import annotations

import math
from base64 import b64decode
from hashlib import sha256
from heapq import heapify, heappop, heappush
from itertools import chain

import pandas as pd
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

# How a text is split before merging, with \s spelled out as Unicode white space.
SPLIT = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)
# Most pieces whose ids one Python worker keeps, and the longest piece kept, in characters.
KEPT_PIECES = 400_000
KEPT_LENGTH = 64
# Longest piece, in bytes, whose merges are found by scanning.
SCANNED_LENGTH = 100

Ranks = dict[bytes, int]


def parse_ranks(lines: str) -> Ranks:
    """Ranks from lines that hold a base64 byte string and its rank."""
    return {b64decode(a): int(b) for a, b in (line.split() for line in lines.splitlines() if line)}


def merged(piece: bytes, ranks: Ranks) -> list[bytes]:
    """The byte strings left when no two neighbours can be joined; of equal ranks the left goes first."""
    if piece in ranks:
        return [piece]
    return (_merged_by_scan if len(piece) <= SCANNED_LENGTH else _merged_by_queue)(piece, ranks)


def _merged_by_scan(piece: bytes, ranks: Ranks) -> list[bytes]:
    """Looks through all neighbours for each merge: quickest for the length of a word."""
    rank, none = ranks.get, math.inf
    parts = [piece[k : k + 1] for k in range(len(piece))]
    joins = [rank(piece[k : k + 2], none) for k in range(len(piece) - 1)]
    while joins and (least := min(joins)) < none:
        k = joins.index(least)
        parts[k] += parts.pop(k + 1)
        del joins[k]
        if k < len(joins):
            joins[k] = rank(parts[k] + parts[k + 1], none)
        if k:
            joins[k - 1] = rank(parts[k - 1] + parts[k], none)
    return parts


def _merged_by_queue(piece: bytes, ranks: Ranks) -> list[bytes]:
    """Keeps the possible merges in a heap, so that time stays near linear for any length."""
    parts: list[bytes | None] = [piece[k : k + 1] for k in range(len(piece))]
    after = list(range(1, len(parts) + 1))
    before = list(range(-1, len(parts) - 1))
    queue = []

    def offer(left: int, add) -> None:
        right = after[left]
        if right < len(parts):
            joined = parts[left] + parts[right]
            if (rank := ranks.get(joined)) is not None:
                add((rank, left, joined))

    for left in range(len(parts) - 1):
        offer(left, queue.append)
    heapify(queue)
    while queue:
        _, left, joined = heappop(queue)
        right = after[left]
        if parts[left] is None or right >= len(parts) or parts[left] + parts[right] != joined:
            continue  # one of the two has been joined otherwise since
        parts[left], parts[right] = joined, None
        after[left] = after[right]
        if after[left] < len(parts):
            before[after[left]] = left
        offer(left, lambda x: heappush(queue, x))
        if before[left] >= 0:
            offer(before[left], lambda x: heappush(queue, x))
    return [part for part in parts if part is not None]


class ByteBpe:
    """Encodes texts to ids and back by a table of ranks."""

    def __init__(self, ranks: Ranks):
        self.ranks = ranks
        self.bytes_of = {rank: part for part, rank in ranks.items()}
        self.kept: dict[str, tuple[int, ...]] = {}

    def encode(self, text: str | None) -> list[int]:
        pieces = SPLIT.findall(text or "")
        new = {
            p: tuple(self.ranks[part] for part in merged(p.encode("utf-8", "replace"), self.ranks))
            for p in set(pieces).difference(self.kept)
        }
        known = self.kept
        if new:
            ids = [new[p] if p in new else known[p] for p in pieces]
            if len(known) > KEPT_PIECES:
                known.clear()
            known.update((p, i) for p, i in new.items() if len(p) <= KEPT_LENGTH)
        else:
            ids = map(known.__getitem__, pieces)
        return list(chain.from_iterable(ids))

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.bytes_of.__getitem__, ids))


_encoders: dict[int, ByteBpe] = {}


def encoded(text: Column, rank_lines: str) -> Column:
    """Struct for each text: number of ids, digest of the ids, digest of the bytes they decode to.

    A null text counts as empty.  ``rank_lines``: the content of a rank file.
    """

    @F.pandas_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def encode(texts: pd.Series) -> pd.DataFrame:
        key = hash(rank_lines)
        if key not in _encoders:
            _encoders[key] = ByteBpe(parse_ranks(rank_lines))
        bpe, rows = _encoders[key], []
        for text in texts:
            ids = bpe.encode(text)
            digest = sha256(" ".join(map(str, ids)).encode()).hexdigest()
            rows.append((len(ids), digest, sha256(bpe.decode(ids)).hexdigest()))
        return pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])

    return encode(text)
