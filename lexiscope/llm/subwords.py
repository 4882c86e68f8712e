"""Subword ids of whole texts, encoding each distinct word once.

The tokenizer splits texts at white space before anything else, so the ids of a
text are those of its words in turn.  Words repeat a lot; their ids are kept.
Words of printable ASCII and accented Latin-1 letters need no normalising beyond
lower case, so their parts go straight to the merges; all others take the
tokenizer's full path.  Kept ids belong to one ``WordIds`` and go with it, so a
worker's memory is free again when its task ends.
"""

from __future__ import annotations

import os
import re
import struct

from lexiscope.llm.texts import words

# Most words whose ids are kept at a time, and the longest word kept, in bytes.
KEPT_WORDS = 200_000
KEPT_LENGTH = 64

# Words that only lower case can change, and how the tokenizer splits them before merging.
PLAIN = re.compile("[!-~À-ÖØ-öø-ÿ]+")
PARTS = re.compile("'s|'t|'re|'ve|'m|'ll|'d|[a-zß-öø-ÿ]+|[0-9]|[^a-zß-öø-ÿ0-9]+")


def byte_sign(byte: int) -> str:
    """The character by which byte-level vocabularies write a byte from 127 up.

    Printable ones stand for themselves; 127 to 160 and 173 have signs of their own.
    """
    if 127 <= byte <= 160:
        return chr(byte + 162)
    return chr(323) if byte == 173 else chr(byte)


LETTER_SIGNS = {
    c: "".join(map(byte_sign, chr(c).encode())) for c in range(ord("ß"), ord("ÿ") + 1)
}


def read_text(path: str) -> str:
    with open(path, encoding="utf-8") as file:
        return file.read()


def packed_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


class WordIds:
    """Ids of texts as little-endian unsigned 32-bit numbers."""

    def __init__(self, definition: str):
        """``definition``: the content of a tokenizers JSON file that splits at white space."""
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True
        self.merges = self.tokenizer.model
        self.kept: dict[bytes, bytes] = {}

    def of_words(self, tokens: list[bytes]) -> list[bytes]:
        missing = list(set(tokens).difference(self.kept))
        if not missing:
            return list(map(self.kept.__getitem__, tokens))
        new, others, merge = {}, [], self.merges.tokenize
        for w in missing:
            text = w.decode("utf-8", "replace")
            if not PLAIN.fullmatch(text):
                others.append(w)
                continue
            text = text.lower()
            parts = [text] if text.isalpha() else PARTS.findall(text)
            if not text.isascii():
                parts = [part.translate(LETTER_SIGNS) for part in parts]
            new[w] = packed_ids([t.id for part in parts for t in merge(part)])
        texts = [w.decode("utf-8", "replace") for w in others]
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        new.update((w, packed_ids(e.ids)) for w, e in zip(others, found))
        known = self.kept
        ids = [new[w] if w in new else known[w] for w in tokens]
        if len(known) > KEPT_WORDS:
            known.clear()
        known.update((w, i) for w, i in new.items() if len(w) <= KEPT_LENGTH)
        return ids

    def __call__(self, text: str | None) -> bytes:
        return b"".join(self.of_words(words(text)))
