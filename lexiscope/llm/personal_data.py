"""Finding personal data, also where it is disguised.

Plain e-mail addresses, IP addresses, card and phone numbers are found in the
text as it stands.  Disguised ones are found in a rewritten text: transducers
replace look-alike characters, drop invisible ones, turn "(at)" and "dot" into
signs and spelled digits into figures.  Every transducer keeps its edits, so
that what is found in the rewritten text maps back to the source characters.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from hashlib import sha256
from operator import itemgetter
from typing import NamedTuple
from unicodedata import decimal

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")

Span = tuple[int, int, int]  # start, end, index in KINDS

LOCAL_CHARS = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
NOT_DIGIT = re.compile(r"[^0-9]+")


def passes_luhn(digits: str) -> bool:
    """Whether every second digit from the right, doubled, brings the digit sum to a multiple of 10."""
    own = sum(map(int, digits[-1::-2]))
    return (own + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])) % 10 == 0


def emails(text: str) -> list[Span]:
    """Addresses left to right; the local part is everything allowed before the sign."""
    found, free, at = [], 0, text.find("@")
    while at >= 0:
        before = text[free:at]
        start = free + len(before.rstrip(LOCAL_CHARS))
        match = DOMAIN.match(text, at) if start < at else None
        if match:
            found.append((start, match.end(), 0))
        free = match.end() if match else at + 1
        at = text.find("@", free)
    return found


def plain_spans(text: str) -> list[Span]:
    """Undisguised personal data by start, then kind; matches that fail their check are dropped."""
    found = emails(text)
    for m in IP.finditer(text):
        if all(len(p := part.lstrip("0")) <= 3 and int(p or 0) <= 255 for part in m[0].split(".")):
            found.append((*m.span(), 1))
    for m in CARD.finditer(text):
        if m.end() - m.start() >= 12:
            digits = NOT_DIGIT.sub("", m[0])
            if 12 <= len(digits) <= 19 and passes_luhn(digits):
                found.append((*m.span(), 2))
    if "+" in text:
        for m in PHONE.finditer(text):
            if 9 <= len(NOT_DIGIT.sub("", m[0])) <= 15:
                found.append((*m.span(), 3))
    return sorted(found, key=lambda s: (s[0], s[2]))


# Letters of other scripts that look like the Latin letter below them.
LOOKALIKE_LETTERS = "аеіјорсухАВЕІЈКМНОРСТХѕЅԁԛԝαοριΑΒΕΖΗΙΚΜΝΟΡΤΥΧ"
LATIN_LETTERS = "aeijopcyxABEIJKMHOPCTXsSdqwaopiABEZHIKMNOPTYX"
# Soft hyphen, zero-width space and joiners, direction marks, word joiner, byte-order mark.
INVISIBLE = "­​‌‍‎‏⁠﻿"
# Signs of other widths and shapes: full-width and small at signs and stops, dashes, no-break spaces.
LOOKALIKE_SIGNS = "＠﹫．。․＋﹢‐‑‒–—−－   "
ASCII_SIGNS = "@@...++-------   "
LOOKALIKES = dict(zip(LOOKALIKE_LETTERS + LOOKALIKE_SIGNS, LATIN_LETTERS + ASCII_SIGNS))
ODD = re.compile(f"[{re.escape(INVISIBLE + ''.join(LOOKALIKES))}Ａ-Ｚａ-ｚ]|(?![0-9])\\d")

AT_WORDS = "at|arroba|arobase"
DOT_WORDS = "dot|punkt|punto|point"
# Endings that a domain after a plain word for "@" must have: common ones and all two-letter ones.
TOP_DOMAINS = (
    "com|org|net|edu|gov|mil|int|info|biz|name|pro|mobi|jobs|asia|coop|aero|museum|travel|tel|cat|post|arpa|"
    "dev|app|web|xyz|top|icu|vip|win|bid|one|new|now|page|site|website|online|space|host|hosting|cloud|email|"
    "mail|tech|technology|digital|systems|software|network|solutions|services|support|company|business|"
    "agency|studio|design|media|press|news|blog|wiki|club|group|team|community|social|chat|link|click|live|"
    "life|world|global|international|earth|city|town|shop|store|market|finance|bank|money|capital|fund|"
    "consulting|legal|law|health|care|clinic|doctor|academy|school|college|university|education|science|"
    "institute|foundation|church|games|game|fun|art|photo|photography|gallery|video|film|music|audio|radio|"
    "fashion|style|beauty|fitness|food|cafe|restaurant|bar|pub|hotel|tours|house|homes|land|garden|"
    "berlin|hamburg|koeln|cologne|bayern|wien|tirol|swiss|paris|bzh|london|wales|scot|irish|amsterdam|"
    "madrid|barcelona|eus|gal|nyc|tokyo|moscow|istanbul|africa|google|amazon|apple|[a-z]{2}"
)
BRACKETED = re.compile(
    rf"[\[({{<]\s{{0,3}}(?:(?P<at>{AT_WORDS}|@)|{DOT_WORDS}|\.)\s{{0,3}}[\])}}>]", re.I
)
SPELLED_SIGN = re.compile(rf"\s(?:(?P<at>{AT_WORDS}|@)|{DOT_WORDS})\s", re.I)
DOT_WORD = re.compile(rf"\s(?:{DOT_WORDS})\s", re.I)
# A stop that is spelled out or in brackets.
HIDDEN_STOP = rf"(?:\s(?:{DOT_WORDS})\s|\s?[\[({{<]\s{{0,3}}(?:{DOT_WORDS}|\.)\s{{0,3}}[\])}}>]\s?)"
STOP = rf"(?:\.|{HIDDEN_STOP})"
# A plain word for "@" needs a hidden stop behind it: "available at example.com" is no address.
# After a real or bracketed sign, a domain whose stops are all hidden may have any ending.
SPELLED_ADDRESS = re.compile(
    rf"(?<=[\w.%+-])(?:\s(?:{AT_WORDS}|@)\s(?=[\w-]+(?:\.[\w-]+)*{HIDDEN_STOP})"
    rf"|(?P<sign>@|\s?[\[({{<]\s{{0,3}}(?:{AT_WORDS}|@)\s{{0,3}}[\])}}>]\s?))"
    rf"(?:[\w-]+(?:{STOP}[\w-]+)*{STOP}(?:{TOP_DOMAINS})\b|(?(sign)[\w-]+(?:{HIDDEN_STOP}[a-z][\w-]*)+|(?!)))"
    rf"|(?<=[0-9])(?P<ip>(?:{STOP}[0-9]+){{3}})", re.I
)

# Zero to nine in English, German, French and Spanish; "oh" is read as zero.
DIGIT_WORDS = (
    "zero one two three four five six seven eight nine",
    "null eins zwei drei vier fünf sechs sieben acht neun",
    "zéro un deux trois quatre cinq six sept huit neuf",
    "cero uno dos tres cuatro cinco seis siete ocho nueve",
)
DIGITS = {w: str(k) for words in DIGIT_WORDS for k, w in enumerate(words.split())} | {"oh": "0"}
# "un" is an everyday word: alone it does not hint at a spelled number.
HINTS = DIGITS.keys() - {"un"}
TOKEN = re.compile(r"[^\W_]+")

Edit = tuple[int, int, str]  # start, end, replacement


class Rewritten(NamedTuple):
    """A text after some edits, with what is needed to find the way back."""

    text: str
    starts: list[int]
    edits: list[tuple[int, int, int]]  # end in the new text, start and end in the old one

    def back(self, start: int, end: int) -> tuple[int, int]:
        """The old characters from which the new ones in ``start:end`` were made."""
        return self._old(start)[0], self._old(end - 1)[1]

    def _old(self, at: int) -> tuple[int, int]:
        k = bisect_right(self.starts, at) - 1
        if k < 0:
            return at, at + 1
        new_end, old_start, old_end = self.edits[k]
        if at < new_end:
            return old_start, old_end
        return old_end + at - new_end, old_end + at - new_end + 1


def rewrite(text: str, edits: list[Edit]) -> Rewritten:
    """Applies edits given in order, without overlaps."""
    parts, starts, kept, done, size = [], [], [], 0, 0
    for start, end, new in edits:
        size += start - done
        parts += (text[done:start], new)
        starts.append(size)
        size += len(new)
        kept.append((size, start, end))
        done = end
    return Rewritten("".join((*parts, text[done:])), starts, kept)


def lookalike_edits(text: str) -> list[Edit]:
    if text.isascii():
        return []
    edits = []
    for m in ODD.finditer(text):
        c = m[0]
        if c in INVISIBLE:
            new = ""
        elif c in LOOKALIKES:
            new = LOOKALIKES[c]
        elif "！" <= c <= "～":
            new = chr(ord(c) - 0xFEE0)
        else:
            new = str(decimal(c))
        edits.append((*m.span(), new))
    return edits


def sign_edits(text: str) -> list[Edit]:
    edits = []
    for m in BRACKETED.finditer(text):
        start, end = m.span()
        start -= text[max(0, start - 2) : start].endswith(" ")
        end += text.startswith(" ", end)
        edits.append((start, end, "@" if m["at"] else "."))
    if edits or DOT_WORD.search(text):
        stops = {m.end(): m.start() for m in DOT_WORD.finditer(text)}
        bracketed = {end: start for start, end, new in edits if new == "."}
        done = 0
        for m in SPELLED_ADDRESS.finditer(text):
            for s in SPELLED_SIGN.finditer(text, *m.span()):
                edits.append((*s.span(), "@" if s["at"] else "."))
            # Spelled stops of the local part, from its end back to the match before at most.
            at = done if m["ip"] else m.start()
            while at > done:
                start = at
                while start > done and text[start - 1] in LOCAL_CHARS:
                    start -= 1
                if start == at:
                    break
                if start in stops:
                    at = stops[start]
                    edits.append((at, start, "."))
                else:
                    at = bracketed.get(start, 0)
            done = m.end()
    return apart(edits)


def digit_edits(text: str) -> list[Edit]:
    """Figures for the digit words in runs of three or more digit words and numbers."""
    lowered = text.lower().replace("-", " ").replace(".", " ").replace(",", " ")
    if HINTS.isdisjoint(lowered.split()):
        return []
    edits: list[Edit] = []
    run: list[Edit] = []
    signs: list[Edit] = []  # the word "plus" right before the run
    end = -3

    def close() -> None:
        if len(run) >= 3 and any(new for *_, new in run):
            edits.extend(signs)
            edits.extend(edit for edit in run if edit[2])

    for m in TOKEN.finditer(text):
        word, start = m[0].lower(), m.start()
        joined = 1 <= start - end <= 2 and not text[end:start].strip(" .-")
        digit = DIGITS.get(word, "")
        if digit or word.isdecimal():
            if run and not joined:
                close()
                run, signs = [], []
            elif signs and not run:
                signs = [(signs[0][0], start, "+")] if joined else []
            run.append((start, m.end(), digit))
        else:
            close()
            run, signs = [], [(start, m.end(), "+")] if word == "plus" else []
        end = m.end()
    close()
    return edits


def apart(edits: list[Edit]) -> list[Edit]:
    """Edits in order, without those that overlap an earlier one."""
    kept: list[Edit] = []
    for edit in sorted(edits):
        if not kept or edit[0] >= kept[-1][1]:
            kept.append(edit)
    return kept


def disguised_spans(text: str) -> list[Span]:
    """Personal data of the rewritten text, as spans of the source; none if nothing was rewritten."""
    steps = []
    for transducer in (lookalike_edits, sign_edits, digit_edits):
        if edits := transducer(text):
            steps.append(rewrite(text, edits))
            text = steps[-1].text
    if not steps:
        return []
    found = []
    for start, end, kind in plain_spans(text):
        for step in reversed(steps):
            start, end = step.back(start, end)
        found.append((start, end, kind))
    return found


def personal_spans(text: str | None) -> tuple[list[Span], list[Span]]:
    """Plain spans, and all spans; a null text has none.

    A disguised span is added unless a plain one of its kind holds all of it.
    """
    if not text:
        return [], []
    plain = plain_spans(text)
    by_kind = [[s for s in plain if s[2] == kind] for kind in range(len(KINDS))]

    def held(start: int, end: int, kind: int) -> bool:
        """Plain spans of a kind lie apart, so only the last one to start before can hold another."""
        own = by_kind[kind]
        at = bisect_right(own, start, key=itemgetter(0)) - 1
        return at >= 0 and end <= own[at][1]

    new = {s for s in disguised_spans(text) if not held(*s)}
    return plain, sorted({*plain, *new}, key=lambda s: (s[0], s[2], s[1]))


def written(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, end, kind in spans)


def redact(text: str | None) -> str | None:
    """The text with each span, or run of overlapping spans, replaced by ``[kind]``."""
    edits: list[Edit] = []
    for start, end, kind in personal_spans(text)[1]:
        if edits and start < edits[-1][1]:
            edits[-1] = (edits[-1][0], max(end, edits[-1][1]), edits[-1][2])
        else:
            edits.append((start, end, f"[{KINDS[kind]}]"))
    return rewrite(text, edits).text if edits else text


def personal_data_of(text: Column) -> Column:
    """Struct for each text: plain spans by kind, a digest of them, and all spans as text."""

    @F.pandas_udf("n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, spans string")
    def find(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            plain, spans = personal_spans(text)
            kinds = [s[2] for s in plain]
            digest = sha256(written(plain).encode()).hexdigest()
            rows.append((*map(kinds.count, range(4)), digest, written(spans)))
        return pd.DataFrame(
            rows, columns=["n_email", "n_ip", "n_card", "n_phone", "base_sha256", "spans"]
        )

    return find(text)


def redacted(text: Column) -> Column:
    """Each text without its personal data; null stays null."""

    @F.pandas_udf("string")
    def clean(texts: pd.Series) -> pd.Series:
        return texts.map(redact)

    return clean(text)
