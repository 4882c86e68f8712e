"""Chat records of many layouts as training texts with a loss mask.

Records come as they were published: a prompt with its completion, an
instruction with its input and output, a list of messages, or one turn a row.
Which layout a record has is told by a fingerprint: the hash of those known
nested field paths that it holds.  The fingerprint selects a declarative
mapping from paths to turns, so a new layout is one more entry of ``LAYOUTS``.

In the text, each turn stands between ``<turn role>`` and ``</turn>``.  Where a
record's own text holds the start of such a mark, a backslash goes in, and comes out again
on reading.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

END = "\n</turn>\n"
TRAINED_ROLE = "assistant"

# Turns of each layout as (role, path of the text).  A role that starts with "$" is a
# path too.  Several paths joined by "+" give one text, with a blank line between.
SINGLE_LAYOUTS = [
    [("user", "$.prompt"), ("assistant", "$.completion")],
    [("user", "$.prompt"), ("assistant", "$.response")],
    [("user", "$.question"), ("assistant", "$.answer")],
    [("user", "$.instruction"), ("assistant", "$.output")],
    [("user", "$.instruction+$.input"), ("assistant", "$.output")],
]
LAYOUTS = [
    [("$.role", "$.text")],
    [("$.role", "$.content")],
    [("$.messages[*].role", "$.messages[*].content")],
    [("$.conversations[*].from", "$.conversations[*].value")],
    *SINGLE_LAYOUTS,
    *([("system", "$.system"), *layout] for layout in SINGLE_LAYOUTS),
]
# Names that some layouts use for the common roles.
ROLE_NAMES = {"$.conversations[*].from": {"human": "user", "gpt": "assistant"}}


def paths_of(layout: list[tuple[str, str]]) -> list[str]:
    """The nested field paths that a record of the layout holds."""
    return sorted({p for turn in layout for part in turn for p in part.split("+") if p.startswith("$")})


KNOWN_PATHS = sorted({p for layout in LAYOUTS for p in paths_of(layout)})


def _paths_hash(paths: Column) -> Column:
    return F.xxhash64(F.array_join(paths, "\n"))


def fingerprint(record: Column) -> Column:
    """Hash of the known field paths in a variant ``record``; other fields do not change it.

    A field counts with a null value too.  A list shows its fields in its first entry.
    """
    held = [
        F.when(F.try_variant_get(record, path.replace("[*]", "[0]"), "variant").isNotNull(), F.lit(path))
        for path in KNOWN_PATHS
    ]
    return _paths_hash(F.array_compact(F.array(*held)))


def _text(record: Column, paths: str) -> Column:
    parts = [F.try_variant_get(record, p, "string") for p in paths.split("+")]
    if len(parts) == 1:
        return parts[0]
    return F.concat_ws("\n\n", *(F.when(part != "", part) for part in parts))


def _turn(role: Column, text: Column) -> Column:
    return F.struct(F.coalesce(role, F.lit("")).alias("role"), F.coalesce(text, F.lit("")).alias("text"))


def _mapped(record: Column, layout: list[tuple[str, str]]) -> Column:
    """Array of the record's turns, read by one layout."""
    role, text = layout[0]
    if "[*]" in role:
        entries, role_field = role.split("[*].")
        text_field = text.split("[*].")[1]
        found = F.try_variant_get(record, entries, f"array<struct<`{role_field}` string, `{text_field}` string>>")
        names = ROLE_NAMES.get(role, {})

        def common(name: Column) -> Column:
            return reduce(lambda kept, old: F.when(name == old, F.lit(names[old])).otherwise(kept), names, name)

        return F.transform(found, lambda e: _turn(common(e[role_field]), e[text_field]))
    return F.array(*(
        _turn(F.try_variant_get(record, r, "string") if r.startswith("$") else F.lit(r), _text(record, t))
        for r, t in layout
    ))


def turns_of(record: Column, layout: Column) -> Column:
    """Array of (role, text) of a variant ``record`` by its fingerprint; null for an unknown layout."""
    found = F.lit(None).cast("array<struct<role: string, text: string>>")
    for known in LAYOUTS:
        own = _paths_hash(F.array(*map(F.lit, paths_of(known))))
        found = F.when(layout == own, _mapped(record, known)).otherwise(found)
    return found


def escaped(text: Column) -> Column:
    """``text`` without anything that reads like a mark: ``</turn>`` becomes ``</\\turn>``."""
    return F.regexp_replace(text, r"(</?\\*+)turn", r"$1\\turn")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"(</?)\\(\\*+turn)", "$1$2")


def formatted(records: DataFrame) -> DataFrame:
    """(conv_id, segments) from ``records`` (conv_id, turn, record), a variant in any known layout.

    A conversation's records follow one another by ``turn``, null last; equal
    ones by their content.  ``segments`` are (text, trained): joined, their texts are the
    conversation, and ``trained`` marks what an assistant said.  Null texts and
    roles count as empty.  A record of unknown layout adds no turn; a
    conversation without any turn keeps its row, with no segments.
    """
    read = records.select("conv_id", "turn", "record", fingerprint(F.col("record")).alias("layout")).select(
        "conv_id", "turn", F.posexplode_outer(turns_of(F.col("record"), F.col("layout"))).alias("place", "said")
    )
    # Roles are written like parts of a web address, so that none can end its mark.
    start = F.concat(F.lit("<turn "), F.url_encode("said.role"), F.lit(">\n"))
    piece = F.struct(
        F.col("turn").isNull().alias("unplaced"), "turn", "place",
        start.alias("start"), escaped(F.col("said.text")).alias("text"),
        (F.col("said.role") == TRAINED_ROLE).alias("trained"),
    )
    whole = read.select("conv_id", F.when(F.col("said").isNotNull(), piece).alias("piece"))
    pieces = F.array_sort(F.collect_list("piece"))

    def segment(text: Column, trained: Column) -> Column:
        return F.struct(text.alias("text"), trained.alias("trained"))

    segments = F.flatten(F.transform("pieces", lambda p: F.array(
        segment(p["start"], F.lit(False)), segment(p["text"], p["trained"]), segment(F.lit(END), F.lit(False))
    )))
    return whole.groupBy("conv_id").agg(pieces.alias("pieces")).select("conv_id", segments.alias("segments"))


def conversation_text(segments: Column) -> Column:
    return F.array_join(segments["text"], "")


def read_turns(text: Column) -> Column:
    """Array of (role, text): the turns of a formatted conversation."""
    blocks = F.filter(F.split(text, END, -1), lambda block: block != "")

    def turn(block: Column) -> Column:
        halves = F.split(block, ">\n", 2)
        role = F.url_decode(F.substring(halves[0], len("<turn ") + 1, 1 << 30))
        return F.struct(role.alias("role"), unescaped(halves[1]).alias("text"))

    return F.transform(blocks, turn)


def trained_text(segments: Column) -> Column:
    """All text under the loss mask, as it was said."""
    under_mask = F.filter(segments, lambda s: s["trained"])
    return F.array_join(F.transform(under_mask, lambda s: unescaped(s["text"])), "")
