"""Format conversations as training text with Spark expressions only.

The turns of a conversation are collected and sorted, adjacent turns of one
role are merged into a block, and the blocks are written with marks around
them. The result is a list of segments, each with a label that tells whether
the model learns from it; joined, the segments are the training text.
Control strings inside texts get a backslash after their first character, so
no text can forge a turn, and lose it again when read back.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, NEXT, END = "<|im_start|>", "<|im_next|>", "<|im_end|>\n"
#: What tokenizers may read as control strings, after the opening bracket: <|name|>, <s>, <SYS>, [INST] and their closing forms.
CONTROL = r"(\|\w++\|>|/?s>|/?SYS>|/?INST\])"


def escape(text: Column) -> Column:
    """The text with one backslash more after the first character of each control string."""
    return F.regexp_replace(text, r"([<\[])(\\*+)" + CONTROL, r"$1$2\\$3")


def unescape(text: Column) -> Column:
    """The text that :func:`escape` was given."""
    return F.regexp_replace(text, r"([<\[])\\(\\*+)" + CONTROL, "$1$2$3")


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value worked out once however often it is used."""
    return F.transform(F.array(value), use)[0]


def _blocks(turns: Column) -> Column:
    """Merge adjacent turns of one role: an array of (role, texts), in time linear in the turns."""
    def merge(starts: Column) -> Column:
        until = lambda k: F.coalesce(F.get(starts, k + 1), F.size(turns))
        return F.transform(starts, lambda s, k: F.struct(
            turns[s]["role"].alias("role"), F.transform(F.slice(turns, s + 1, until(k) - s), lambda t: t["text"]).alias("texts")))
    begins = lambda i: ~turns[i]["role"].eqNullSafe(F.get(turns, i - 1)["role"])
    return _once(F.filter(F.sequence(F.lit(0), F.size(turns) - 1), begins), merge)


def _segments(block: Column, learned: tuple[str, ...]) -> Column:
    """A block's segments; texts of learned roles stand alone, and everything else is unlabelled."""
    segment = lambda label, text: F.struct(F.lit(label).alias("label"), text.alias("text"))
    role = F.replace(F.replace(block["role"], F.lit("%"), F.lit("%25")), F.lit("\n"), F.lit("%0A"))
    head = F.concat(F.lit(START), escape(role), F.lit("\n"))
    texts = F.transform(block["texts"], escape)
    apart = F.flatten(F.transform(texts, lambda t, i: F.array(segment(False, F.when(i == 0, head).otherwise(NEXT)), segment(True, t))))
    whole = F.array(segment(False, F.concat(head, F.array_join(texts, NEXT), F.lit(END))))
    return F.when(block["role"].isin(*learned), F.concat(apart, F.array(segment(False, F.lit(END))))).otherwise(whole)


def format_conversations(turns: DataFrame, learned: tuple[str, ...] = ("assistant",)) -> DataFrame:
    """One row per conv_id with ``segments``: its formatted text in pieces (label, text).

    ``turns`` has conv_id, turn, role and text; other columns are ignored.
    Turns are ordered by number, then role and text; those without a number
    come last. A null role or text counts as ''. Repeated rows are turns of
    their own, and rows without conv_id form one conversation. Only texts of
    ``learned`` roles are labelled. A conversation becomes one row, so it must
    fit into one (2 GB); many copies of one conversation do not meet.
    """
    turn = F.struct(F.col("turn").isNull(), "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    ordered = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    segments = _once(F.col("turns"), lambda t: F.flatten(F.transform(_blocks(t), lambda b: _segments(b, learned))))
    return ordered.select("conv_id", segments.alias("segments"))


def joined(segments: Column) -> Column:
    """The formatted text."""
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def learned_text(segments: Column) -> Column:
    """All text that the model learns from, unescaped and with nothing between."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["label"]), lambda s: unescape(s["text"])), "")


def read_turns(formatted: Column) -> Column:
    """The turns (role, text) of a formatted text, as they were before they were merged."""
    def turns(block: Column) -> Column:
        role = F.replace(F.replace(unescape(block[0]), F.lit("%0A"), F.lit("\n")), F.lit("%25"), F.lit("%"))
        texts = F.split(F.substr(block[1], F.lit(1), F.length(block[1]) - len(END)), rf"\Q{NEXT}\E")
        return F.transform(texts, lambda t: F.struct(role.alias("role"), unescape(t).alias("text")))
    blocks = F.filter(F.split(formatted, rf"\Q{START}\E"), lambda b: b != "")
    return F.flatten(F.transform(F.transform(blocks, lambda b: F.split(b, "\n", 2)), turns))


def formatted_digests(conversations: DataFrame) -> DataFrame:
    """Sizes and digests of every conversation's turns and learned text, read back from its formatted text."""
    made = format_conversations(conversations).select("conv_id", joined(F.col("segments")).alias("formatted"), learned_text(F.col("segments")).alias("learned"))
    read = made.select("conv_id", "learned", F.length("formatted").cast("long").alias("formatted_chars"), read_turns(F.col("formatted")).alias("turns"))
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    digest = lambda text: F.sha2(F.encode(text, "UTF-8"), 256)
    return read.select("conv_id", F.size("turns").cast("long").alias("n_turns"), digest(lines).alias("turns_sha256"),
                       F.length("learned").cast("long").alias("loss_chars"), digest(F.col("learned")).alias("loss_sha256"), "formatted_chars")
