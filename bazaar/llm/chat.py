r"""Conversations as training text, with a mark on what a model should learn to say.

A template names the control strings around a turn, the roles whose texts are
learned, and the roles that may follow each other.  The latter make a state
machine, whose state is the last role: it counts the turns that come out of
order, which are formatted all the same.

A conversation becomes a list of segments, each a piece of text with a flag for
the loss.  Joined, they are the text to train on.  Control strings inside a turn
are escaped, so that no text can end its turn or begin another: between ``<`` and
``|`` one more backslash is written, and taken away again by reading back.

All of it runs in SQL functions.  A conversation becomes one row, as it is one
training example; a single one must fit into a task's memory.  A null text or
role is empty.  Turns without a number come first; turns of equal number are
ordered by role and text.  Repeated rows are repeated turns.  Columns other than
``conv_id, turn, role, text`` are left out.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ChatTemplate:
    """How a turn is written: ``opening``, role, ``heading``, text, ``closing``."""

    opening: str = "<|im_start|>"
    heading: str = "\n"
    closing: str = "<|im_end|>\n"
    learned: tuple[str, ...] = ("assistant",)
    #: The roles that may come after each role; the first turn comes after "".
    follows: Mapping[str, tuple[str, ...]] = field(
        default_factory=lambda: {"": ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)}
    )

    def __post_init__(self):
        if not (self.opening.startswith("<|") and self.closing.startswith("<|") and self.heading):
            raise ValueError("control strings begin with <|, and something must part a role from its text")


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def _written_role(role: Column, template: ChatTemplate) -> Column:
    """A role in which neither a control string nor the heading can occur."""
    for sign in _signs(template):
        role = F.replace(role, F.lit(sign), F.lit(f"%{ord(sign):02X}"))
    return role


def _read_role(role: Column, template: ChatTemplate) -> Column:
    for sign in reversed(_signs(template)):
        role = F.replace(role, F.lit(f"%{ord(sign):02X}"), F.lit(sign))
    return role


def _signs(template: ChatTemplate) -> list[str]:
    return ["%", "<", template.heading[0]]


def format_conversations(turns: DataFrame, template: ChatTemplate | None = None) -> DataFrame:
    """One row per conversation: ``conv_id``, ``segments`` (text, learned) and ``out_of_order``, its turns in a wrong place."""
    template = template or ChatTemplate()
    row = F.struct("turn", *(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text")))
    grouped = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(row)).alias("turns"))

    def step(state: Column, turn: Column) -> Column:
        legal = F.lit(False)
        for before, after in template.follows.items():
            legal = legal | (state["last"] == F.lit(before)) & turn["role"].isin(*after)
        return F.struct(turn["role"].alias("last"), (state["wrong"] + F.when(legal, 0).otherwise(1)).cast("long").alias("wrong"))

    segment = lambda text, learned: F.struct(text.alias("text"), learned.alias("learned"))

    def write(turn: Column) -> Column:
        head = F.concat(F.lit(template.opening), _written_role(turn["role"], template), F.lit(template.heading))
        return F.array(
            segment(head, F.lit(False)),
            segment(escape(turn["text"]), turn["role"].isin(*template.learned)),
            segment(F.lit(template.closing), F.lit(False)),
        )

    start = F.struct(F.lit("").alias("last"), F.lit(0).cast("long").alias("wrong"))
    return grouped.select(
        "conv_id",
        F.flatten(F.transform("turns", write)).alias("segments"),
        F.aggregate("turns", start, step)["wrong"].alias("out_of_order"),
    )


def joined_text(segments: Column | str) -> Column:
    """The text to train on."""
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def learned_text(segments: Column | str) -> Column:
    """All text under the loss, as it was before it was escaped."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["learned"]), lambda s: unescape(s["text"])), "")


def read_turns(formatted: Column, template: ChatTemplate | None = None) -> Column:
    """The turns (role, text) of a formatted conversation, an array."""
    template = template or ChatTemplate()
    parts = F.split(formatted, rf"\Q{template.closing}\E", -1)
    skipped = len(template.opening)

    def read(part: Column) -> Column:
        at = F.instr(part, template.heading)
        return F.struct(
            _read_role(F.substr(part, F.lit(skipped + 1), at - F.lit(skipped + 1)), template).alias("role"),
            unescape(F.substr(part, at + F.lit(len(template.heading)))).alias("text"),
        )

    return F.transform(F.slice(parts, 1, F.size(parts) - 1), read)


def format_digests(turns: DataFrame, template: ChatTemplate | None = None) -> DataFrame:
    """Proof of what the formatted conversations hold: counts and digests of what is read back from them."""
    formatted = format_conversations(turns, template).select(
        "conv_id", joined_text("segments").alias("formatted"), learned_text("segments").alias("learned"), "out_of_order"
    )
    read = formatted.select(
        "conv_id", read_turns(F.col("formatted"), template).alias("turns"), "learned", F.length("formatted").alias("n"), "out_of_order"
    )
    written = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    digest = lambda text: F.sha2(text.cast("binary"), 256)
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        digest(written).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        digest(F.col("learned")).alias("loss_sha256"),
        F.col("n").cast("long").alias("formatted_chars"),
        "out_of_order",
    )
