"""Repair of damaged conversations by the cheapest edits.

A sound conversation has an optional system turn and then user and assistant in
turn, or it is empty.  Four edits lead there, named by a letter each:

* ``D`` delete a turn (4), which is the only choice for a blank turn and for a
  repetition of an earlier one;
* ``I`` insert a user or assistant turn without text (3);
* ``K`` keep a turn (0);
* ``R`` give a turn the role user or assistant (3).

A turn that stays although its text breaks off costs 3 more.  Of equally cheap
repairs the first in ASCII order is taken.

The edits come from iterative-deepening A*: depth-first search that tries edits
in ASCII order within a bound on the cost, and again with a greater bound if it
fails.  Places from which a budget was not enough are remembered, so that no
search goes there twice with the same or less.  What follows must cost at least
what faulty turns cost whatever their role, which sets the first bound.  The
first path that arrives is the answer.  Searches cover ``BLOCK`` turns: a longer
conversation is searched from each possible role before a block to each possible
one after it, and the cheapest chain of blocks is taken, which takes time in
proportion to its length.

A conversation becomes one row, as it is one training example; so its turns meet
in one task, and a single one must fit into a task's memory.  Null texts and
roles are blank.  Turns without a number come first; turns of equal number are
ordered by role and text.  No table of turns gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DELETE, INSERT, REROLE, TRUNCATED = 4, 3, 3, 3
#: Turns searched at once.
BLOCK = 16

#: What the kept turns so far end with.
_NOTHING, _SYSTEM, _USER, _ASSISTANT = range(4)
#: The role that an inserted turn, or one with a new role, takes after each.
_NEXT = {_NOTHING: _USER, _SYSTEM: _USER, _USER: _ASSISTANT, _ASSISTANT: _USER}
_ROLE = {_USER: "user", _ASSISTANT: "assistant"}
_INITIAL = {"s": _SYSTEM, "u": _USER, "a": _ASSISTANT}

_BLANKS = "\t\n\v\f\r "

_COUNTS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
_SCHEMA = f"conv_id long, {', '.join(f'{c} long' for c in _COUNTS)}, audit string, turns array<struct<role:string,text:string>>"
_ARROW = pa.schema(
    [(name, pa.int64()) for name in ("conv_id", *_COUNTS)]
    + [("audit", pa.string()), ("turns", pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())])))]
)


@lru_cache(maxsize=100_000)
def cheapest_edits(turns: str, before: int, after: int | None) -> tuple[int, str] | None:
    """Cost and letters of the cheapest edits of some turns, or None if there are none.

    Each turn is the initial of its role, in upper case if its text breaks off,
    or ``-`` if it must go.  ``before`` and ``after`` say what the kept turns
    end with; without ``after`` the conversation ends here and must be sound.
    Turns are only inserted before another one, or at the very end.
    """
    least = [0]
    for turn in reversed(turns):
        least.append(least[-1] + (DELETE if turn == "-" else TRUNCATED if turn.isupper() else 0))
    least.reverse()
    failed: dict[tuple[int, int], int] = {}

    def search(place: int, state: int, budget: int) -> str | None:
        if budget < least[place] or failed.get((place, state), -1) >= budget:
            return None
        if place == len(turns) and (state == after or after is None and state in (_NOTHING, _ASSISTANT)):
            return ""
        if after is None or state <= after or after >= _USER:
            turn = turns[place] if place < len(turns) else None
            steps = []
            if turn is not None:
                steps.append(("D", place + 1, state, DELETE))
            if turn is not None or after is None:
                steps.append(("I", place, _NEXT[state], INSERT))
            if turn not in (None, "-"):
                own, extra = _INITIAL.get(turn.lower()), TRUNCATED if turn.isupper() else 0
                if own == _NEXT[state] or own == _SYSTEM and state == _NOTHING:
                    steps.append(("K", place + 1, own, extra))
                steps.append(("R", place + 1, _NEXT[state], REROLE + extra))
            for letter, following, reached, cost in steps:
                rest = search(following, reached, budget - cost)
                if rest is not None:
                    return letter + rest
        failed[place, state] = budget
        return None

    # deleting all and inserting two turns is always possible at the end; any other role is reached by less than this
    for bound in range(least[0], (DELETE + INSERT) * (len(turns) + 1) + 1):
        found = search(0, before, bound)
        if found is not None:
            return bound, found
    return None


def plan_edits(turns: str) -> tuple[int, str]:
    """Cost and letters of the cheapest edits of a whole conversation (see :func:`cheapest_edits`)."""
    starts = range(0, max(len(turns), 1), BLOCK)
    # by what the kept turns end with: the cost so far, and the place of the letters so far in ASCII order
    ends = {_NOTHING: (0, 0)}
    chain: list[dict[int, tuple[int, str]]] = []
    for start in starts[:-1]:
        best: dict[int, tuple[int, int, str, int]] = {}
        for before, (cost, order) in ends.items():
            for after in (_NOTHING, _SYSTEM, _USER, _ASSISTANT):
                found = cheapest_edits(turns[start : start + BLOCK], before, after)
                if found:
                    way = (cost + found[0], order, found[1], before)
                    best[after] = min(way, best.get(after, way))
        # letters that use up the same turns never begin with one another, so whatever follows leaves their order
        ordered = sorted(best, key=lambda after: best[after][1:3])
        ends = {after: (best[after][0], ordered.index(after)) for after in best}
        chain.append({after: (before, letters) for after, (_, _, letters, before) in best.items()})
    cost, _, letters, state = min(
        (cost + found[0], order, found[1], before)
        for before, (cost, order) in ends.items()
        if (found := cheapest_edits(turns[starts[-1] :], before, None))
    )
    parts = [letters]
    for ways in reversed(chain):
        state, letters = ways[state]
        parts.append(letters)
    return cost, "".join(reversed(parts))


def apply_edits(turns: list[tuple[str, str]], letters: str) -> list[tuple[str, str]]:
    """The turns (role, text) that the edits leave."""
    rest, state, out = iter(turns), _NOTHING, []
    for letter in letters:
        role, text = ("", "") if letter == "I" else next(rest)
        if letter == "D":
            continue
        state = _INITIAL[role[0]] if letter == "K" else _NEXT[state]
        out.append((role if letter == "K" else _ROLE[state], text))
    return out


def _repair(numbers: list[int | None], turns: list[tuple[str, str]]) -> tuple:
    seen: set[tuple[str, str]] = set()
    marks, faults = [], {"blank": 0, "duplicate": 0, "truncated": 0}
    for role, text in turns:
        initial = role[:1] if role[:1] in _INITIAL else "x"
        visible = text.rstrip(_BLANKS)
        if not visible:
            fault, mark = "blank", "-"
        elif (role, text) in seen:
            fault, mark = "duplicate", "-"
        elif visible[-1] not in ".!?":
            fault, mark = "truncated", initial.upper()
        else:
            fault, mark = None, initial
        if fault:
            faults[fault] += 1
        seen.add((role, text))
        marks.append(mark)
    known = {n for n in numbers if n is not None}
    gaps = max(known) - min(known) + 1 - len(known) if known else 0
    legal = {("s", "u"), ("u", "a"), ("a", "u")}
    illegal = sum((a[:1], b[:1]) not in legal for (a, _), (b, _) in pairwise(turns))
    cost, letters = plan_edits("".join(marks))
    return gaps, *faults.values(), illegal, cost, letters, [{"role": r, "text": t} for r, t in apply_edits(turns, letters)]


def repair_conversations(turns: DataFrame) -> DataFrame:
    """Repair the conversations in rows of ``conv_id, turn, role, text``; other columns are left out.

    One row per conversation: ``gaps`` in its turn numbers; its turns by first
    fault, ``blank``, ``duplicate`` and ``truncated``; ``illegal``, neighbours
    whose roles don't follow each other; the ``cost`` and letters (``audit``) of
    the edits; and the repaired ``turns``.
    """
    text = lambda name: F.coalesce(F.col(name), F.lit(" ")).alias(name)
    row = F.struct(F.col("turn").cast("long").alias("turn"), text("role"), text("text"))
    grouped = turns.groupBy(F.col("conv_id").cast("long").alias("conv_id")).agg(F.sort_array(F.collect_list(row)).alias("turns"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for conv_id, found in zip(batch.column("conv_id").to_pylist(), batch.column("turns"), strict=True):
                own = found.as_py()
                result = _repair([t["turn"] for t in own], [(t["role"], t["text"]) for t in own])
                rows.append(dict(zip(_ARROW.names, (conv_id, *result), strict=True)))
            yield pa.RecordBatch.from_pylist(rows, schema=_ARROW)

    return grouped.mapInArrow(run, _SCHEMA)


def repair_digests(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """What repairing ``turns`` did, with a digest of each repaired conversation in place of its turns.

    ``conversations`` (``conv_id``) names all there should be; one of which no turn is left is sound and empty.
    """
    written = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit(":"), t["text"])), "\n")
    repaired = repair_conversations(turns).select(
        F.col("conv_id").alias("repaired_id"), *_COUNTS, "audit", F.sha2(written.cast("binary"), 256).alias("repaired_sha256")
    )
    every = conversations.select("conv_id").distinct()
    joined = every.join(repaired, F.col("conv_id").eqNullSafe(F.col("repaired_id")), "left")
    counts = [F.coalesce(F.col(c), F.lit(0).cast("long")).alias(c) for c in _COUNTS]
    nothing = F.sha2(F.lit("").cast("binary"), 256)
    return joined.select(
        "conv_id", *counts, F.coalesce("audit", F.lit("")).alias("audit"), F.coalesce("repaired_sha256", nothing).alias("repaired_sha256")
    )
