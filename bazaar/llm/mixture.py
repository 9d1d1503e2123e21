"""Mixing sources to target weights by the cube method.

A document of a source whose target is m times its size is taken floor(m) times
for certain and once more with probability m - floor(m).  Drawn one by one,
totals would scatter.  The cube method instead moves the probabilities of a few
documents at a time in a direction that changes neither the expected number of
documents nor of words, until one of them is decided.  Blocks of a source do
this side by side; what each leaves open (at most two documents) meets in the
next round, until a source has two open documents at most.  For these the
landing picks the choice that is nearest to the balance.

Everything follows from a hash of the rows, so that reruns agree.  Texts
without words have size 0; they are drawn with the others.  Rows that repeat
are drawn each for itself.  A null source is a source of its own, the last.
"""

from __future__ import annotations

from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bazaar.llm.storage import stored

WEIGHTS = (1, 2, 3)
MAX_REPEATS = 3
#: Documents of a source that are balanced together in one task.
BLOCK_ROWS = 4_096


def text_size(text: Column) -> Column:
    """Words in a text."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: dict[str | None, int]) -> dict[str | None, float]:
    """Words to take from each source.

    Sources in code-point order, null last, weigh 1, 2, 3 and so on in turn and
    share the total size.  None gives more than ``MAX_REPEATS`` times what it
    has; the excess goes to the others by weight.
    """
    order = sorted(sizes, key=lambda s: (s is None, [ord(c) for c in s or ""]))
    weight = {s: WEIGHTS[i % len(WEIGHTS)] for i, s in enumerate(order)}
    full: dict[str | None, float] = {}
    while True:
        left = sum(sizes.values()) - sum(full.values())
        rest = [s for s in order if s not in full]
        shares = {s: left * weight[s] / sum(weight[r] for r in rest) for s in rest}
        over = {s: float(MAX_REPEATS * sizes[s]) for s in rest if shares[s] > MAX_REPEATS * sizes[s]}
        if not over:
            return full | shares
        full |= over


def fly(chance: np.ndarray, size: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Move the chances until at most two are neither 0 nor 1, keeping their sum and the expected size."""
    p = chance.tolist()
    s = size.tolist()
    unit = rng.random(len(p)).tolist()
    open_ = [i for i in range(min(3, len(p)))]
    ahead = len(open_)
    while len(open_) == 3:
        i, j, k = open_
        # orthogonal to (1, 1, 1) and to the sizes
        u = [s[k] - s[j], s[i] - s[k], s[j] - s[i]]
        if not any(u):
            u = [1.0, -1.0, 0.0]
        up = min((1 - p[x]) / d if d > 0 else p[x] / -d for x, d in zip(open_, u, strict=True) if d)
        down = min(p[x] / d if d > 0 else (1 - p[x]) / -d for x, d in zip(open_, u, strict=True) if d)
        step = up if unit[ahead - 1] * (up + down) < down else -down
        still = []
        for x, d in zip(open_, u, strict=True):
            p[x] = min(1.0, max(0.0, p[x] + step * d))
            if 1e-9 < p[x] < 1 - 1e-9:
                still.append(x)
            else:
                p[x] = float(round(p[x]))
        while len(still) < 3 and ahead < len(p):
            still.append(ahead)
            ahead += 1
        open_ = still
    return np.array(p)


def land(chance: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Decide the last few documents so that words and then documents stay nearest to what is expected."""
    choices = np.array(list(product((0.0, 1.0), repeat=len(chance))))
    off_size = np.abs(choices @ size - chance @ size)
    off_count = np.abs(choices.sum(axis=1) - chance.sum())
    return choices[np.lexsort((off_count, off_size))[0]]


def _balance(rows: pd.DataFrame) -> pd.DataFrame:
    """Decide all but two documents of a block."""
    rows = rows.sort_values(["order", "size"], kind="stable").reset_index(drop=True)
    chance, size = rows["chance"].to_numpy(copy=True), rows["size"].to_numpy(dtype=np.float64)
    free = np.flatnonzero((chance > 0) & (chance < 1))
    seed = int(rows["order"].iloc[0]) & (2**63 - 1)
    chance[free] = fly(chance[free], size[free], np.random.default_rng(seed))
    return rows.assign(chance=chance)


def _settle(rows: pd.DataFrame) -> pd.DataFrame:
    """Decide all documents of a block."""
    rows = _balance(rows)
    chance, size = rows["chance"].to_numpy(copy=True), rows["size"].to_numpy(dtype=np.float64)
    free = np.flatnonzero((chance > 0) & (chance < 1))
    chance[free] = land(chance[free], size[free])
    return rows.assign(chance=chance)


def mix_sources(documents: DataFrame) -> DataFrame:
    """Per document ``size``, ``source_size``, ``target`` (of its source), ``copies`` and ``taken`` words."""
    sized = stored(documents.select("doc_id", "source", text_size(F.col("text")).alias("size")), "document-sizes")
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n")).collect()
    target = source_targets({r["source"]: r["source_size"] for r in totals})
    rounds = max((r["n"] for r in totals), default=0)
    sources = sized.sparkSession.createDataFrame(
        [(r["source"], r["source_size"], float(target[r["source"]]), r["n"]) for r in totals],
        "of string, source_size long, target double, n long",
    )
    # one row for each source
    joined = sized.join(F.broadcast(sources), F.col("source").eqNullSafe(F.col("of"))).drop("of")
    ratio = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    todo = joined.withColumns(
        {
            "surely": F.floor(ratio).cast("int"),
            "chance": ratio - F.floor(ratio),
            "order": F.xxhash64("doc_id", "source", "size"),
        }
    )
    done = []
    while True:
        blocks = F.ceil(F.col("n") / BLOCK_ROWS)
        block = F.pmod(F.xxhash64("order", F.lit(len(done))), blocks)
        last = rounds <= BLOCK_ROWS
        moved = stored(
            todo.withColumn("block", block)
            .groupBy("source", "block")
            .applyInPandas(_settle if last else _balance, todo.withColumn("block", block).schema)
            .drop("block"),
            "balanced",
        )
        decided = F.col("chance").isin(0.0, 1.0)
        done.append(moved.where(decided))
        if last:
            break
        still = moved.where(~decided).drop("n")
        left = still.groupBy("source").agg(F.count("*").alias("n")).collect()
        rounds = max((r["n"] for r in left), default=0)
        counts = sized.sparkSession.createDataFrame([(r["source"], r["n"]) for r in left], "of string, n long")
        todo = still.join(F.broadcast(counts), F.col("source").eqNullSafe(F.col("of"))).drop("of").select(todo.columns)
    every = done[0]
    for more in done[1:]:
        every = every.unionByName(more)
    copies = F.col("surely") + F.col("chance").cast("int")
    return every.select(
        "doc_id", "source", "size", "source_size", "target", copies.alias("copies"), (copies * F.col("size")).alias("taken")
    )
