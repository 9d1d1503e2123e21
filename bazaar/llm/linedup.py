r"""Removal of passages that an earlier document already holds.

A passage is a run of whole lines with at least ``MIN_BLOCK_WORDS`` words.  Every
line of a document that lies in a passage which an earlier document holds, too,
is deleted, however often and in whatever order either of them has its passages.

From each line the shortest passage that begins there is taken, and the shortest
that ends there; those within a longer passage cover all of it.  The first holder
of such a rare run of lines is the partner of every later document that has it,
too.  A document is aligned with each partner by patience diff, with the shared
runs as anchors.  Anchors that cannot stand in one order with the others, as a
passage was moved or repeated, are aligned again among themselves until none is
left.  The aligned blocks are what the later document loses.

A document has two anchors per line at most, each with one partner, so a passage
in a million documents costs a million rows and not their square.  A deleted line
stays in an earlier document: the first holder of a line never loses it, and
nothing vanishes from the corpus.

"Later" means a larger ``doc_id``.  Lines are what stands between ``\n``.  A
null text, a text without shared passages and a row without ``doc_id`` stay as
they are.  Rows with the same ``doc_id`` are judged one by one, and none is earlier.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaar.llm.storage import stored
from bazaar.llm.textbuffers import Chunk, map_texts

#: A common passage shorter than this stays: headings and stock phrases recur in clean texts.
MIN_BLOCK_WORDS = 20

_BLOCKS = pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32()), ("source", pa.int64()), ("source_start", pa.int32())]))


def _passages(chunk: Chunk) -> list:
    """Per text, a hash of each shortest passage, with the places of its first and last line."""
    breaks = np.flatnonzero(chunk.data == 10)
    starts = np.sort(np.concatenate((chunk.bounds[:-1], breaks + 1)))
    ends = np.sort(np.concatenate((breaks, chunk.bounds[1:])))
    first = np.searchsorted(breaks, chunk.bounds) + np.arange(chunk.texts + 1)
    owner = np.repeat(np.arange(chunk.texts), np.diff(first))
    words, _ = chunk.words()
    # words before each line, and before the end of the last
    before = np.concatenate((np.searchsorted(words, starts), [len(words)]))
    line = np.arange(len(starts))
    last = np.searchsorted(before, before[:-1] + MIN_BLOCK_WORDS) - 1
    begun = last < first[owner + 1]
    begin = np.searchsorted(before, before[1:] - MIN_BLOCK_WORDS, side="right") - 1
    ended = begin >= first[owner]
    runs = np.concatenate((line[begun] * len(line) + last[begun], begin[ended] * len(line) + line[ended]))
    start, stop = np.divmod(np.unique(runs), max(len(line), 1))
    offset = first[owner[start]]
    fields = {
        "passage": pa.array(chunk.hashes(starts[start], ends[stop]).view(np.int64)),
        "start": pa.array((start - offset).astype(np.int32)),
        "stop": pa.array((stop - offset).astype(np.int32)),
    }
    found = pa.StructArray.from_arrays(list(fields.values()), names=list(fields))
    return [pa.ListArray.from_arrays(pa.array(np.searchsorted(start, first).astype(np.int32)), found)]


def align(anchors: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """Common blocks (first line, last line, first line in the partner) of two documents.

    ``anchors`` are shared runs in the same form, ordered by place.  As in patience
    sorting, each goes to the alignment that ends nearest before it in the partner,
    or opens a new one if it would cross all of them; so one pass finds the fewest
    alignments that place every anchor.  Anchors that continue a block extend it.
    """
    ends: list[int] = []  # per alignment, its last place in the partner, negated: ascending
    alignments: list[list[tuple[int, int, int]]] = []
    # of runs that begin with the same pair of lines only the longest counts
    longest = {(start, there): stop for start, stop, there in anchors}
    for (start, there), stop in longest.items():
        k = bisect_right(ends, -there)
        if k == len(ends):
            ends.append(-there)
            alignments.append([(start, stop, there)])
            continue
        ends[k] = -there
        first, last, place = alignments[k][-1]
        if start <= last + 1 and there - start == place - first:
            alignments[k][-1] = (first, max(last, stop), place)
        else:
            alignments[k].append((start, stop, there))
    return [block for alignment in alignments for block in alignment]


def _align_partners(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Align each document with all its partners."""
    for batch in batches:
        found = []
        for anchors in batch.column("anchors").to_pylist():
            blocks = []
            for source, shared in groupby(anchors, key=lambda a: a["source"]):
                aligned = align([(a["start"], a["stop"], a["there"]) for a in shared])
                blocks += [{"start": i, "stop": j, "source": source, "source_start": k} for i, j, k in aligned]
            found.append(sorted(blocks, key=lambda b: (b["start"], b["stop"])))
        cut = []
        for blocks in found:
            lines, after = [], 0
            for block in blocks:
                lines += range(max(block["start"], after), block["stop"] + 1)
                after = max(after, block["stop"] + 1)
            cut.append(lines)
        columns = [batch.column("doc_id"), batch.column("text_hash"), pa.array(found, _BLOCKS), pa.array(cut, pa.list_(pa.int32()))]
        yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "text_hash", "blocks", "cut"])


def repeated_lines(documents: DataFrame) -> DataFrame:
    """Per text that repeats earlier documents, the blocks it shares with them and the lines to delete.

    Columns: ``doc_id``, ``text_hash``, ``blocks`` (first and last line, the earlier
    document and the block's first line there) and ``cut`` (places of lines).
    """
    texts = documents.where("doc_id is not null and text is not null").select(
        F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_hash"), "text"
    )
    found = map_texts(texts, _passages, "passages array<struct<passage:long,start:int,stop:int>>")
    held = stored(found.select("doc_id", "text_hash", F.inline("passages")), "passages")
    first = (
        held.groupBy("passage")
        .agg(F.min(F.struct("doc_id", "start")).alias("first"), F.max("doc_id").alias("last"))
        .where("first.doc_id < last")
        .select("passage", F.col("first.doc_id").alias("source"), F.col("first.start").alias("there"))
    )
    shared = held.join(first, "passage").where("doc_id > source")
    anchors = F.sort_array(F.collect_list(F.struct("source", "start", "stop", "there"))).alias("anchors")
    return shared.groupBy("doc_id", "text_hash").agg(anchors).mapInArrow(
        _align_partners,
        "doc_id long, text_hash long, blocks array<struct<start:int,stop:int,source:long,source_start:int>>, cut array<int>",
    )


def drop_repeated_lines(documents: DataFrame) -> DataFrame:
    """All columns of ``documents`` with the repeated passages gone from ``text``, and ``n_cut``, the lines deleted."""
    cuts = stored(repeated_lines(documents), "repeated-lines").select(F.col("doc_id").alias("cut_id"), "text_hash", "cut")
    rows = documents.select("doc_id", "text", F.struct(*(c for c in documents.columns if c != "text")).alias("row"))
    # sorted by id at any size, so that the need for memory and disk is known from small runs
    same = (F.col("doc_id") == F.col("cut_id")) & (F.xxhash64("text") == F.col("text_hash"))
    joined = rows.join(cuts.hint("merge"), same, "left")
    lines = F.split("text", "\n", -1)
    # places are looked up in a set, which keeps this linear in long texts
    places = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), "cut")
    left = F.array_join(F.transform(places, lambda i: F.get(lines, i)), "\n")
    text = F.when(F.col("cut").isNull(), F.col("text")).otherwise(left).alias("text")
    others = [text if c == "text" else F.col("row")[c].alias(c) for c in documents.columns if c != "n_cut"]
    return joined.select(*others, F.coalesce(F.array_size("cut"), F.lit(0)).alias("n_cut"))
