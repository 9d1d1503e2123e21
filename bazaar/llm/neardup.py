"""Near-duplicate documents by tensored MinHash banding.

A document is the set of its distinct runs of five words.  Two small collections
of MinHash bands are computed for it; every band of the first combined with
every band of the second forms a table key, so that ``BANDS * BANDS`` tables
need only ``2 * BANDS`` bands.  A combined key can only be shared where both of
its bands are, which drops most documents before any key is formed.

Documents that share a key are candidates, and only their full sets decide:

1. documents with equal sets are one class from the start;
2. in each bucket every class is compared with one leader;
3. classes that share a bucket but are still apart are compared with each other,
   too, within the join that brings them together; only links leave it.  A class
   whose shingles are mostly in no other one still in question is left out.

Step 3 loses no link of a bucket, and pairs within a component found so far are
never formed.

A text with fewer than five words is one run of its words.  A null or wordless
text has an empty set and is linked with nothing.  Rows that repeat a
``doc_id`` count as one document with all of their links; each keeps its row.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaar.llm.components import connected_components
from bazaar.llm.storage import stored
from bazaar.llm.textbuffers import Chunk, map_texts, mix, runs_of

SHINGLE_WORDS = 5
MIN_SIMILARITY_PERCENT = 75
#: Two collections of so many bands of so many MinHashes: a pair at the least similarity is missed once in about 2,000.
BANDS, BAND_HASHES = 10, 2

_RNG = np.random.default_rng(20)
_FACTORS = _RNG.integers(1, 1 << 63, (2 * BANDS, BAND_HASHES), dtype=np.uint64) | np.uint64(1)
_TERMS = _RNG.integers(1, 1 << 63, (2 * BANDS, BAND_HASHES), dtype=np.uint64)


def _shingles(chunk: Chunk) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingle hashes of every text, in ascending order, and where each text's begin."""
    chunk = chunk.lowered()
    starts, ends = chunk.words()
    first = chunk.owners(starts)
    count = np.diff(first)
    hashes = chunk.hashes(starts, ends)
    document = np.repeat(np.arange(chunk.texts), count)
    runs = np.zeros(len(hashes), dtype=np.uint64)
    for k in range(SHINGLE_WORDS):
        size = max(len(hashes) - k, 0)
        # a short text is one run of the words it has
        within = document[k:] == document[:size]
        runs[:size] += np.where(within, mix(hashes[k:], k + 1), np.uint64(0))
    offset = np.arange(len(hashes)) - first[document]
    real = offset <= np.maximum(count[document] - SHINGLE_WORDS, 0)
    document, runs = document[real], mix(runs[real])
    order, new = runs_of(document, runs)
    kept = order[new]
    return runs[kept], np.searchsorted(document[kept], np.arange(chunk.texts + 1))


def _signature(chunk: Chunk) -> list:
    shingles, first = _shingles(chunk)
    sizes = np.diff(first)
    filled = np.flatnonzero(sizes)
    begins = first[filled]
    bands = np.zeros((chunk.texts, 2 * BANDS), dtype=np.int64)
    content = np.zeros((2, chunk.texts), dtype=np.int64)
    if len(filled):
        for side in range(2):
            content[side, filled] = np.add.reduceat(mix(shingles, 50 + side), begins).view(np.int64)
        for band in range(2 * BANDS):
            key = np.full(len(filled), band, dtype=np.uint64)
            for factor, term in zip(_FACTORS[band], _TERMS[band], strict=True):
                lowest = np.minimum.reduceat((shingles * factor + term) >> np.uint64(20), begins)
                key = mix(key * np.uint64(31) + lowest)
            bands[filled, band] = key.view(np.int64)
    offsets = pa.array(np.arange(0, bands.size + 1, 2 * BANDS, dtype=np.int32))
    return [sizes.astype(np.int64), content[0], content[1], pa.ListArray.from_arrays(offsets, pa.array(bands.ravel()))]


def _sets(chunk: Chunk) -> list:
    shingles, first = _shingles(chunk)
    return [pa.ListArray.from_arrays(pa.array(first.astype(np.int32)), pa.array(shingles.view(np.int64)))]


def _keys(classes: DataFrame) -> DataFrame:
    """Each class under every table key whose two bands it shares with others, and how much it shares."""
    bands = classes.select("rep", F.posexplode("bands").alias("band", "value"))
    shared = bands.groupBy("value").agg(F.count("*").alias("n")).where("n > 1")
    met = bands.join(shared, "value").groupBy("rep").agg(
        F.collect_list(F.when(F.col("band") < BANDS, F.col("value"))).alias("left"),
        F.collect_list(F.when(F.col("band") >= BANDS, F.col("value"))).alias("right"),
        F.sum("n").alias("weight"),
    )
    firsts = met.select("rep", "weight", "right", F.explode("left").alias("a"))
    combined = firsts.select("rep", "weight", "a", F.explode("right").alias("b"))
    return combined.select("rep", "weight", F.xxhash64("a", "b").alias("key"))


def _confirmed(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The exact similarity (``shared`` of ``either``) of each pair ``a``, ``b``."""
    left = sets.select(F.col("rep").alias("a"), F.col("shingles").alias("of_a"))
    right = sets.select(F.col("rep").alias("b"), F.col("shingles").alias("of_b"))
    both = F.size(F.array_intersect("of_a", "of_b"))
    return (
        pairs.join(left, "a")
        .join(right, "b")
        .select("a", "b", both.alias("shared"), (F.size("of_a") + F.size("of_b") - both).alias("either"))
    )


def near_duplicates(documents: DataFrame) -> DataFrame:
    """Per document its ``n_shingles``, ``component_id`` (the least id it is linked with, itself included) and ``kept``."""
    texts = documents.select("doc_id", "text")
    signatures = stored(
        map_texts(texts, _signature, "n_shingles long, content_a long, content_b long, bands array<long>"), "signatures"
    )
    content = ["n_shingles", "content_a", "content_b"]
    filled = signatures.where("n_shingles > 0 and doc_id is not null")
    classes = stored(
        filled.groupBy(*content).agg(F.min("doc_id").alias("rep"), F.first("bands").alias("bands")), "equal-sets"
    )
    keys = stored(_keys(classes), "near-duplicate-keys")
    leaders = (
        keys.groupBy("key")
        .agg(F.max(F.struct("weight", (-F.col("rep")).alias("rep"))).alias("best"), F.count("*").alias("n"))
        .where("n > 1")
        .select("key", (-F.col("best.rep")).alias("leader"))
    )
    buckets = stored(keys.select("key", "rep").join(leaders, "key"), "near-duplicate-buckets")
    candidates = buckets.where("rep <> leader").select(F.col("leader").alias("a"), F.col("rep").alias("b")).distinct()

    members = buckets.select(F.col("rep").alias("doc_id")).distinct()
    sets = stored(
        map_texts(texts.join(members, "doc_id", "left_semi"), _sets, "shingles array<long>").withColumnRenamed(
            "doc_id", "rep"
        ),
        "shingle-sets",
    )
    compared = stored(_confirmed(candidates, sets), "compared-with-leaders")
    linked = F.expr(f"100 * shared >= {MIN_SIMILARITY_PERCENT} * either")
    links = compared.where(linked).select("a", "b")
    first = connected_components(links)

    # only whole components are still to be joined, which are few
    joined = connected_components(_links_between(buckets, first, classes, sets))

    by_content = (
        classes.select(*content, "rep")
        .join(first.select(F.col("node").alias("rep"), "component"), "rep", "left")
        .select(*content, F.coalesce("component", "rep").alias("first"))
        .join(joined.select(F.col("node").alias("first"), "component"), "first", "left")
        .select(*content, F.coalesce("component", "first").alias("component"))
    )
    return (
        signatures.drop("bands")
        .join(by_content, content, "left")
        .select(
            "doc_id",
            "n_shingles",
            F.coalesce("component", "doc_id").alias("component_id"),
            F.coalesce(F.coalesce("component", "doc_id") == F.col("doc_id"), F.lit(True)).alias("kept"),
        )
    )


def _links_between(buckets: DataFrame, groups: DataFrame, classes: DataFrame, sets: DataFrame) -> DataFrame:
    """Components ``a``-``b`` that hold linked classes of one bucket."""
    component = groups.select(F.col("node").alias("rep"), "component")
    placed = buckets.join(component, "rep", "left").withColumn("component", F.coalesce("component", "rep"))
    mixed = placed.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    open_ = placed.join(mixed.where("low <> high").select("key"), "key").select("rep", "component").distinct()
    questioned = stored(sets.join(open_, "rep"), "still-apart")

    # a shingle that only one of them has can be part of no link
    own = (
        questioned.select("rep", F.explode("shingles").alias("shingle"))
        .groupBy("shingle")
        .agg(F.min("rep").alias("rep"), F.count("*").alias("n"))
        .where("n = 1")
        .groupBy("rep")
        .agg(F.count("*").alias("own"))
    )
    size = F.size("shingles")
    common = size - F.coalesce("own", F.lit(0))
    able = (
        questioned.join(own, "rep", "left")
        .select("rep", "component", "shingles", size.alias("size"), common.alias("common"))
        .where(f"100 * common >= {MIN_SIMILARITY_PERCENT} * size")
        .join(classes.select("rep", F.slice("bands", 1, BANDS).alias("bands")), "rep")
    )
    # whoever shares a combined key shares its first band, of which there are fewer
    banded = stored(able.select("*", F.explode("bands").alias("band")), "open-bands")
    left, right = (
        banded.select("band", *(F.col(c).alias(f"{c}_{side}") for c in able.columns)) for side in "ab"
    )
    enough = lambda shared: f"100 * {shared} >= {MIN_SIMILARITY_PERCENT} * (size_a + size_b - {shared})"
    linked = F.expr(
        "rep_a < rep_b and component_a <> component_b"
        f" and {enough('least(common_a, common_b)')}"
        # once for each pair
        " and get(array_intersect(bands_a, bands_b), 0) = left.band"
        f" and {enough('size(array_intersect(shingles_a, shingles_b))')}"
    )
    met = left.alias("left").join(right.alias("right"), (F.col("left.band") == F.col("right.band")) & linked)
    return met.select(F.col("component_a").alias("a"), F.col("component_b").alias("b")).distinct()
