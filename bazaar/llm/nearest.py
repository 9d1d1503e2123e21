"""Exact nearest vectors by inner product, without random access to the vectors.

Each block of vectors has its values as one sorted list for every dimension.
All lists are read from the end that a query prefers, step by step.  What has
been read bounds every score from below (an unread value is at worst the last
of its list) and from above (at best the one to be read next).  Reading stops
once few vectors can still reach the best ``k``; only those are resolved to
final scores.  The bounds of a whole block are a few matrix products.

Components count as ``floor(1024 * x)``.  Vectors that are null or hold a null,
NaN or infinity take no part, nor do rows without an id, and vectors are
compared with those of their own length only.  Ties go to the smaller id.
Repeated rows each count as a neighbour, and once as a query.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SCALE = 1024
#: Queries that go to the tasks at once; the rest follow in further passes.
PASS_QUERIES = 8_192
#: Queries and vectors bounded together, which limits the size of the matrices.
QUERY_ROWS, VECTOR_ROWS = 256, 8_192
#: Shares of the sorted lists after which the bounds are tested.
DEPTHS = (0.25, 0.5)
#: Sums below this are exact in floating point.
_EXACT = 2.0**53


def _by_length(ids: pa.Array, vectors: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Ids and scaled components of the usable vectors, for each length of vector."""
    ids = ids.to_numpy(zero_copy_only=False)
    present = np.flatnonzero(vectors.is_valid().to_numpy(zero_copy_only=False))
    values = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    lengths = vectors.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    starts = np.cumsum(lengths) - lengths
    for length in np.unique(lengths[present]):
        own = present[lengths[present] == length]
        cells = values[starts[own][:, None] + np.arange(length)]
        usable = np.isfinite(cells).all(axis=1)
        yield ids[own][usable], np.floor(SCALE * cells[usable])


def _products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    largest = np.abs(queries).max(initial=0) * np.abs(vectors).max(initial=0) * queries.shape[1]
    if largest < _EXACT:
        return queries @ vectors.T
    whole = np.vectorize(int, otypes=[object])
    return whole(queries) @ whole(vectors).T


def _reachable(queries: np.ndarray, vectors: np.ndarray, k: int) -> np.ndarray:
    """Which vectors may be among the best ``k`` of each query, from partly read lists."""
    count = len(vectors)
    able = np.ones((len(queries), count), dtype=bool)
    if count <= 4 * k:
        return able
    liked, disliked = np.maximum(queries, 0), np.minimum(queries, 0)
    rising = np.sort(vectors, axis=0)
    for depth in DEPTHS:
        read = int(depth * count)
        top, bottom = rising[-read], rising[read - 1]
        upper = _products(liked, np.maximum(vectors, top)) + _products(disliked, np.minimum(vectors, bottom))
        lower = _products(liked, np.where(vectors >= top, vectors, rising[0]))
        lower = lower + _products(disliked, np.where(vectors <= bottom, vectors, rising[-1]))
        bar = np.partition(lower, count - k, axis=1)[:, count - k]
        able = upper >= bar[:, None]
        if able.sum(axis=1).max() <= 4 * k:
            break
    return able


def best_of_block(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int) -> Iterator[tuple]:
    """``(query_id, vec_id, score)`` of the ``k`` best vectors of a block for each query, itself left out."""
    # one more may be needed for every row that a query's own id takes
    own = np.isin(ids, query_ids)
    spare = int(np.unique(ids[own], return_counts=True)[1].max(initial=0))
    able = _reachable(queries, vectors, k + spare)
    left = np.flatnonzero(able.any(axis=0))
    scores = _products(queries, vectors[left])
    for row, query_id in enumerate(query_ids):
        mine = np.flatnonzero(able[row, left] & (ids[left] != query_id))
        value = scores[row, mine]
        if len(mine) > k:
            least = np.sort(value)[-k] if value.dtype == object else np.partition(value, len(mine) - k)[len(mine) - k]
            mine, value = mine[value >= least], value[value >= least]
        for i in np.lexsort((ids[left[mine]], -value))[:k] if value.dtype != object else sorted(
            range(len(mine)), key=lambda i: (-value[i], ids[left[mine[i]]])
        )[:k]:
            yield int(query_id), int(ids[left[mine[i]]]), int(value[i])


def _search_pass(vectors: DataFrame, queries: pa.Table, k: int) -> DataFrame:
    blocks = {
        cells.shape[1]: (ids, cells)
        for ids, cells in _by_length(queries.column("vec_id").combine_chunks(), queries.column("embedding").combine_chunks())
    }

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, cells in _by_length(batch.column("vec_id"), batch.column("embedding")):
                query_ids, query_cells = blocks.get(cells.shape[1], (np.empty(0, np.int64), np.empty((0, 0))))
                for a in range(0, len(ids), VECTOR_ROWS):
                    some = slice(a, a + VECTOR_ROWS)
                    for b in range(0, len(query_ids), QUERY_ROWS):
                        few = slice(b, b + QUERY_ROWS)
                        found = list(best_of_block(query_ids[few], query_cells[few], ids[some], cells[some], k))
                        if found:
                            columns = [pa.array(x, pa.int64()) for x in zip(*found, strict=True)]
                            yield pa.RecordBatch.from_arrays(columns, names=["query_id", "vec_id", "score"])

    return vectors.mapInArrow(run, "query_id long, vec_id long, score long")


def nearest_vectors(embeddings: DataFrame, is_query: Column, k: int) -> DataFrame:
    """For each query its ``k`` nearest other vectors: ``query_id, rank, vec_id, score``."""
    vectors = embeddings.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding").where("vec_id is not null")
    queries = vectors.where(is_query & F.col("embedding").isNotNull()).groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
    found, last = None, None
    while True:
        following = queries if last is None else queries.where(F.col("vec_id") > last)
        some = following.orderBy("vec_id").limit(PASS_QUERIES).toArrow()
        if found is None or some.num_rows:
            near = _search_pass(vectors, some, k)
            found = near if found is None else found.unionByName(near)
        if some.num_rows < PASS_QUERIES:
            break
        last = some.column("vec_id")[-1].as_py()
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
