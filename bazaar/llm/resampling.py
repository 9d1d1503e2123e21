"""Drawing the documents of a corpus that resemble a target collection.

Words and pairs of neighbouring words fall into ``BUCKETS`` buckets by a
checksum.  What a bucket gains says how much more frequent its features are in
the target than in the corpus.  A document's weight is the mean gain of its
features, and noise that depends on its id alone turns the greatest weights into
a sample without replacement, in which likelier documents are drawn more often.

The draw takes the highest scores.  No sort of the corpus finds them: the scores
are stored, and counting jobs halve the range in which the last drawn score lies
until it is known; equal scores are parted by id in the same way.  Only the drawn
rows are then ordered, over ranges of scores, to number them.

A null text is empty and has no features, so its weight is 0.  Documents below
the least number of words are never drawn.  Rows without an id have the same
noise and come last among equal scores; equal rows are drawn one by one.  An
empty corpus gives no rows, and an empty target has no preference for a bucket
but the corpus' own rarity.  Other columns are left out.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import repeat
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bazaar.llm.storage import stored

BUCKETS = 10_000
#: Bytes of text whose words are listed at once, to bound memory on very long texts.
PIECE_BYTES = 1 << 20

#: A to Z become lower case; other ASCII characters that are neither letters nor digits part words.
_WORD_BYTES = bytes(
    b + 32 if 0x41 <= b <= 0x5A else b if 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A or b >= 0x80 else 0x20 for b in range(256)
)


def _words(text: str) -> Iterator[list[bytes]]:
    """The words of a text, piece by piece; every piece but the first begins with the last word before it."""
    data = text.encode().translate(_WORD_BYTES)
    start, last = 0, []
    while start < len(data):
        stop = start + PIECE_BYTES
        if stop < len(data):
            # a word longer than a piece makes it longer
            stop = max(data.rfind(b" ", start, stop), 0) or data.find(b" ", stop)
            stop = len(data) if stop < 0 else stop + 1
        words = data[start:stop].split()
        if words:
            yield last + words
            last = words[-1:]
        start = stop


def _feature_buckets(text: str) -> Iterator[tuple[int, np.ndarray]]:
    """Per piece of a text: its number of words, and the buckets of its words and pairs."""
    carried = 0
    for words in _words(text):
        single = list(map(crc32, words))
        # the checksum of "a b" continues that of "a "
        pairs = list(map(crc32, words[1:], map(crc32, repeat(b" "), single)))
        features = np.array(single[carried:] + pairs, dtype=np.int64) % BUCKETS
        yield len(words) - carried, features
        carried = 1


def feature_counts(texts: DataFrame) -> np.ndarray:
    """How many features of all ``text`` fall into each bucket.

    Each task sends a row per bucket at most, and the driver gets their sums: ``BUCKETS`` numbers.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(BUCKETS, dtype=np.int64)
        for batch in batches:
            for text in batch.column(0):
                for _, buckets in _feature_buckets(text.as_py() or ""):
                    counts += np.bincount(buckets, minlength=BUCKETS)
        found = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(counts[found])], names=["bucket", "n"])

    rows = texts.select("text").mapInArrow(run, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect()
    counts = np.zeros(BUCKETS, dtype=np.int64)
    for row in rows:
        counts[row["bucket"]] = row["n"]
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousand times the logarithm of how much likelier each bucket is in the target, one added to every count."""
    all_corpus, all_target = int(corpus.sum()) + BUCKETS, int(target.sum()) + BUCKETS
    ratio = lambda s, t: float((t + 1) * all_corpus) / float((s + 1) * all_target)
    return np.array(
        [math.floor(1000 * math.log(ratio(s, t))) for s, t in zip(corpus.tolist(), target.tolist(), strict=True)], dtype=np.int64
    )


def weigh_documents(documents: DataFrame, gains: np.ndarray) -> DataFrame:
    """``doc_id, n_words, n_features, weight`` of every document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch.column("text"):
                n_words = n_features = gained = 0
                for words, buckets in _feature_buckets(text.as_py() or ""):
                    n_words += words
                    n_features += len(buckets)
                    gained += int(gains[buckets].sum())
                rows.append((n_words, n_features, gained // n_features if n_features else 0))
            columns = np.array(rows, dtype=np.int64).reshape(-1, 3).T
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *map(pa.array, columns)], names=["doc_id", "n_words", "n_features", "weight"]
            )

    ids = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return ids.mapInArrow(run, "doc_id long, n_words long, n_features long, weight long")


def noise(doc_id: Column, seed: int) -> Column:
    """Thousand times a Gumbel-distributed number, the same for the same seed and id."""
    key = F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit("")))
    h = F.conv(F.substring(F.sha2(key.cast("binary"), 256), 1, 8), 16, 10).cast("double")
    return F.floor(-1000 * F.log(-F.log((h + 0.5) / F.lit(4294967296.0)))).cast("long")


def _first(rows: DataFrame, order: list[str], wanted: int) -> Column:
    """A condition that holds for the ``wanted`` first of the stored ``rows`` by the columns ``order``, whole numbers.

    Each column's range is halved by counting rows until the value of the last
    wanted row is known.  Rows with that value are parted by the next column.
    """
    chosen, tied = F.lit(False), F.lit(True)
    for name in order:
        low, high, available = rows.where(tied).agg(F.min(name), F.max(name), F.count(F.lit(1))).first()
        if wanted <= 0:
            return chosen
        if available <= wanted:
            return chosen | tied
        while low < high:
            middle = (low + high) // 2
            if rows.where(tied & (F.col(name) <= F.lit(middle))).count() < wanted:
                low = middle + 1
            else:
                high = middle
        below = tied & (F.col(name) < F.lit(low))
        wanted -= rows.where(below).count()
        chosen, tied = chosen | below, tied & (F.col(name) == F.lit(low))
    return chosen | tied


def _numbered(rows: DataFrame, order: list[str]) -> DataFrame:
    """The rows with their ``rank`` by the columns ``order``, from 1: sorted within ranges, each counted on from those before."""
    place = F.monotonically_increasing_id()
    sorted_rows = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    # an id holds the number of the range above 33 bits and the place within it below
    placed = stored(sorted_rows.select("*", place.alias("place")), "drawn-documents")
    part = F.shiftright("place", 33)
    sizes = [(r["part"], r["n"]) for r in placed.groupBy(part.alias("part")).agg(F.count(F.lit(1)).alias("n")).collect()]
    before, starts = 0, []
    for number, size in sorted(sizes):
        starts.append((number, before))
        before += size
    offsets = rows.sparkSession.createDataFrame(starts, "part long, before long")
    rank = F.col("before") + F.col("place").bitwiseAND(F.lit((1 << 33) - 1)) + 1
    # a row per range, of which there are as many as shuffle partitions at most
    return placed.withColumn("part", part).join(F.broadcast(offsets), "part").select(*rows.columns, rank.alias("rank"))


def resample_documents(documents: DataFrame, target: DataFrame, percent: int = 25, least_words: int = 20, seed: int = 7) -> DataFrame:
    """Draw ``percent`` of the documents with at least ``least_words`` words, preferring those that resemble ``target``.

    One row per document: ``doc_id, n_features, weight, score``, and ``rank``
    for the drawn ones, from the highest score on.
    """
    gains = bucket_gains(feature_counts(documents), feature_counts(target))
    weighed = weigh_documents(documents, gains)
    last_id = F.coalesce("doc_id", F.lit((1 << 63) - 1))
    scores = stored(
        weighed.select(
            "*",
            (F.col("weight") + noise(F.col("doc_id"), seed)).alias("score"),
            last_id.alias("by_id"),
            F.monotonically_increasing_id().alias("number"),
        ).withColumn("from_top", -F.col("score")),
        "document-scores",
    )
    eligible = scores.where(F.col("n_words") >= least_words)
    order = ["from_top", "by_id", "number"]
    drawn = (F.col("n_words") >= least_words) & _first(eligible, order, eligible.count() * percent // 100)
    columns = ["doc_id", "n_features", "weight", "score"]
    ranked = _numbered(scores.where(drawn).select(*columns, *order), order)
    others = scores.where(~drawn).select(*columns, F.lit(None).cast("long").alias("rank"))
    return ranked.select(*columns, "rank").unionByName(others)
