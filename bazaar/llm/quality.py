"""Quality filter: fixed rules, then an isolation forest on the rules' own statistics.

Documents that break a rule are dropped.  The others are judged by how easily
random splits of the statistics isolate them: junk has unusual shares of symbols
or repetitions, or unusual words, and so ends on short paths.  Each of these
three has its own forest, and labelled documents set the score from which it
rejects.

A null or empty text has no words and so fails the word-count rule.  Repeated
rows are judged alike.  Without labelled documents the forest rejects nothing.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaar.llm.storage import stored
from bazaar.llm.textbuffers import Chunk, map_texts, mix, runs_of

STATISTICS = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

#: The forest: trees, and the documents drawn for each, from the whole corpus.
TREES, TREE_ROWS = 100, 256
#: How many times worse it is to reject a share of the good texts than to keep that share of the bad ones.
GOOD_WEIGHT = 20
#: Steps between 0 and 1 in which scores are counted for the calibration.
SCORE_STEPS = 2_000


def _is(characters: str) -> np.ndarray:
    table = np.zeros(256, dtype=bool)
    table[[ord(c) for c in characters]] = True
    return table


_SYMBOL = _is("#*$%&|<>")


def _measure(chunk: Chunk) -> list[np.ndarray]:
    data = chunk.data
    starts, ends = chunk.words()
    first = chunk.owners(starts)
    n_words = np.diff(first)

    character = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))
    letters = np.concatenate(([0], np.cumsum(character[ends] - character[starts])))
    word_chars = letters[first[1:]] - letters[first[:-1]]

    document = np.repeat(np.arange(chunk.texts), n_words)
    hashes = chunk.hashes(starts, ends)
    repeated = np.zeros(len(starts), dtype=bool)
    if len(starts) > 2:
        window = mix(hashes[:-2]) + mix(hashes[1:-1], 1) * np.uint64(3) + mix(hashes[2:], 2) * np.uint64(5)
        whole = np.flatnonzero(document[:-2] == document[2:])
        order, new = runs_of(document[whole], window[whole])
        size = np.diff(np.append(np.flatnonzero(new), len(order)))
        again = whole[order[np.repeat(size > 1, size)]]
        for k in range(3):
            repeated[again + k] = True
    covered = np.concatenate(([0], np.cumsum(repeated)))

    begins, stops = chunk.lines()
    worded = np.searchsorted(starts, stops) > np.searchsorted(starts, begins)
    begins, stops = begins[worded], stops[worded]
    per_text = np.diff(chunk.owners(begins))
    owner = np.repeat(np.arange(chunk.texts), per_text)
    order, new = runs_of(owner, chunk.hashes(begins, stops))
    distinct = np.bincount(owner[order[new]], minlength=chunk.texts)

    return [
        n_words.astype(np.int64),
        word_chars.astype(np.int64),
        chunk.total(_SYMBOL[data]),
        (per_text - distinct).astype(np.int64),
        (covered[first[1:]] - covered[first[:-1]]).astype(np.int64),
    ]


def text_statistics(documents: DataFrame) -> DataFrame:
    """Per document, the counts that the rules and the forest judge.

    ``word_chars``: characters in words; ``n_dup_lines``: lines with a word that
    equal an earlier line; ``n_repeat_words``: words inside a run of three words
    that the text holds more than once.
    """
    return map_texts(documents.select("doc_id", "text"), _measure, STATISTICS)


def breaks_rules() -> F.Column:
    """Too few words, or too many of them in repeated runs."""
    return (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")
    )


def _features(counts: pd.DataFrame) -> list[np.ndarray]:
    """The statistics as shares, one table for each way in which a text can be odd: symbols, repetition, length of words."""
    words, chars = counts["n_words"].clip(lower=1), counts["word_chars"].clip(lower=1)
    tables = (
        [counts["n_symbols"] / words, counts["n_symbols"] / chars],
        [counts["n_dup_lines"] / words, counts["n_repeat_words"] / words],
        [counts["word_chars"] / words],
    )
    return [np.column_stack(columns).astype(np.float64) for columns in tables]


def _expected_path(rows: int) -> float:
    """Mean path length of an unsuccessful search in a random tree of ``rows`` rows."""
    return 0.0 if rows < 2 else 2 * (np.log(rows - 1) + np.euler_gamma) - 2 * (rows - 1) / rows


class IsolationForest:
    """Random trees over the statistics; scores near 1 mean a document is isolated quickly.

    Each tree is a full binary tree in heap order, so that a whole column of
    documents steps down one level with a few array operations.
    """

    def __init__(self, sample: np.ndarray, trees: int = TREES, rows: int = TREE_ROWS, seed: int = 7):
        rng = np.random.default_rng(seed)
        rows = min(rows, len(sample))
        self.depth = max(1, int(np.ceil(np.log2(max(rows, 2)))))
        nodes = 2 ** (self.depth + 1) - 1
        self.feature = np.zeros((trees, nodes), dtype=np.int64)
        self.split = np.full((trees, nodes), np.inf)
        self.path = np.zeros((trees, nodes))
        self.usual = max(_expected_path(rows), 1.0)
        # each tree has rows of its own, where there are enough
        shuffled = rng.permutation(len(sample))
        for tree in range(trees):
            own = shuffled[tree * rows : (tree + 1) * rows]
            drawn = own if len(own) == rows else rng.choice(len(sample), rows, replace=False)
            self._grow(tree, 0, 0, sample[drawn], rng)

    def _grow(self, tree: int, node: int, level: int, rows: np.ndarray, rng: np.random.Generator) -> None:
        low, high = (rows.min(axis=0), rows.max(axis=0)) if len(rows) else (np.zeros(1), np.zeros(1))
        splittable = np.flatnonzero(high > low)
        if level == self.depth or not len(splittable):
            # a leaf: everything that steps through its place in the heap ends with this path length
            below, width = node, 1
            for _ in range(level, self.depth + 1):
                self.path[tree, below : below + width] = level + _expected_path(len(rows))
                below, width = 2 * below + 1, 2 * width
            return
        feature = rng.choice(splittable)
        split = rng.uniform(low[feature], high[feature])
        self.feature[tree, node], self.split[tree, node] = feature, split
        right = rows[:, feature] > split
        self._grow(tree, 2 * node + 1, level + 1, rows[~right], rng)
        self._grow(tree, 2 * node + 2, level + 1, rows[right], rng)

    def score(self, rows: np.ndarray) -> np.ndarray:
        total, every = np.zeros(len(rows)), np.arange(len(rows))
        for feature, split, path in zip(self.feature, self.split, self.path, strict=True):
            node = np.zeros(len(rows), dtype=np.int64)
            for _ in range(self.depth):
                node = 2 * node + 1 + (rows[every, feature[node]] > split[node])
            total += path[node]
        return 2.0 ** (-total / (len(self.feature) * self.usual))


def _thresholds(counted: list, forests: int) -> list[int]:
    """For each forest the step from which on a text is rejected, where that rejects many bad and few good texts."""
    texts = np.zeros((forests, 2, SCORE_STEPS + 2))
    for row in counted:
        texts[row["forest"], int(row["good"]), row["step"]] += row["n"]
    out = []
    for bad, good in texts:
        rejected = [np.cumsum(x[::-1])[::-1] / max(x.sum(), 1) for x in (bad, good)]
        gain = rejected[0] - GOOD_WEIGHT * rejected[1]
        # of equally good steps the highest rejects least
        out.append(len(gain) - 1 - int(np.argmax(gain[::-1])))
    return out


def _drawn(rows: DataFrame, wanted: int) -> pd.DataFrame:
    """About ``wanted`` rows, or all if there are fewer, drawn by hash from all of them and put in a fixed order."""
    share = min(1.0, 1.05 * wanted / max(rows.count(), 1))
    chosen = rows.where(F.pmod(F.xxhash64(*rows.columns), F.lit(1 << 40)) < int(share * (1 << 40)))
    # equal rows are drawn together; the limit matters only if one row is repeated that often
    return chosen.limit(2 * wanted).toPandas().sort_values(rows.columns, ignore_index=True)


def judge_quality(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """``text_statistics`` with ``base_failed``, the anomaly ``scores`` and ``kept``.

    ``labels`` holds ``doc_id`` and ``quality`` (1 good, 0 bad).
    """
    counts = stored(text_statistics(documents), "text-statistics").withColumn("base_failed", breaks_rules())
    passed = counts.where(~F.col("base_failed"))
    pool = _drawn(passed, TREES * TREE_ROWS)
    if pool.empty:
        return counts.withColumns({"scores": F.array().cast("array<double>"), "kept": F.lit(False)})
    forests = [IsolationForest(table) for table in _features(pool)]

    @F.pandas_udf("array<double>")
    def anomaly(columns: pd.DataFrame) -> pd.Series:
        scores = [forest.score(table) for forest, table in zip(forests, _features(columns), strict=True)]
        return pd.Series(list(np.column_stack(scores)))

    inputs = [c for c in counts.columns if c.startswith("n_") or c == "word_chars"]
    scored = stored(counts.withColumn("scores", anomaly(F.struct(*inputs))), "anomaly-scores")
    judged = labels.where("quality is not null").select("doc_id", (F.col("quality") > 0).alias("good")).distinct()
    steps = F.transform("scores", lambda s: F.floor(s * SCORE_STEPS).cast("int"))
    thresholds = _thresholds(
        scored.where(~F.col("base_failed"))
        .join(judged, "doc_id")
        .select("good", F.posexplode(steps).alias("forest", "step"))
        .groupBy("forest", "good", "step")
        .agg(F.count("*").alias("n"))
        .collect(),
        len(forests),
    )
    usual = F.forall(F.arrays_zip(steps.alias("at"), F.array(*map(F.lit, thresholds)).alias("most")), lambda x: x["at"] < x["most"])
    return scored.withColumn("kept", ~F.col("base_failed") & usual)
