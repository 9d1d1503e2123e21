"""Toxicity: the passages of a text that score highest, and how surprising they are.

Every word has a log-odds score, toxic against clean, under Dirichlet priors.
Inflected and compound words are rare one by one but share their beginnings, so
a word is scored by itself or by one of its beginnings, whichever the counts
support best.  What they do not support is 0, and each word costs ``DRIFT``.  One
scan finds all maximal scoring segments of a text.  Extreme-value theory tells
how high a segment of a clean text of that length would score by chance, which
makes short and long texts comparable, and a logistic curve fitted to labelled
texts turns the evidence of all significant segments into a probability.

Null and wordless texts have no segment and get the probability of no
evidence.  Repeated rows score alike.  Labels that contradict each other count
as toxic.  Without toxic and clean
labelled texts in both halves of the sample, every score is 0.

The labelled sample is bounded by ``SAMPLE_ROWS`` and so is the word table by
``CLASSES``; all texts are scored in full.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaar.llm.storage import stored
from bazaar.llm.textbuffers import Chunk, chunks, map_texts, runs_of

#: Words and beginnings of words share this many score classes, whatever the size of the vocabulary.
CLASSES = 1 << 19
#: Bytes of a word that count as a beginning.
BEGINNINGS = (4, 5, 6, 7, 8)
#: Labelled documents from which the scores are learned, chosen by a hash of their id.
SAMPLE_ROWS = 50_000
#: Weight of the prior, in texts: so many with every class as common as in all labelled texts, and so many with and without it.
PRIOR_TEXTS, PRIOR_FLAT = 2.0, 1.0
#: Standard deviations by which a word's log-odds must differ from 0 to count.
MIN_DEVIATIONS = 2.5
DRIFT = 0.5
#: Chance of a clean text's segment below which it is significant.
MAX_CHANCE = 0.05


@dataclass
class WordScores:
    """Score and support per class, and the extreme-value parameters of the best segment in clean text."""

    scores: np.ndarray
    support: np.ndarray
    decay: float
    rate: float

    @classmethod
    def learn(cls, holders: np.ndarray, texts: np.ndarray) -> WordScores:
        """From the number of clean and of toxic texts that hold each class, and of all such texts."""
        share = holders.sum(axis=0) / texts.sum()
        odds, variance = [], 0.0
        for held, total in zip(holders, texts, strict=True):
            with_it = held + PRIOR_FLAT + PRIOR_TEXTS * share
            without = total - held + PRIOR_FLAT + PRIOR_TEXTS * (1 - share)
            odds.append(np.log(with_it / without))
            variance = variance + 1 / with_it
        difference = odds[1] - odds[0]
        support = difference / np.sqrt(variance)
        scores = np.where(np.abs(support) > MIN_DEVIATIONS, difference, 0.0)
        usual = holders[0] + PRIOR_FLAT * (share > 0)
        return cls(scores.astype(np.float32), support.astype(np.float32), _decay(scores - DRIFT, usual / usual.sum()), 1.0)

    def evidence(self, chunk: Chunk) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Per text: words, best segment score, and the summed surprise of its significant segments."""
        chunk = chunk.lowered()
        starts, ends = _letters(chunk)
        first = chunk.owners(starts)
        scores = np.zeros(len(starts), dtype=np.float32)
        most = np.full(len(starts), MIN_DEVIATIONS, dtype=np.float32)
        for word in _classes(chunk, starts, ends):
            support = np.abs(self.support[word])
            better = support > most
            scores[better], most[better] = self.scores[word[better]], support[better]
        scores -= DRIFT
        sums = np.concatenate(([0.0], np.cumsum(scores, dtype=np.float64)))
        words = np.diff(first)
        best, surprise = np.zeros(chunk.texts), np.zeros(chunk.texts)
        positive = np.flatnonzero(scores > 0)
        at = np.searchsorted(positive, first)
        for text in np.flatnonzero(np.diff(at)):
            found = maximal_segments(sums, positive[at[text] : at[text + 1]], first[text])
            best[text] = max(found)
            for score in found:
                expected = self.rate * words[text] * np.exp(-self.decay * score)
                if -np.expm1(-expected) < MAX_CHANCE:
                    surprise[text] -= np.log(max(expected, 1e-30))
        return words, best, surprise


def maximal_segments(sums: np.ndarray, positive: np.ndarray, start: int) -> list[float]:
    """Scores of all maximal scoring segments, in one scan over the words that score above 0.

    ``sums[i]`` is the total before word i.  A candidate is kept with the totals
    at both of its ends; it joins an earlier one whenever that gives more.  It also
    keeps a link to the nearest earlier one that begins at a lower total, so that a
    search skips what an earlier search has ruled out and the scan stays linear.
    """
    found: list[tuple[float, float, int]] = []
    for word in positive:
        low, high = float(sums[word]), float(sums[word + 1])
        k = len(found) - 1
        while True:
            # all between a candidate and the one it links to begin at a higher total than itself
            while k >= 0 and found[k][0] >= low:
                k = found[k][2]
            if k < 0 or found[k][1] >= high:
                found.append((low, high, k))
                break
            low, _, earlier = found[k]
            del found[k:]
            k = earlier
    return [high - low for low, high, _ in found]


def _letters(chunk: Chunk) -> tuple[np.ndarray, np.ndarray]:
    """Words of letters only, so that punctuation and case do not part equal words."""
    data = chunk.data
    return chunk._runs(((data >= 97) & (data <= 122)) | (data >= 128))


def _classes(chunk: Chunk, starts: np.ndarray, ends: np.ndarray) -> Iterator[np.ndarray]:
    """The classes of all words, and then those of their beginnings of each length."""
    for length in (None, *BEGINNINGS):
        part = chunk.hashes(starts, ends if length is None else np.minimum(ends, starts + length))
        yield ((part ^ np.uint64(length or 0)) % np.uint64(CLASSES)).astype(np.int64)


def _decay(scores: np.ndarray, share: np.ndarray) -> float:
    """The positive x at which the mean of exp(x * score) over clean words is 1."""
    low, high = 1e-6, 1.0
    mean = lambda x: float((share * np.exp(np.minimum(x * scores, 700))).sum())
    if not (scores > 0).any():
        return 1.0
    while mean(high) < 1 and high < 64:
        high *= 2
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (middle, high) if mean(middle) < 1 else (low, middle)
    return low


def _word_counts(sample: DataFrame) -> np.ndarray:
    """Documents that hold each word class, by fold (0, 1) and label (clean, toxic).

    A word that one text repeats counts once: it says no more about other texts.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((4, CLASSES), dtype=np.int64)
        for batch in batches:
            kinds = batch.column("kind").to_numpy()
            for chunk in chunks(batch.column("text")):
                low = chunk.lowered()
                starts, ends = _letters(low)
                document = np.repeat(np.arange(chunk.first, chunk.first + chunk.texts), np.diff(low.owners(starts)))
                for word in _classes(low, starts, ends):
                    order, new = runs_of(document, word)
                    once = order[new]
                    np.add.at(counts, (kinds[document[once]], word[once]), 1)
        kind, word = np.nonzero(counts)
        yield pa.RecordBatch.from_arrays(
            [pa.array(kind.astype(np.int32)), pa.array(word.astype(np.int32)), pa.array(counts[kind, word])],
            names=["kind", "word", "n"],
        )

    total = sample.select("kind", "text").mapInArrow(run, "kind int, word int, n long")
    table = total.groupBy("kind", "word").agg(F.sum("n").alias("n")).toArrow()
    out = np.zeros((4, CLASSES))
    out[table.column("kind").to_numpy(), table.column("word").to_numpy()] = table.column("n").to_numpy()
    return out.reshape(2, 2, CLASSES)


@dataclass
class ToxicityModel:
    words: WordScores
    weight: float
    bias: float

    def probability(self, surprise: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-(self.weight * np.log1p(surprise) + self.bias)))


def learn_toxicity(documents: DataFrame, labels: DataFrame) -> ToxicityModel | None:
    """Learn from documents whose id is in ``labels`` (``doc_id``, ``toxic``)."""
    known = labels.where("toxic is not null and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    known = stored(known, "labels")
    # chosen by hash and not by order, so that no task meets them all; the share is a little less, as it varies by chance
    share = min(1.0, 0.98 * SAMPLE_ROWS / n) if (n := known.count()) > SAMPLE_ROWS else 1.0
    chosen = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 40)) < int(share * (1 << 40)))
    fold = F.pmod(F.xxhash64("doc_id", F.lit("fold")), F.lit(2)).cast("int")
    chosen = stored(
        chosen.select("doc_id", (2 * fold + F.when(F.col("toxic") > 0, 1).otherwise(0)).cast("int").alias("kind")),
        "labelled-sample",
    )
    # at most SAMPLE_ROWS pairs of numbers
    sample = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    texts = np.zeros(4)
    for row in sample.groupBy("kind").count().collect():
        texts[row["kind"]] = row["count"]
    texts = texts.reshape(2, 2)
    if not texts.all():
        return None
    holders = _word_counts(sample)
    # each half is judged by what the other half teaches, as unseen texts will be
    halves = [WordScores.learn(holders[1 - half], texts[1 - half]) for half in range(2)]

    def judge(halves: list[WordScores]) -> pd.DataFrame:
        def both(chunk: Chunk) -> list[np.ndarray]:
            return [column for half in halves for column in half.evidence(chunk)]

        added = ", ".join(f"words{h} long, best{h} double, surprise{h} double" for h in range(2))
        seen = map_texts(sample.select("kind", "text"), both, added).toPandas()
        first = seen["kind"] < 2
        return pd.DataFrame(
            {"toxic": seen["kind"] % 2}
            | {c: np.where(first, seen[f"{c}0"], seen[f"{c}1"]) for c in ("words", "best", "surprise")}
        )

    clean = judge(halves).query("toxic == 0")
    words = WordScores.learn(holders.sum(axis=0), texts.sum(axis=0))
    for half in (*halves, words):
        # the most likely rate, given the decay, of best segments in clean texts
        half.rate = float(len(clean) / max((clean["words"] * np.exp(-half.decay * clean["best"])).sum(), 1e-9))
    judged = judge(halves)
    return ToxicityModel(words, *_logistic(np.log1p(judged["surprise"].to_numpy()), judged["toxic"].to_numpy()))


def _logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Weight (never negative) and bias of a slightly damped logistic regression."""
    columns = np.column_stack([x, np.ones(len(x))])
    beta = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-columns @ beta))
        slope = columns.T @ (y - p) - 0.01 * beta
        curve = (columns * (p * (1 - p))[:, None]).T @ columns + 0.01 * np.eye(2)
        step = np.linalg.solve(curve, slope)
        beta += np.clip(step, -2, 2)
        if np.abs(step).max() < 1e-6:
            break
    return max(float(beta[0]), 0.0), float(beta[1])


def score_toxicity(documents: DataFrame, model: ToxicityModel | None) -> DataFrame:
    """Replace ``text`` by ``score`` and ``surprise``, the evidence of its significant segments."""
    if model is None:
        return documents.drop("text").withColumns({"score": F.lit(0.0), "surprise": F.lit(0.0)})

    def compute(chunk: Chunk) -> list[np.ndarray]:
        surprise = model.words.evidence(chunk)[2]
        return [model.probability(surprise), surprise]

    return map_texts(documents, compute, "score double, surprise double")
