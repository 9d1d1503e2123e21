"""Language identification that allows for texts in several languages.

Each language is a distribution over character n-grams.  A document is taken
as a mixture: short segments are each written in one language, and expectation
maximisation estimates the share of each language from the segments'
likelihoods.  Of the nested sets of the leading languages, the one with the
best penalised likelihood is kept; the largest share in it names the document.

A text that is null or has no letter gets ``und`` with score 0, and so does
every text when no labelled text exists.  Ties go to the language that comes
first in code-point order.  Repeated rows get the same result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaar.llm.textbuffers import Chunk, chunks, map_texts

#: Distinct n-gram classes; the model has this many numbers for each language, whatever the corpus size.
CLASSES = 1 << 15
GRAM = 4
#: Bytes of text taken to be in one language.
SEGMENT = 64
UNKNOWN = "und"


def _gram_classes(chunk: Chunk) -> np.ndarray:
    """The class of the n-gram at each byte; what lies past the end of a text counts as blanks."""
    chunk = chunk.lowered()
    code, ends = chunk.data.astype(np.uint32), chunk.bounds[1:]
    lengths = np.diff(chunk.bounds)
    out = code.copy()
    for k in range(1, GRAM):
        ahead = np.full(len(code), 32, dtype=np.uint32)
        ahead[:-k] = code[k:]
        for back in range(1, k + 1):
            ahead[ends[lengths >= back] - back] = 32
        out |= ahead << np.uint32(8 * k)
    return (out * np.uint32(2654435761)) >> np.uint32(32 - 15)


def gram_counts(labelled: DataFrame) -> DataFrame:
    """How often each language (column ``lang``) uses each n-gram class, over all of its texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}
        for batch in batches:
            langs = batch.column("lang").dictionary_encode()
            codes = langs.indices.to_numpy(zero_copy_only=False)
            names = langs.dictionary.to_pylist()
            for chunk in chunks(batch.column("text")):
                grams = _gram_classes(chunk)
                owner = np.repeat(codes[chunk.first : chunk.first + chunk.texts], np.diff(chunk.bounds))
                for code in np.unique(owner):
                    total = counts.setdefault(names[code], np.zeros(CLASSES, dtype=np.int64))
                    total += np.bincount(grams[owner == code], minlength=CLASSES)
        for lang, total in counts.items():
            seen = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(seen), pa.string()), pa.array(seen.astype(np.int32)), pa.array(total[seen])],
                names=["lang", "gram", "n"],
            )

    each = labelled.select("lang", "text").mapInArrow(run, "lang string, gram int, n long")
    return each.groupBy("lang", "gram").agg(F.sum("n").alias("n"))


class LanguageModel:
    """Log-probabilities of the n-gram classes in every learned language."""

    def __init__(self, counts: pa.Table):
        names = np.array(counts.column("lang").to_pylist(), dtype=object)
        self.languages = sorted(set(names))
        table = np.full((CLASSES, len(self.languages)), 0.1)
        at = {name: k for k, name in enumerate(self.languages)}
        table[counts.column("gram").to_numpy(), [at[n] for n in names]] += counts.column("n").to_numpy()
        self.log_p = np.log(table / table.sum(axis=0)).astype(np.float32)

    def segment_likelihoods(self, chunk: Chunk) -> tuple[np.ndarray, np.ndarray]:
        """Log-likelihood of each segment in each language, and where each text's segments begin."""
        grams = _gram_classes(chunk)
        pieces = -(-np.diff(chunk.bounds) // SEGMENT)
        first = np.concatenate(([0], np.cumsum(pieces)))
        starts = np.repeat(chunk.bounds[:-1] - SEGMENT * first[:-1], pieces) + SEGMENT * np.arange(first[-1])
        out = np.empty((len(starts), len(self.languages)))
        stops = np.append(starts[1:], len(grams))
        step = max(1, (1 << 20) // (SEGMENT * max(4, len(self.languages)) // 4))
        for a in range(0, len(starts), step):
            b = min(a + step, len(starts))
            out[a:b] = np.add.reduceat(self.log_p[grams[starts[a] : stops[b - 1]]], starts[a:b] - starts[a], axis=0)
        return out, first

    def mixtures(self, chunk: Chunk) -> np.ndarray:
        """Each text's language shares within the best penalised set of languages; zero rows for empty texts."""
        likelihood, first = self.segment_likelihoods(chunk)
        shares = np.zeros((chunk.texts, len(self.languages)))
        filled = np.flatnonzero(np.diff(first))
        if not len(filled):
            return shares
        begins = first[filled]
        sizes = np.diff(np.append(begins, len(likelihood)))
        full, _ = _fit(likelihood, begins, sizes, np.ones((len(filled), len(self.languages)), dtype=bool))
        rank = np.argsort(np.argsort(-full, axis=1, kind="stable"), axis=1)
        best, best_value = np.zeros_like(full), np.full(len(filled), -np.inf)
        for count in range(1, len(self.languages) + 1):
            fitted, value = _fit(likelihood, begins, sizes, rank < count)
            value -= 0.5 * (count - 1) * (np.log(sizes) + np.log(len(self.languages)) * 2)
            better = value > best_value
            if not better.any():
                break
            best[better], best_value[better] = fitted[better], value[better]
        shares[filled] = best
        return shares


def _fit(likelihood: np.ndarray, begins: np.ndarray, sizes: np.ndarray, allowed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expectation maximisation of every text's shares over its allowed languages, and the log-likelihood."""
    shares = allowed / allowed.sum(axis=1, keepdims=True)
    top = np.where(np.repeat(allowed, sizes, axis=0), likelihood, -np.inf).max(axis=1, keepdims=True)
    weight = np.exp(likelihood - top) * np.repeat(allowed, sizes, axis=0)
    for _ in range(100):
        joint = weight * np.repeat(shares, sizes, axis=0)
        total = np.maximum(joint.sum(axis=1, keepdims=True), 1e-300)
        new = np.add.reduceat(joint / total, begins, axis=0) / sizes[:, None]
        moved = np.abs(new - shares).max()
        shares = new
        if moved < 1e-3:
            break
    total = np.maximum((weight * np.repeat(shares, sizes, axis=0)).sum(axis=1), 1e-300)
    return shares, np.add.reduceat(np.log(total) + top[:, 0], begins)


def learn_languages(labelled: DataFrame) -> LanguageModel:
    """Learn from all texts whose ``lang`` is known."""
    known = labelled.where("lang is not null and text is not null")
    return LanguageModel(gram_counts(known).toArrow())


def identify_languages(documents: DataFrame, model: LanguageModel, keep_text: bool = False) -> DataFrame:
    """Replace ``text`` by ``lang_pred``, ``score`` (that language's share) and ``n_languages``.

    With ``keep_text``, texts stay; those without letters become null.
    """
    names = pa.array([*model.languages, UNKNOWN], pa.string())

    def predict(chunk: Chunk) -> list:
        if not model.languages:
            return [names.take(pa.array([0] * chunk.texts)), np.zeros(chunk.texts), np.zeros(chunk.texts, dtype=np.int32)]
        shares = model.mixtures(chunk)
        score = np.clip(shares.max(axis=1), 0, 1)
        best = np.where(score > 0, shares.argmax(axis=1), len(model.languages))
        return [names.take(pa.array(best)), score, (shares > 0.01).sum(axis=1).astype(np.int32)]

    lettered = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    readable = documents.withColumn("text", F.when(lettered, F.col("text")))
    return map_texts(readable, predict, "lang_pred string, score double, n_languages int", keep_text)
