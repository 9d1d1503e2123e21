"""The scan for toxic passages against its definition, and its cost in long texts."""

import random
import time

import numpy as np

from bazaar.llm.toxicity import maximal_segments


def _by_definition(scores: list[int]) -> list[int]:
    """The best run of words, and the same for what is left on both sides of it."""
    runs = [(sum(scores[i:j]), i - j, i, j) for i in range(len(scores)) for j in range(i + 1, len(scores) + 1)]
    best = max(runs, default=(0,))
    if best[0] <= 0:
        return []
    total, _, i, j = best
    return [*_by_definition(scores[:i]), total, *_by_definition(scores[j:])]


def _found(scores: list[int]) -> list[float]:
    sums = np.concatenate(([0.0], np.cumsum(scores)))
    return maximal_segments(sums, np.flatnonzero(np.array(scores) > 0), 0)


def test_segments_equal_their_definition():
    rng = random.Random(3)
    for _ in range(400):
        scores = [rng.randint(-5, 5) for _ in range(rng.randrange(1, 14))]
        assert sorted(_found(scores)) == sorted(_by_definition(scores))


def test_scattered_words_of_a_long_text_take_linear_time():
    # each candidate begins lower than all before it, or higher than all before it
    for scores in ([1, -2] * 100_000, [3, -2] * 100_000, [2, -1, 1, -3] * 50_000):
        start = time.process_time()
        assert _found(scores)
        assert time.process_time() - start < 5
