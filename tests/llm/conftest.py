import random

import pytest

#: Rows that operators must cope with: nothing, blanks, signs, control characters, long words and texts, repetitions.
ODD_TEXTS = [
    None,
    "",
    " \n\t ",
    "?!",
    "one",
    "One two  three",
    "a b c d e",
    "A B C D E",
    "x\u0001y \u0000 z w \x1c q",
    "é ß 語 😀 😀 ñandú",
    "word " * 3_000,
    "l" * 20_000,
    "1" * 5_000 + "." * 5_000,
    "same line\nsame line\n\nsame line\r\nother",
    "\n".join(f"line {i} of a longer text with some words" for i in range(400)),
]


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Every odd text twice under ids of its own, one row fully repeated, one without an id; and a column that clashes."""
    rows = [(2 * i + k, t, None if i % 4 == 0 else "en", f"s{i % 3}" if i % 5 else None) for i, t in enumerate(ODD_TEXTS) for k in range(2)]
    rows += [rows[9], (None, "a text without an id", "en", "s1")]
    return spark.createDataFrame(
        [(*r, 0.5, "mine") for r in rows], "doc_id long, text string, lang string, source string, score double, kind string"
    )


@pytest.fixture(scope="session")
def empty_documents(odd_documents):
    return odd_documents.limit(0)


@pytest.fixture(scope="session")
def prose():
    """Makes invented sentences of a given vocabulary, the same for the same seed."""

    def make(seed: int, words: int, vocabulary: int = 4_000, prefix: str = "w") -> str:
        rng = random.Random(seed)
        return " ".join(f"{prefix}{rng.randrange(vocabulary)}" for _ in range(words))

    return make
