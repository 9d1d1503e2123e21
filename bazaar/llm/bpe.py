"""Byte-level BPE by speculation and verification.

Encoding a word by its merge list is exact but slow.  Most words come out the
same if one just takes the longest token that fits, again and again.  So all new
words of a batch are first cut that way.  Such a cut is right if and only if no
merge would ever join tokens across one of its borders, which depends on each
pair of neighbours alone and is tested for all of them at once.  Words that fail
are encoded by exact merging, side by side.

Two neighbours stay apart unless, at some moment of the merging, the last piece
of the left one and the first piece of the right one form a merge that comes
before the merges which make those pieces grow.  The pieces at a token's edge
follow from how the token itself was built.

Decoding joins the bytes of the tokens.  A null text is empty and has no
tokens; repeated rows are encoded alike.
"""

from __future__ import annotations

import hashlib
import json
from array import array
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from itertools import chain, pairwise, zip_longest

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from bazaar.llm.textbuffers import chunks, with_added

#: How texts are cut into words before any merge: contractions, letters, digits, other signs and blanks.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Words remembered by a task before it forgets them all, and the longest word worth remembering.
REMEMBERED, LONGEST = 800_000, 64
#: Texts encoded together, in bytes.
BATCH_BYTES = 1 << 20
_NEVER = np.int64(1 << 40)


def _byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in the vocabulary file."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in set(printable)]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(rest)}


@dataclass
class Vocabulary:
    """Tokens and merges of a tokenizer file, in the arrays that the tests of neighbours need.

    ``tokens[i]`` holds the bytes of id i.  Merge r joins ``merges[r]`` into ``made[r]``.
    """

    tokens: list[bytes]
    merges: np.ndarray
    made: np.ndarray
    special: dict[str, int] = field(default_factory=dict)

    @classmethod
    def read(cls, path: str) -> Vocabulary:
        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        letters, ids = _byte_letters(), content["model"]["vocab"]
        special = {t["content"]: t["id"] for t in content.get("added_tokens", [])}
        tokens = [b""] * (max([*ids.values(), *special.values()]) + 1)
        for text, i in ids.items():
            if text not in special:
                tokens[i] = bytes(letters[c] for c in text)
        for text, i in special.items():
            tokens[i] = text.encode()
        pairs = [m if isinstance(m, list) else m.split(" ") for m in content["model"]["merges"]]
        merges = np.array([(ids[a], ids[b]) for a, b in pairs], dtype=np.int64)
        return cls(tokens, merges, np.array([ids[a + b] for a, b in pairs], dtype=np.int64), special)


class Encoder:
    """Encodes and decodes with one vocabulary, and remembers the words it has met."""

    def __init__(self, vocabulary: Vocabulary):
        self.tokens, self.special = vocabulary.tokens, vocabulary.special
        keys = vocabulary.merges[:, 0] << 32 | vocabulary.merges[:, 1]
        self.rank_of = np.argsort(keys, kind="stable")
        self.keys = keys[self.rank_of]
        self.made = vocabulary.made
        special = set(self.special.values())
        self.ids = {t: i for i, t in enumerate(self.tokens) if i not in special}
        self.byte_ids = np.array([self.ids[bytes([b])] for b in range(256)], dtype=np.int64)
        #: The longest token for each beginning of five bytes.
        self.reach: dict[bytes, int] = {}
        for token in self.ids:
            self.reach[token[:5]] = max(len(token), self.reach.get(token[:5], 0))
        self._edges(vocabulary)
        #: Ids, as the bytes of 32-bit numbers, of words and of what stands between two blanks, with the blank before it.
        self.words: dict[str, bytes] = {}
        self.between: dict[str, bytes] = {}
        self.apart: dict[tuple[int, int], bool] = {}
        names = "|".join(regex.escape(t) for t in sorted(self.special, key=len, reverse=True))
        self.split_special = regex.compile(f"({names})").split if names else lambda text: [text]
        self.find_words = regex.compile(WORDS).findall
        self.token_bytes = _Joined(self.tokens)
        self.decimals = _Joined([b"%d," % i for i in range(len(self.tokens))])

    def _edges(self, vocabulary: Vocabulary) -> None:
        """For each token the pieces that stand at its right and left edge in turn, and the merge that ends each."""
        parts = {int(m): (r, int(a), int(b)) for r, ((a, b), m) in reversed([*enumerate(zip(vocabulary.merges, vocabulary.made, strict=True))])}
        edges: list[list[list[tuple[int, int]]]] = []
        for side in (2, 1):
            rows = []
            for token in range(len(self.tokens)):
                row, end = [(token, int(_NEVER))], token
                while end in parts:
                    rank = parts[end][0]
                    end = parts[end][side]
                    row.append((end, rank))
                rows.append(row)
            edges.append(rows)
        self.pieces, self.ends = [], []
        for rows in edges:
            depth = max(map(len, rows))
            padded = np.full((len(rows), depth, 2), -1, dtype=np.int64)
            for i, row in enumerate(rows):
                padded[i, : len(row)] = row
            self.pieces.append(padded[:, :, 0])
            self.ends.append(padded[:, :, 1])

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The place in the merge list of each pair, or never."""
        key = left << 32 | right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[at] == key, self.rank_of[at], _NEVER)

    def stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Whether no merge ever joins across the border of each pair of neighbouring tokens."""
        joined = np.zeros(len(left), dtype=bool)
        for i in range(self.pieces[0].shape[1]):
            a, a_ends = self.pieces[0][left, i], self.ends[0][left, i]
            for j in range(self.pieces[1].shape[1]):
                b, b_ends = self.pieces[1][right, j], self.ends[1][right, j]
                real = np.flatnonzero((a >= 0) & (b >= 0) & ~joined)
                if not len(real):
                    break
                rank = self._ranks(a[real], b[real])
                # of equal merges the one further left comes first
                joined[real] = (rank < a_ends[real]) & (rank <= b_ends[real]) & (rank < _NEVER)
        return ~joined

    def _speculate(self, word: bytes) -> list[int]:
        ids, out, at = self.ids, [], 0
        while at < len(word):
            for stop in range(min(len(word), at + self.reach.get(word[at : at + 5], 4)), at, -1):
                token = ids.get(word[at:stop])
                if token is not None:
                    out.append(token)
                    at = stop
                    break
        return out

    def _merge(self, words: list[bytes]) -> list[tuple[int, ...]]:
        """Exact merging of all words side by side: each round applies every word's first merge."""
        out: list[tuple[int, ...]] = [()] * len(words)
        owner = np.repeat(np.arange(len(words)), [len(w) for w in words])
        ids = self.byte_ids[np.frombuffer(b"".join(words), dtype=np.uint8)]
        while len(ids):
            ranks = np.full(len(ids), _NEVER)
            ranks[:-1] = np.where(owner[:-1] == owner[1:], self._ranks(ids[:-1], ids[1:]), _NEVER)
            begins = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
            first = np.minimum.reduceat(ranks, begins)
            sizes = np.diff(np.append(begins, len(ids)))
            for b, size in zip(begins[first == _NEVER], sizes[first == _NEVER], strict=True):
                out[owner[b]] = tuple(ids[b : b + size].tolist())
            merged = (ranks == np.repeat(first, sizes)) & (ranks < _NEVER)
            # in a run such as a-a-a every second match overlaps the one before it
            at = np.flatnonzero(merged)
            run = np.flatnonzero(np.append(True, np.diff(at) != 1)) if len(at) else at
            place = np.arange(len(at)) - np.repeat(run, np.diff(np.append(run, len(at))))
            at = at[place % 2 == 0]
            ids[at] = self.made[ranks[at]]
            keep = np.repeat(first < _NEVER, sizes)
            keep[at + 1] = False
            ids, owner = ids[keep], owner[keep]
        return out

    def _memory(self, word: str) -> tuple[dict[str, bytes], str]:
        """Where the ids of a word are kept, and under which name: each is held once, also if it is all between two blanks."""
        return (self.between, word[1:]) if word[0] == " " and word[1:2].strip() else (self.words, word)

    def _learn_words(self, words: list[str]) -> None:
        """Encode words not met before: guess, test all neighbours at once, merge only what fails."""
        raw = [w.encode() for w in words]
        guesses = [self._speculate(w) for w in raw]
        pairs = {p for g in guesses for p in zip(g, g[1:], strict=False)}
        new = [p for p in pairs if p not in self.apart]
        if new:
            left, right = np.array(new, dtype=np.int64).T
            self.apart.update(zip(new, self.stay_apart(left, right).tolist(), strict=True))
        apart = self.apart
        failed = [i for i, g in enumerate(guesses) if not all([apart[p] for p in zip(g, g[1:], strict=False)])]
        for i, exact in zip(failed, self._merge([raw[i] for i in failed]), strict=True):
            guesses[i] = exact
        for word, guess in zip(words, guesses, strict=True):
            memory, name = self._memory(word)
            memory[name] = array("i", guess).tobytes()

    def _in_words(self, found: list[list[str]]) -> list[bytes]:
        """The ids of each list of words."""
        places = {word: self._memory(word) for word in set().union(*found)}
        new = [word for word, (memory, name) in places.items() if name not in memory]
        if new:
            self._learn_words(new)
        ids = {word: memory[name] for word, (memory, name) in places.items()}
        for word in new:
            if len(word) > LONGEST:
                memory, name = places[word]
                del memory[name]
        return [b"".join(map(ids.__getitem__, words)) for words in found]

    def _whole(self, text: str) -> bytes:
        """The ids of a text of any kind."""
        pieces = self.split_special(text)
        plain = self._in_words([self.find_words(piece) for piece in pieces[::2]])
        special = [array("i", [self.special[piece]]).tobytes() for piece in pieces[1::2]]
        return b"".join(chain.from_iterable(zip_longest(plain, special, fillvalue=b"")))

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The token ids of all texts in one array, and where each text's begin.

        A blank belongs to the word after it.  So a text is cut at its blanks
        and each piece looked up, except where white space meets white space or
        a special token occurs; such a text is cut by the full pattern.
        """
        for memory in (self.words, self.between, self.apart):
            if len(memory) > REMEMBERED:
                memory.clear()
        split = [t.split(" ") for t in texts]
        new = [p for p in set().union(*split).difference(self.between) if p and not p[0].isspace() and not p[-1].isspace()]
        self.between.update(zip(new, self._in_words([self.find_words(f" {p}") for p in new]), strict=True))
        get = self.between.__getitem__
        out = []
        for text, pieces in zip(texts, split, strict=True):
            try:
                if any(name in text for name in self.special):
                    raise KeyError
                rest = b"".join(map(get, pieces[1:]))
                first = pieces[0]
                out.append(self._whole(first) + rest if not first[-1:].isspace() else self._whole(text))
            except KeyError:
                out.append(self._whole(text))
        for piece in new:
            if len(piece) > LONGEST:
                del self.between[piece]
        bounds = np.concatenate(([0], np.cumsum([len(x) // 4 for x in out], dtype=np.int64)))
        return np.frombuffer(b"".join(out), dtype=np.int32), bounds

    def decode(self, ids: np.ndarray) -> str:
        return self.token_bytes.join(ids)[0].decode("utf-8", errors="replace")


class _Joined:
    """Byte strings by number, laid end to end so that any sequence of them is one array operation."""

    def __init__(self, items: list[bytes]):
        self.data = np.frombuffer(b"".join(items), dtype=np.uint8)
        self.lengths = np.array([len(x) for x in items], dtype=np.int64)
        self.starts = np.cumsum(self.lengths) - self.lengths

    def join(self, numbers: np.ndarray) -> tuple[bytes, np.ndarray]:
        """The joined strings, and where each begins and the last ends."""
        lengths = self.lengths[numbers]
        bounds = np.concatenate(([0], np.cumsum(lengths)))
        at = np.repeat(self.starts[numbers] - bounds[:-1], lengths)
        at += np.arange(len(at))
        return self.data[at].tobytes(), bounds


_READY: dict[bytes, Encoder] = {}


def _ready_encoder(vocabulary: Vocabulary) -> Encoder:
    """The encoder that this worker process used last, with the words it knows, if the vocabulary is the same."""
    key = hashlib.sha256(vocabulary.merges.tobytes() + b"".join(vocabulary.tokens)).digest()
    if key not in _READY:
        _READY.clear()
        _READY[key] = Encoder(vocabulary)
    return _READY[key]


def _groups(texts: pa.Array) -> Iterator[tuple[int, list[str]]]:
    """Runs of texts of bounded total length, with the place of the first."""
    for chunk in chunks(texts, BATCH_BYTES):
        yield chunk.first, texts.slice(chunk.first, chunk.texts).fill_null("").to_pylist()


def tokenize(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Replace ``text`` by its token ids, ``ids``, and by ``restored``: whether decoding them gives the text back."""

    def ids(encoder: Encoder, texts: list[str]) -> list[pa.Array]:
        flat, bounds = encoder.encode(texts)
        restored = [encoder.decode(flat[a:b]) == text for text, (a, b) in zip(texts, pairwise(bounds), strict=True)]
        return [pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(flat)), pa.array(restored)]

    return _with_encoder(documents, vocabulary, "ids array<int>, restored boolean", ids)


def round_trip(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Replace ``text`` by ``n_tokens`` and digests of its ids (decimal, joined by commas) and of the text decoded from them."""

    def digests(encoder: Encoder, texts: list[str]) -> list[pa.Array]:
        ids, bounds = encoder.encode(texts)
        decimal, at = encoder.decimals.join(ids)
        numbers = [decimal[a : max(a, b - 1)] for a, b in pairwise(at[bounds].tolist())]
        joined, at = encoder.token_bytes.join(ids)
        decoded = [joined[a:b].decode("utf-8", errors="replace").encode() for a, b in pairwise(at[bounds].tolist())]
        return [
            pa.array(np.diff(bounds)),
            *(pa.array([hashlib.sha256(x).hexdigest() for x in column]) for column in (numbers, decoded)),
        ]

    return _with_encoder(documents, vocabulary, "n_tokens long, ids_sha256 string, decoded_sha256 string", digests)


def _with_encoder(
    documents: DataFrame, vocabulary: Vocabulary, added: str, compute: Callable[[Encoder, list[str]], list[pa.Array]]
) -> DataFrame:
    kept, schema = with_added(documents, added)
    shared = documents.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _ready_encoder(shared.value)
        for batch in batches:
            others = batch.select(kept)
            for start, texts in _groups(batch.column("text")):
                columns = others.slice(start, len(texts)).columns + compute(encoder, texts)
                yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    return documents.select(*kept, "text").mapInArrow(run, schema)
