"""Words, lines and characters of many texts at once, on Arrow's own bytes.

A chunk is a run of whole texts of an Arrow column.  Its UTF-8 bytes lie in one
array, so that a step such as hashing every word is a few array operations and
costs no Python work per word.  Words are runs of anything but a blank and the
control characters 9 to 13.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

#: Bytes of text per chunk, to bound the size of the temporary arrays; a longer text is a chunk of its own.
CHUNK_BYTES = 1 << 20

#: Spans are hashed as polynomials modulo two primes.  A power of two as modulus would give some texts equal hashes in any base.
_PRIMES_AND_BASES = ((4294967291, 2654435769), (4294967279, 1779033703))
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32


def mix(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    out = values + np.uint64((seed * 0xD1342543DE82EF95 + 0x9E3779B97F4A7C15) % (1 << 64))
    out ^= out >> np.uint64(30)
    out *= np.uint64(0xBF58476D1CE4E5B9)
    out ^= out >> np.uint64(27)
    out *= np.uint64(0x94D049BB133111EB)
    out ^= out >> np.uint64(31)
    return out


@lru_cache(maxsize=8)
def _powers(base: int, prime: int, length: int) -> np.ndarray:
    """The first powers of ``base``, found by doubling their number."""
    out = np.ones(length, dtype=np.uint64)
    done = 1
    while done < length:
        more = min(done, length - done)
        out[done : done + more] = out[:more] * np.uint64(pow(base, done, prime)) % np.uint64(prime)
        done += more
    return out


@dataclass
class Chunk:
    """``data`` holds the bytes of ``len(bounds) - 1`` texts; text i is ``data[bounds[i]:bounds[i + 1]]``."""

    first: int
    data: np.ndarray
    bounds: np.ndarray

    @property
    def texts(self) -> int:
        return len(self.bounds) - 1

    def lowered(self) -> Chunk:
        """The same texts with A to Z in lower case."""
        return Chunk(self.first, _LOWER[self.data], self.bounds)

    def total(self, flags: np.ndarray) -> np.ndarray:
        """Per text, the number of flagged bytes."""
        running = np.concatenate(([0], np.cumsum(flags, dtype=np.int64)))
        return running[self.bounds[1:]] - running[self.bounds[:-1]]

    def words(self) -> tuple[np.ndarray, np.ndarray]:
        """Start and end of every word."""
        return self._runs(~_SPACE[self.data])

    def lines(self) -> tuple[np.ndarray, np.ndarray]:
        r"""Start and end of every non-empty run between ``\n``."""
        return self._runs(self.data != 10)

    def _runs(self, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        begins, ends = inside.copy(), inside.copy()
        begins[1:] &= ~inside[:-1]
        ends[:-1] &= ~inside[1:]
        filled = self.bounds[:-1] < self.bounds[1:]
        at, last = self.bounds[:-1][filled], self.bounds[1:][filled] - 1
        begins[at], ends[last] = inside[at], inside[last]
        return np.flatnonzero(begins), np.flatnonzero(ends) + 1

    def owners(self, starts: np.ndarray) -> np.ndarray:
        """Per text, where its items begin among ``starts``, and the end of the last."""
        return np.searchsorted(starts, self.bounds)

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """A 64-bit hash of each span, equal for equal bytes wherever they stand."""
        size = max(CHUNK_BYTES, 1 << int(len(self.data)).bit_length())
        values = self.data.astype(np.uint64) + np.uint64(1)
        found = np.zeros(len(starts), dtype=np.uint64)
        for prime, base in _PRIMES_AND_BASES:
            terms = values * _powers(base, prime, size)[: len(values)]
            if len(values) > 1 << 23:  # terms take up to 40 bits, and so many of them would no longer fit
                terms %= np.uint64(prime)
            running = np.concatenate((np.zeros(1, dtype=np.uint64), np.cumsum(terms, dtype=np.uint64)))
            total = (running[ends] - running[starts]) % np.uint64(prime)
            back = _powers(pow(base, -1, prime), prime, size)[starts]
            found = found << np.uint64(32) | total * back % np.uint64(prime)
        return mix(found)


def chunks(column: pa.Array | pa.ChunkedArray, limit: int = CHUNK_BYTES) -> Iterator[Chunk]:
    """Cut a text column into chunks; a null text counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null("")
    wide = pa.types.is_large_string(column.type)
    _, offsets, data = column.buffers()
    if not len(column):
        return
    offsets = np.frombuffer(offsets, dtype=np.int64 if wide else np.int32)
    offsets = offsets[column.offset : column.offset + len(column) + 1].astype(np.int64)
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, dtype=np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, side="right")) - 1)
        yield Chunk(first, raw[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first])
        first = last


def runs_of(groups: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order by (group, value) and mark where a new pair begins; ``groups`` is already ascending."""
    order = np.lexsort((values, groups))
    g, v = groups[order], values[order]
    new = np.ones(len(order), dtype=bool)
    new[1:] = (g[1:] != g[:-1]) | (v[1:] != v[:-1])
    return order, new


def with_added(frame: DataFrame, added: str) -> tuple[list[str], T.StructType]:
    """The columns that stay when ``added`` ones take the place of ``text``, and the schema of both."""
    new = T.StructType.fromDDL(added)
    kept = [c for c in frame.columns if c != "text" and c not in new.names]
    return kept, T.StructType([frame.schema[c] for c in kept] + new.fields)


def map_texts(frame: DataFrame, compute: Callable[[Chunk], Sequence], added: str, keep_text: bool = False) -> DataFrame:
    """Replace column ``text`` by the columns ``added`` that ``compute`` returns for each chunk of texts.

    Other columns stay, but for those that have the name of an added one; with
    ``keep_text`` the text comes before the added ones.
    """
    kept, schema = with_added(frame, f"text string, {added}" if keep_text else added)
    frame = frame.select(*kept, "text")
    if keep_text:
        kept = [*kept, "text"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            others = batch.select(kept)
            for chunk in chunks(batch.column("text")):
                columns = others.slice(chunk.first, chunk.texts).columns + [
                    x if isinstance(x, pa.Array) else pa.array(x) for x in compute(chunk)
                ]
                yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    return frame.mapInArrow(run, schema)
