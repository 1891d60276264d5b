"""Vectorised word and shingle hashing over Arrow string columns.

Operators that look at every word of every text share these helpers. They work
on the UTF-8 bytes of a slice of an Arrow batch with numpy, so the cost is a few
nanoseconds per byte and the memory is bounded by :data:`SLICE_BYTES` (or by
the longest single text, if that is longer).
"""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache, wraps

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

#: Texts are processed in slices of about this many bytes.
SLICE_BYTES = 1 << 18

_BASE = np.uint64(0x9E3779B97F4A7C15)


def lean(run: Callable[[Iterator], Iterator]) -> Callable[[Iterator], Iterator]:
    """``run``, a task over Arrow batches, made to give back its memory when it ends.

    Spark keeps Python workers for later tasks. Without this, each would hold on to
    the most memory that any of its tasks needed, even when that is free.
    """

    @wraps(run)
    def task(batches: Iterator) -> Iterator:
        yield from run(batches)
        pa.default_memory_pool().release_unused()
        trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only glibc has it
        if trim:
            trim(0)

    return task


def unused(table: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``table`` has it."""
    taken = {c.lower() for c in table.columns}
    while name.lower() in taken:
        name += "_"
    return name


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers (a bijection), so that nearby inputs spread out."""
    x = values.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def byte_set(spans: str) -> np.ndarray:
    """Lookup table of the bytes in ``spans``, hexadecimal ranges like ``"20 09-0D"``."""
    table = np.zeros(256, dtype=bool)
    for span in spans.split():
        low, _, high = span.partition("-")
        table[int(low, 16) : int(high or low, 16) + 1] = True
    return table


#: Bytes of words delimited by white space: everything but space, \t \n \v \f \r.
SPACED = ~byte_set("20 09-0D")

_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[ord("A") : ord("Z") + 1] += 32
#: A number for each byte value: as it is, and with A-Z as a-z. None is 0, so that length counts.
_CODES = np.arange(1, 257, dtype=np.uint64), _FOLD.astype(np.uint64) + np.uint64(1)

#: Spans are hashed as polynomials modulo this prime. Modulo a power of two, unlike
#: words exist that collide whatever the base is.
_PRIME = np.uint64((1 << 61) - 1)
_FACTOR = 0x1B873593CC9E2D51 % ((1 << 61) - 1)
_LOW_30, _LOW_31 = np.uint64((1 << 30) - 1), np.uint64((1 << 31) - 1)
#: Bytes that are summed up before a sum is reduced.
_PART = 1 << 23


def _reduced(values: np.ndarray) -> np.ndarray:
    """``values`` modulo the prime."""
    values = (values & _PRIME) + (values >> np.uint64(61))
    return np.where(values >= _PRIME, values - _PRIME, values)


def _shifted(values: np.ndarray) -> np.ndarray:
    """``values``, below the prime, times 2**31: a rotation of their 61 bits."""
    return ((values & _LOW_30) << np.uint64(31)) + (values >> np.uint64(30))


def _product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Products modulo the prime of numbers below it, from halves of 30 and 31 bits."""
    (ah, al), (bh, bl) = ((x >> np.uint64(31), x & _LOW_31) for x in (a, b))
    return _reduced(np.uint64(2) * ah * bh + _shifted(_reduced(ah * bl + al * bh)) + _reduced(al * bl))


_powers: dict[int, np.ndarray] = {}


def _power(base: int, n: int) -> np.ndarray:
    """Powers 0 to n - 1 of ``base`` modulo the prime, or more."""
    table = _powers.get(base)
    if table is None or len(table) < n:
        size, table = max(n, SLICE_BYTES + 1), np.ones(1, dtype=np.uint64)
        while len(table) < size:
            step = np.uint64(pow(base, len(table), int(_PRIME)))
            table = np.concatenate([table, _product(table[: size - len(table)], step)])
        if n <= 4 * SLICE_BYTES:
            _powers[base] = table
    return table


def prefix_hash(data: np.ndarray, fold_case: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Running sums off which :func:`span_hash` reads any span's hash, with A-Z as a-z if ``fold_case``."""
    codes, up = _CODES[int(fold_case)][data], _power(_FACTOR, len(data))[: len(data)]
    sums = np.zeros((2, len(data) + 1), dtype=np.uint64)
    np.cumsum(codes * (up >> np.uint64(31)), out=sums[0, 1:])
    np.cumsum(codes * (up & _LOW_31), out=sums[1, 1:])
    return sums[0], sums[1]


def span_hash(sums: tuple[np.ndarray, np.ndarray], starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of ``data[start:end]``, equal for equal substrings."""
    high, low = sums
    total, at = np.zeros(len(starts), dtype=np.uint64), starts
    while True:
        stop = np.minimum(at + _PART, ends)
        total = _reduced(total + _shifted(_reduced(high[stop] - high[at])) + _reduced(low[stop] - low[at]))
        if (stop == ends).all():
            break
        at = stop
    down = _power(pow(_FACTOR, -1, int(_PRIME)), len(high))
    return mix(_product(total, down[starts]))


@lru_cache(maxsize=1)
def _rolling_codes() -> np.ndarray:
    return mix(np.arange(1, 257, dtype=np.uint64) * _BASE)


def rolling_hash(data: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all substrings of ``size`` bytes, for choosing among them.

    Only the upper 32 bits are well mixed, and unlike strings may collide.
    """
    if len(data) < size:
        return np.zeros(0, dtype=np.uint64)
    codes = _rolling_codes()[data]
    # Doubling: the hash of 2k bytes follows from those of its halves.
    rolled, done, width = codes, None, 1
    while True:
        if size & width:
            done = (rolled, width) if done is None else (done[0][: len(rolled) - done[1]] * np.uint64(pow(int(_BASE), width, 1 << 64)) + rolled[done[1] :], done[1] + width)
        if 2 * width > size:
            break
        rolled = rolled[:-width] * np.uint64(pow(int(_BASE), width, 1 << 64)) + rolled[width:]
        width *= 2
    rolled = done[0][: len(data) - size + 1]
    rolled = rolled ^ (rolled >> np.uint64(32))
    rolled *= _BASE
    return rolled


@dataclass
class Words:
    """The words of some consecutive texts.

    ``data`` holds the texts' bytes end to end, ``offsets`` their bounds in it;
    ``starts`` and ``ends`` are the words' bounds, and the words of text ``i``
    are those numbered ``first[i]`` to ``first[i + 1]``.
    """

    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    def hashes(self, fold_case: bool = False) -> np.ndarray:
        return span_hash(prefix_hash(self.data, fold_case), self.starts, self.ends)


def slices(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a string column into slices: (first row, bytes, offsets). Null is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null("")
    column = column.cast(pa.large_string())
    n = len(column)
    if not n:
        return
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset : column.offset + n + 1]
    raw = column.buffers()[2]
    data = np.frombuffer(raw, dtype=np.uint8) if raw is not None else np.zeros(0, np.uint8)
    row = 0
    while row < n:
        end = int(np.searchsorted(offsets, offsets[row] + SLICE_BYTES, side="right")) - 1
        end = min(max(end, row + 1), n)
        yield row, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


def words(data: np.ndarray, offsets: np.ndarray, members: np.ndarray = SPACED) -> Words:
    """Find the runs of ``members`` bytes; no word crosses the end of a text."""
    inside = np.zeros(len(data) + 1, dtype=bool)
    inside[:-1] = members[data]
    after = np.zeros(len(data) + 1, dtype=bool)
    after[1:] = inside[:-1]
    edge = inside != after
    bounds = offsets[(offsets > 0) & (offsets < len(data))]
    cut = np.zeros(len(data) + 1, dtype=bool)
    cut[bounds] = True
    starts = np.flatnonzero(inside & (edge | cut))
    ends = np.flatnonzero(after & (edge | cut))
    return Words(data, offsets, starts, ends, np.searchsorted(starts, offsets))


def shingles(word_hashes: np.ndarray, size: int) -> np.ndarray:
    """Order-sensitive hashes of all runs of ``size`` consecutive words."""
    n = len(word_hashes) - size + 1
    if n <= 0:
        return np.zeros(0, dtype=np.uint64)
    total = np.zeros(n, dtype=np.uint64)
    for k in range(size):
        total = total * _BASE + word_hashes[k : k + n]
    return mix(total)
