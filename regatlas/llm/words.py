"""Vectorised words of text columns: hashes of words and of word shingles, without a Python loop per word."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator
from functools import wraps

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 2 << 20  # text handled at once; the arrays below take about 40 bytes per text byte
WHITE_SPACE = b" \t\n\x0b\x0c\r"
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_BYTE_VALUES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BYTE_VALUES[0] = 0


def folding(word_bytes: bytes, lower: bool) -> np.ndarray:
    """A table from byte to folded byte, 0 for bytes that separate words; A-Z become a-z if ``lower``."""
    table = np.zeros(256, np.uint8)
    index = np.frombuffer(word_bytes, np.uint8)
    table[index] = index
    if lower:
        table[65:91] = np.where(table[65:91] > 0, table[65:91] + 32, 0)
    return table


#: Words are runs of anything but ASCII white space; byte 0 counts as byte 1.
SPACED = folding(bytes(b for b in range(256) if b not in WHITE_SPACE), lower=False)
SPACED[0] = 1
SPACED_LOWER = folding(bytes(b for b in range(1, 256) if b not in WHITE_SPACE), lower=True)
SPACED_LOWER[0] = 1
#: Words are runs of letters and digits, with every byte of a non-ASCII character taken as a letter.
LETTERS_LOWER = folding(bytes(b for b in range(256) if b > 127 or chr(b).isalnum()), lower=True)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that all bits depend on all bits."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(32))


def release_memory() -> None:
    """Give freed memory back to the system; Spark keeps a Python worker alive for later tasks, of other jobs too."""
    _tables.update(up=np.zeros(0, np.uint64), down=np.zeros(0, np.uint64))
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # glibc only
    if trim:
        trim(0)


def releasing(task: Callable) -> Callable:
    """A task function that gives its memory back when it ends."""
    @wraps(task)
    def run(*args, **kwargs) -> Iterator[pa.RecordBatch]:
        yield from task(*args, **kwargs)
        release_memory()

    return run


def chunks(batches: Iterator[pa.RecordBatch], column: str = "text",
           max_bytes: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of the batches that hold at most ``max_bytes`` of text each, or a single longer text."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        total = np.cumsum(sizes, dtype=np.int64)
        first = 0
        while first < len(sizes):
            done = total[first] - sizes[first]
            last = max(first + 1, int(np.searchsorted(total, done + max_bytes, side="right")))
            yield batch.slice(first, last - first)
            first = last
    release_memory()


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All UTF-8 bytes of a text column in a row, and where each text starts (one offset more than texts)."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    joined = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return joined[offsets[0]:offsets[-1]], offsets - offsets[0]


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    if n:
        out[0] = 1
    return np.multiply.accumulate(out)


_tables: dict[str, np.ndarray] = {"up": np.zeros(0, np.uint64), "down": np.zeros(0, np.uint64)}


def hash_runs(codes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """64-bit hashes of the runs of folded bytes that begin at ``starts``; zeros don't count.

    A run's hash is a polynomial in its bytes; the powers run on over all of
    them and each run's sum is divided by the power at its start.
    """
    if not len(starts):
        return np.zeros(0, np.uint64)
    if len(_tables["up"]) < len(codes):
        size = max(len(codes), CHUNK_BYTES)
        _tables.update(up=_powers(_BASE, size), down=_powers(_INVERSE, size))
    sums = np.add.reduceat(_BYTE_VALUES[codes] * _tables["up"][:len(codes)], starts)
    hashes = mix(sums * _tables["down"][starts])
    if len(codes) > 4 * CHUNK_BYTES:  # a very long text: don't keep its tables
        _tables.update(up=np.zeros(0, np.uint64), down=np.zeros(0, np.uint64))
    return hashes


def word_hashes(texts: pa.Array, table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all words in a row, and per text where its words start (one offset more than texts)."""
    data, offsets = text_bytes(texts)
    codes = table[data]
    inside = codes != 0
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    first = offsets[:-1][offsets[:-1] < len(data)]
    begins[first] = inside[first]
    starts = np.flatnonzero(begins)
    return hash_runs(codes, starts), np.searchsorted(starts, offsets)


def combine(hashes: np.ndarray, k: int) -> np.ndarray:
    """One hash for every run of ``k`` neighbouring words; shorter input gives nothing."""
    n = len(hashes) - k + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = hashes[:n] + np.uint64(k)
    for i in range(1, k):
        out = mix(out) * np.uint64(3) + hashes[i:i + n]
    return mix(out)


def shingle_sets(texts: pa.Array, k: int, table: np.ndarray) -> list[np.ndarray]:
    """Per text the sorted distinct hashes of its ``k``-word shingles.

    A text with fewer words has one shingle, all its words; one without words has none.
    """
    hashes, at = word_hashes(texts, table)
    runs = combine(hashes, k)
    out = []
    for begin, end in zip(at[:-1].tolist(), at[1:].tolist()):
        if end - begin >= k:
            out.append(np.unique(runs[begin:end - k + 1]))
        elif end > begin:
            out.append(combine(hashes[begin:end], end - begin))
        else:
            out.append(hashes[:0])
    return out
