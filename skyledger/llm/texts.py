"""Texts of an Arrow batch as bytes and as hashed words, in bounded slices."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes of text that an operator works on at a time. One longer text makes a
# slice of its own.
SLICE_BYTES = 4 << 20

# Upper-case ASCII letters to lower case; every other byte stays.
LOWER_ASCII = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
# The same, with the six ASCII white-space characters turned into spaces.
LOWER_WORDS = bytes(32 if b == 32 or 9 <= b <= 13 else LOWER_ASCII[b] for b in range(256))

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
# One random-looking value per byte, so that short strings spread over 64 bits.
_BYTE_VALUES = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64)


def slices(batches: Iterable[pa.RecordBatch], text_column: int = 1,
           max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each slice holds at most ``max_bytes`` of text, or one row."""
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch.column(text_column)), 0)
        ends = np.cumsum(lengths.to_numpy(zero_copy_only=False).astype(np.int64))
        start = 0
        while start < batch.num_rows:
            before = int(ends[start - 1]) if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + max_bytes, "right")))
            yield batch.slice(start, stop - start)
            start = stop
    # Workers outlive their tasks; what they no longer need goes back.
    pa.default_memory_pool().release_unused()


def utf8_texts(column: pa.Array) -> list[bytes]:
    """The texts as UTF-8 bytes; null counts as empty."""
    return [text or b"" for text in column.cast(pa.large_binary()).to_pylist()]


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that near ones end far apart."""
    values = values ^ (values >> np.uint64(31))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    values = values ^ (values >> np.uint64(29))
    values = values * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(32))


_powers: dict[int, np.ndarray] = {}


def powers(base: int, count: int) -> np.ndarray:
    """base**0 .. base**(count - 1) modulo 2**64, kept for the next call."""
    have = _powers.get(base)
    if have is None or len(have) < count:
        size = max(count, 1 << 16)
        steps = np.full(size, base, dtype=np.uint64)
        steps[0] = 1
        have = np.multiply.accumulate(steps)
        if size <= 2 * SLICE_BYTES:
            _powers[base] = have
    return have[:count]


class PrefixHashes:
    """Polynomial hashes of all prefixes of a byte string, or of a row of word hashes.

    ``spans(starts, ends)`` gives the hash of each substring from two array
    reads; equal substrings have equal hashes wherever they stand.
    """

    def __init__(self, data: np.ndarray):
        self._sums = np.zeros(len(data) + 1, dtype=np.uint64)
        values = _BYTE_VALUES[data] if data.dtype == np.uint8 else data
        np.cumsum(values * powers(_BASE, len(data)), out=self._sums[1:])
        self._back = powers(_BASE_INVERSE, len(data) + 1)

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self._sums[ends] - self._sums[starts]) * self._back[starts]
                   + (ends - starts).astype(np.uint64))


# Words are hashed in blocks that fit a processor's cache.
_WORD_BLOCK = 1 << 18
# Longer words are hashed one by one.
_LONG_WORD = 64
# For n bytes, a mask of the n low bytes of a 64-bit value.
_LOW_BYTES = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def _eight_bytes(data: np.ndarray, places: np.ndarray) -> np.ndarray:
    """The eight bytes from each place on, where ``data`` holds eight bytes a value."""
    slots = places >> 3
    bits = ((places & 7) << 3).astype(np.uint64)
    return data[slots] >> bits | data[slots + 1] << (np.uint64(63) - bits) << np.uint64(1)


def _block_hashes(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    padded = text + b" " * (16 + -len(text) % 8)
    data = np.frombuffer(padded, "<u8")
    space = np.ones(len(text) + 2, dtype=bool)
    np.equal(np.frombuffer(text, np.uint8), 32, out=space[1:-1])
    edges = np.flatnonzero(space[1:] != space[:-1])
    starts, lengths = edges[::2], edges[1::2] - edges[::2]
    hashes = mix(lengths.astype(np.uint64) * np.uint64(_BASE)
                 ^ _eight_bytes(data, starts) & _LOW_BYTES[np.minimum(lengths, 8)])
    for done in range(8, _LONG_WORD, 8):
        rest = np.flatnonzero((lengths > done) & (lengths <= _LONG_WORD))
        if not len(rest):
            break
        hashes[rest] = mix(hashes[rest] * np.uint64(_BASE) + (
            _eight_bytes(data, starts[rest] + done) & _LOW_BYTES[np.minimum(lengths[rest] - done, 8)]))
    for i in np.flatnonzero(lengths > _LONG_WORD):
        word = text[starts[i]:starts[i] + lengths[i]]
        hashes[i] = int.from_bytes(hashlib.blake2b(word, digest_size=8).digest(), "little")
    return hashes, starts


def word_hashes(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the space-separated words of ``text``, in order, and where each starts."""
    hashes, places = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    start = 0
    while start < len(text):
        stop = len(text)
        if stop - start > _WORD_BLOCK:
            stop = text.rfind(b" ", start, start + _WORD_BLOCK)
            if stop <= start:
                stop = text.find(b" ", start + _WORD_BLOCK)
                stop = len(text) if stop < 0 else stop
        found, at = _block_hashes(text[start:stop])
        hashes.append(found)
        places.append(at + start)
        start = stop
    return np.concatenate(hashes), np.concatenate(places)
