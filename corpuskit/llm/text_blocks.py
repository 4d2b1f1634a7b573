"""Whole batches of texts as byte arrays: splitting, hashing and counting without a loop per word.

A text column arrives from Spark as one Arrow buffer.  ``blocks`` cuts it into blocks of
bounded size (one longer text makes a block of its own), and ``word_hashes`` turns a block
into one 64-bit number per word.  Words are told apart by these numbers; two different words
among a billion share one with a chance of about 3 in 100.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 4 << 20

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
# Bytes that are hashed at once.  A word's hash doesn't depend on where it is cut.
SLICE = 1 << 18
_powers: list[np.ndarray] = []

WHITE_SPACE = np.zeros(256, bool)
WHITE_SPACE[[0x20, *range(0x09, 0x0E)]] = True
NOT_ALPHANUMERIC = np.ones(256, bool)
NOT_ALPHANUMERIC[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = False


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of each 64-bit number over all its bits (the Murmur3 finaliser)."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    x ^= x >> np.uint64(33)
    return x


_LOWER = np.arange(256)
_LOWER[0x41:0x5B] += 32
_BYTE_VALUES = mix(_LOWER.astype(np.uint64) + np.uint64(1))


def packed(values: np.ndarray) -> bytes:
    """First bytes of all values first, and so on: equal high bytes then compress well."""
    return values.view(np.uint8).reshape(len(values), values.itemsize).T.tobytes()


def unpacked(data: bytes, kind: type) -> np.ndarray:
    size = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(size, -1).T).view(kind).ravel()


def blocks(texts: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """``(first row, end row, bytes, offsets)`` for runs of rows; a null text is empty."""
    column = texts.combine_chunks() if isinstance(texts, pa.ChunkedArray) else texts
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset: column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    at = 0
    while at < len(column):
        end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + limit, "right")) - 1)
        yield at, end, data[offsets[at]: offsets[end]], offsets[at: end + 1] - offsets[at]
        at = end


def _power_tables() -> list[np.ndarray]:
    """The first ``SLICE`` powers of the base and of its inverse."""
    if not _powers:
        # Filled by the first use in each worker: a table filled before a job starts travels with its functions.
        _powers.extend(np.multiply.accumulate(np.concatenate([[np.uint64(1)], np.full(SLICE - 1, base)])) for base in (_BASE, _BASE_INVERSE))
    return _powers


def _sums_before(data: np.ndarray, places: np.ndarray) -> np.ndarray:
    """The sum of all byte values before each of the ascending places, each times the base to the power of its place."""
    power, out, carried, scale = _power_tables()[0], np.zeros(len(places), np.uint64), 0, 1
    for at in range(0, len(data), SLICE):
        part = data[at: at + SLICE]
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[part] * power[:len(part)], out=sums[1:])
        first, end = np.searchsorted(places, at), np.searchsorted(places, at + len(part), "right")
        out[first:end] = sums[places[first:end] - at] * np.uint64(scale) + np.uint64(carried)
        carried = (carried + int(sums[-1]) * scale) % (1 << 64)
        scale = scale * pow(int(_BASE), SLICE, 1 << 64) % (1 << 64)
    return out


def word_spans(data: np.ndarray, offsets: np.ndarray, gap: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and for each text the number of its first word."""
    if not len(data):
        none = np.zeros(0, np.int64)
        return none, none, np.zeros(len(offsets), np.int64)
    out = gap[data]
    edge = np.empty(len(data) + 1, bool)
    edge[0] = True
    edge[1:] = out
    edge[offsets] = True
    starts = np.flatnonzero(edge[:-1] & ~out)
    edge[:-1] = out
    edge[offsets] = True
    ends = np.flatnonzero(edge[1:] & ~out) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def word_hashes(data: np.ndarray, offsets: np.ndarray, gap: np.ndarray = WHITE_SPACE) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash per word, A-Z read as a-z, and for each text the number of its first word."""
    starts, ends, first = word_spans(data, offsets, gap)
    if not len(starts):
        return np.zeros(0, np.uint64), first
    # The inverse power of a place, from that of its slice and that of its place inside.
    slices = np.full(len(data) // SLICE + 1, np.uint64(pow(int(_BASE_INVERSE), SLICE, 1 << 64)))
    slices[0] = 1
    inverse = np.multiply.accumulate(slices)[starts // SLICE] * _power_tables()[1][starts % SLICE]
    return mix((_sums_before(data, ends) - _sums_before(data, starts)) * inverse), first


def shingle_hashes(words: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """A hash for every run of ``size`` words of one text, and the number of each text's first run.

    A text with fewer words, but not none, has one run of all its words.
    """
    counts = np.diff(first)
    runs = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    begin = np.concatenate([[0], np.cumsum(runs)])
    at = np.arange(begin[-1]) + np.repeat(first[:-1] - begin[:-1], runs)
    padded = np.concatenate([words, np.zeros(size, np.uint64)])
    left = np.repeat(np.minimum(counts, size), runs)
    out = left.astype(np.uint64)
    for k in range(size):
        out = out * _BASE + np.where(k < left, padded[at + k], np.uint64(0))
    return mix(out), begin
