"""Word and shingle hashes of whole Arrow batches of text.

Words are runs of bytes other than the six ASCII white-space characters, with
A-Z lower-cased.  UTF-8 never uses those bytes inside a longer character, so
the work runs on the bytes of a batch at once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text hashed at a time; a longer document is hashed alone.
SLICE_BYTES = 2_000_000
SHINGLE_WORDS = 5

_WORD_BYTE = np.ones(256, bool)
_WORD_BYTE[[0x20, *range(0x09, 0x0E)]] = False
_CODE = np.random.default_rng(7).integers(1, 2**63, 256, np.uint64) | np.uint64(1)
_CODE[65:91] = _CODE[97:123]
_BASE = 0x9E3779B97F4A7C15
_PLACE = np.random.default_rng(11).integers(1, 2**63, SHINGLE_WORDS, np.uint64) * np.uint64(2) + np.uint64(1)


def mix(x: np.ndarray) -> np.ndarray:
    """A 64-bit finaliser: every input bit reaches every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of ``texts`` with about ``limit`` bytes each, at least one row."""
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)
    start, held = 0, 0
    for row, size in enumerate(sizes):
        if held and held + size > limit:
            yield start, row
            start, held = row, 0
        held += int(size)
    if start < len(sizes):
        yield start, len(sizes)


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of ``texts`` (null: empty) and where each row starts; one more offset ends the last."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def word_bounds(inside: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each run of bytes marked ``inside`` begins and ends; no run crosses the start of a row."""
    n = len(inside)
    before, after = np.zeros(n, bool), np.zeros(n, bool)
    before[1:], after[:-1] = inside[:-1], inside[1:]
    before[offsets[:-1][offsets[:-1] < n]] = False
    after[offsets[1:][offsets[1:] > 0] - 1] = False
    return np.flatnonzero(inside & ~before), np.flatnonzero(inside & ~after) + 1


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span of bytes, the same for A-Z and a-z."""
    n = len(data)
    # Sums of code * base^position; dividing by base^start makes them independent of the position.
    powers = np.full(n + 1, _BASE, np.uint64)
    powers[0] = 1
    np.multiply.accumulate(powers, out=powers)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(_CODE[data] * powers[:n], out=sums[1:])
    powers[1:] = pow(_BASE, -1, 2**64)
    np.multiply.accumulate(powers, out=powers)
    return mix((sums[ends] - sums[starts]) * powers[starts])


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every word in order, and the first word's position for each row."""
    data, offsets = utf8(texts)
    starts, ends = word_bounds(_WORD_BYTE[data], offsets)
    return span_hashes(data, starts, ends), np.searchsorted(starts, offsets)


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """For each row the sorted hashes of its distinct runs of five words.

    A text of one to four words has one shingle, the whole sequence; a null or
    wordless text has none.
    """
    for begin, end in slices(texts):
        words, first = word_hashes(texts.slice(begin, end - begin))
        padded = np.concatenate([words, np.zeros(SHINGLE_WORDS, np.uint64)])
        whole = sum(padded[k:k + len(words)] * _PLACE[k] for k in range(SHINGLE_WORDS))
        whole = mix(whole) if len(words) else words
        for a, b in zip(first[:-1].tolist(), first[1:].tolist(), strict=True):
            if b - a >= SHINGLE_WORDS:
                yield np.unique(whole[a:b - SHINGLE_WORDS + 1])
            elif b > a:
                yield mix((words[a:b] * _PLACE[:b - a]).sum(keepdims=True) + np.uint64(b - a))
            else:
                yield words[:0]
