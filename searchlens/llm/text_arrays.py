"""Whole Arrow batches of texts as numpy arrays of tokens, without a Python loop over words."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Texts are handled in groups of about this many bytes, so that the arrays stay in cache.
# A longer text forms a group of its own.
GROUP_BYTES = 1 << 20

SPACE, WORD, MARK = 0, 1, 2
# Class of each byte: ASCII white space, letters and digits (with every byte of a
# non-ASCII character), and ASCII punctuation.
BYTE_CLASS = np.full(256, MARK, np.uint8)
BYTE_CLASS[[0x20, *range(0x09, 0x0E)]] = SPACE
BYTE_CLASS[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = WORD

LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 0x20

_BASE = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xD6E8FEB86659FD93)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))


def text_groups(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (index of the first text, UTF-8 bytes, offsets) for groups of whole texts.

    NULL counts as an empty text.
    """
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if not len(texts):
        return
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(offsets, offsets[first] + GROUP_BYTES, side="right")) - 1
        last = min(max(last, first + 1), len(texts))
        yield first, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, so that low bits can serve as a bucket."""
    values = (values ^ (values >> np.uint64(32))) * _MIX
    return values ^ (values >> np.uint64(29))


def hashed_tokens(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of letters and digits, and runs of punctuation, of a group of texts.

    Returns the text index, a 64-bit hash and the start byte of every token, in order.
    Equal tokens have equal hashes wherever they stand.
    """
    kind = BYTE_CLASS[data]
    begins = np.empty(len(data), bool)
    if len(data):
        begins[0] = True
        np.not_equal(kind[1:], kind[:-1], out=begins[1:])
        inner = offsets[1:-1]
        begins[inner[inner < len(data)]] = True
    starts = np.flatnonzero(begins)
    ends = np.append(starts[1:], len(data))[:len(starts)]
    real = kind[starts] != SPACE
    starts, ends = starts[real], ends[real]
    powers = np.full(len(data) + 1, _BASE, np.uint64)
    powers[0] = 1
    powers = np.multiply.accumulate(powers)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers[:-1], out=sums[1:])
    inverses = np.full(len(data) + 1, _INVERSE, np.uint64)
    inverses[0] = 1
    inverses = np.multiply.accumulate(inverses)
    hashes = mixed((sums[ends] - sums[starts]) * inverses[starts])
    return np.searchsorted(offsets, starts, side="right") - 1, hashes, starts
