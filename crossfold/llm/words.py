"""Hashes of words and word shingles for a batch of texts, computed on whole byte buffers.

A word is a run of bytes other than space and the control characters 0x09 to 0x0D; the letters
A to Z count as a to z. All hashes are 64 bits wide and the same on every machine."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SHINGLE_WORDS = 5
_BLOCK = 1 << 19
_SPACE = np.zeros(256, bool)
_SPACE[[32, *range(9, 14)]] = True
_LOWER = np.arange(1, 257, dtype=np.uint64)
_LOWER[65:91] += np.uint64(32)
_EXACT = np.arange(1, 257, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15


def mix(x: np.ndarray) -> np.ndarray:
    """A one-to-one scrambling of 64-bit values."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xC2B2AE3D27D4EB4F)
    return x ^ (x >> np.uint64(29))


def _powers_of(base: int, n: int) -> np.ndarray:
    """The first ``n`` powers of ``base`` modulo 2**64."""
    return np.cumprod(np.full(n, base, np.uint64)) * np.uint64(pow(base, -1, 1 << 64))


#: Spans are hashed in stretches of this many bytes, so tables and sums have a fixed size.
_POWERS = _powers_of(_BASE, _BLOCK + 1)
_BACK = _powers_of(pow(_BASE, -1, 1 << 64), _BLOCK + 1)


def _sums(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, letters: np.ndarray) -> np.ndarray:
    """For spans of at most ``_BLOCK`` bytes of data: their bytes times the powers of the base."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(letters[data] * _POWERS[: len(data)], out=sums[1:])
    return (sums[ends] - sums[starts]) * _BACK[starts]


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, fold: bool = False) -> np.ndarray:
    """A hash of ``data[start:end]`` for each span of a byte buffer; equal bytes, equal hash. Spans are
    in order and don't overlap. ``fold`` ignores the case of A to Z."""
    letters, out, first = _LOWER if fold else _EXACT, np.zeros(len(starts), np.uint64), 0
    while first < len(starts):
        at = int(starts[first])
        last = int(np.searchsorted(ends, at + _BLOCK, "right"))
        if last > first:
            part = slice(first, last)
            out[part] = _sums(data[at : int(ends[last - 1])], starts[part] - at, ends[part] - at, letters)
        else:  # one span longer than a block
            last, end = first + 1, int(ends[first])
            for begin in range(at, end, _BLOCK):
                part = data[begin : min(end, begin + _BLOCK)]
                factor = pow(_BASE, begin - at, 1 << 64)
                out[first : last] += _sums(part, np.array([0]), np.array([len(part)]), letters) * np.uint64(factor)
        first = last
    return mix(out)


def blocks(texts: pa.Array, most: int = _BLOCK) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """``texts`` in runs of about ``most`` bytes: first and last index, the bytes with one line
    feed after each text, and where each text starts. A null text is empty."""
    rows = texts.cast(pa.binary()) if not pa.types.is_large_string(texts.type) else texts.cast(pa.large_binary())
    sizes = np.asarray(pc.fill_null(pc.binary_length(rows), 0), np.int64)
    total, first = np.cumsum(sizes + 1), 0
    while first < len(rows):
        done = total[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(total, done + most, "right")))
        part = b"\n".join(x or b"" for x in rows.slice(first, last - first).to_pylist()) + b"\n"
        starts = np.concatenate([[0], total[first:last] - done]).astype(np.int64)
        yield first, last, np.frombuffer(part, np.uint8), starts
        first = last


def word_hashes(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """For one block: the hash, start and end of every word, and the number of words before
    each text (one more entry than texts)."""
    space = _SPACE[data]
    turns = np.flatnonzero(np.diff(space, prepend=True))
    begin, end = turns[::2], turns[1::2]
    return span_hashes(data, begin, end, fold=True), begin, end, np.searchsorted(begin, starts)


def shingles(words: np.ndarray, offsets: np.ndarray, width: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """A hash for every run of ``width`` words that lies in one text, and the number of runs
    before each text. A text of fewer words has one run of all its words; one without words
    has none."""
    n = len(words)
    whole = np.zeros(max(0, n - width + 1), np.uint64)
    for j, factor in enumerate(_POWERS[:width]):
        whole += words[j : n - width + 1 + j] * factor if len(whole) else whole
    counts = np.diff(offsets)
    runs = np.maximum(counts - width + 1, np.minimum(counts, 1))
    at = np.concatenate([[0], np.cumsum(runs)])
    source = np.arange(at[-1]) + np.repeat(offsets[:-1] - at[:-1], runs)
    short = np.flatnonzero((counts > 0) & (counts < width))
    out = np.zeros(at[-1], np.uint64)
    fits = source < len(whole)
    out[fits] = whole[source[fits]]
    for i in short:
        run = words[offsets[i] : offsets[i + 1]]
        out[at[i]] = (run * _POWERS[: len(run)]).sum(dtype=np.uint64) + np.uint64(len(run))
    return mix(out), at
