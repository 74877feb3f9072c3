"""Texts as sequences of stretches that can be tokenized one by one.

A text can be cut before a lone space that a character other than white space follows: no tokenizer
used here joins anything across such a place. Words repeat, so a block of texts has few different
stretches, and each is tokenized once."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Bytes that may follow the space at a cut: no white space, and not the first byte of white space
#: outside ASCII (U+0085, U+00A0, U+1680, U+2000 and on, U+3000).
AFTER_CUT = np.arange(256) > 32
AFTER_CUT[[0xC2, 0xE1, 0xE2, 0xE3]] = False
_CUT = re.compile(rb"(?<! ) (?=[\x21-\xc1\xc3-\xe0\xe4-\xff])")


@dataclass
class Block:
    """Some texts, or parts of long ones, in order. ``rows`` numbers each part's text and ``last``
    tells whether it ends there. Part i has the stretches ``which[at[i]:at[i + 1]]``, which are
    places in ``different``."""

    rows: list[int]
    last: list[bool]
    at: np.ndarray
    which: np.ndarray
    different: pa.BinaryArray


def from_offsets(data: bytes | np.ndarray | pa.Buffer, offsets: np.ndarray) -> pa.BinaryArray:
    """The stretches of ``data`` between ``offsets``."""
    buffers = [None, pa.py_buffer(np.ascontiguousarray(offsets, np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def contents(values: pa.BinaryArray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all ``values`` in a row, and where each starts (one more entry than values)."""
    offsets = np.frombuffer(values.buffers()[1], np.int32)[values.offset : values.offset + len(values) + 1]
    held = values.buffers()[2]
    data = np.frombuffer(held, np.uint8) if held is not None else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def sums(values: np.ndarray, at: np.ndarray) -> np.ndarray:
    """The sum of ``values[at[i]:at[i + 1]]`` for each i."""
    total = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
    return total[at[1:]] - total[at[:-1]]


def _parts(texts: pa.Array, most: int, prefix: bytes) -> Iterator[tuple[int, bytes, bool]]:
    for row, text in enumerate(texts):
        value = prefix + (b"" if not text.is_valid else memoryview(text.as_buffer()))
        start = 0
        while len(value) - start > most and (cut := _CUT.search(value, start + most)):
            yield row, value[start : cut.start()], False
            start = cut.start()
        yield row, value[start:] if start else value, True


def _block(parts: list[tuple[int, bytes, bool]]) -> Block:
    rows, values, last = zip(*parts)
    data = np.frombuffer(b"".join(values), np.uint8)
    starts = np.concatenate([[0], np.cumsum([len(v) for v in values])])
    cuts = np.flatnonzero((data[1:-1] == 32) & (data[:-2] != 32) & AFTER_CUT[data[2:]]) + 1
    cuts = cuts[~np.isin(cuts + 1, starts)]  # a space that ends a part belongs to what is before it
    begin = np.unique(np.concatenate([starts, cuts]))  # the last entry is the end
    coded = from_offsets(data, begin).dictionary_encode()
    which = coded.indices.to_numpy(zero_copy_only=False)
    return Block(list(rows), list(last), np.searchsorted(begin, starts), which, coded.dictionary)


def stretch_blocks(texts: pa.Array, most: int = 1 << 20, prefix: bytes = b"", whole: bool = False) -> Iterator[Block]:
    """``texts`` in blocks of about ``most`` bytes, each text after ``prefix``; a null text is empty.

    A longer text goes on in further blocks, so that memory stays near that size. With ``whole``,
    every text lies in one block."""
    held, size = [], 0
    for part in _parts(texts.cast(pa.large_binary()), most if not whole else 1 << 62, prefix):
        held.append(part)
        size += len(part[1])
        if size >= most:
            yield _block(held)
            held, size = [], 0
    if held:
        yield _block(held)
