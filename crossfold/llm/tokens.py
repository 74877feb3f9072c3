"""Token ids of whole texts under a byte-level vocabulary, with every distinct piece of a batch
encoded once."""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken

from crossfold.llm.stretches import AFTER_CUT, contents, from_offsets, stretch_blocks

VOCABULARY = "byte_bpe_50k.json"
BLOCK_BYTES = 1 << 21
#: How byte-level vocabularies of this kind split a text before they merge bytes.
PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def vocabulary_path(folder: str | None = None) -> str:
    """The vocabulary file in ``folder``, which defaults to the folder that the environment
    variable TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY)


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in vocabularies of this kind."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in plain)}


class Encoder:
    """Encodes texts as the vocabulary file's own tokenizer does without special tokens added;
    a special token's string within a text gives its id."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        special = {x["content"]: x["id"] for x in content["added_tokens"]}
        letters = byte_letters()
        ranks = {bytes(letters[c] for c in word): i for word, i in content["model"]["vocab"].items() if word not in special}
        self.coding = tiktoken.Encoding("vocabulary", pat_str=PIECES, mergeable_ranks=ranks, special_tokens=special)
        self.special = set(special)
        self.size = self.coding.n_vocab
        self.lengths = np.zeros(self.size, np.int64)
        for word, i in [*ranks.items(), *((x.encode(), i) for x, i in special.items())]:
            self.lengths[i] = len(word)

    def encode(self, text: str) -> np.ndarray:
        return np.asarray(self.coding.encode_to_numpy(text, allowed_special=self.special), np.uint32)

    def encode_all(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """The ids of each of ``texts``, in order; a null text has none. What is held besides doesn't grow
        with the length of a text."""
        held = []
        for block in stretch_blocks(texts, BLOCK_BYTES):
            data, at = contents(self._each(block.different).take(pa.array(block.which)))
            ids, at = data.view("<u4"), at[block.at] // 4
            for i, last in enumerate(block.last):
                held.append(ids[at[i] : at[i + 1]])
                if last:
                    yield np.concatenate(held)
                    held = []

    def _each(self, stretches: pa.BinaryArray) -> pa.BinaryArray:
        """The ids of each stretch, as little-endian 32-bit integers. Those that start as a cut does are
        encoded in a row."""
        data, at = contents(stretches)
        joins = (at[1:] - at[:-1] > 1) & (data[at[:-1]] == 32) & AFTER_CUT[data[np.minimum(at[:-1] + 1, len(data) - 1)]]
        row, alone = stretches.filter(pa.array(joins)), stretches.filter(pa.array(~joins))
        text, ends = contents(row)
        together = self.encode(text.tobytes().decode())
        ends = np.searchsorted(np.cumsum(self.lengths[together]), ends[1:]) + 1
        single = pa.array([self.encode(x.decode()).astype("<u4").tobytes() for x in alone.to_pylist()], pa.binary())
        ids = pa.concat_arrays([from_offsets(together.astype("<u4"), 4 * np.concatenate([[0], ends])), single])
        return ids.take(pa.array(np.argsort(np.argsort(~joins, kind="stable"))))


@lru_cache(2)
def encoder(path: str) -> Encoder:
    """The encoder of a vocabulary file, loaded once per process."""
    return Encoder(path)
