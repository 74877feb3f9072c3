"""Which tokens of two tokenizers cover the same bytes of a text."""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from crossfold.llm.stretches import AFTER_CUT, contents, from_offsets, stretch_blocks, sums
from crossfold.llm.tables import stored
from crossfold.llm.tokens import VOCABULARY, byte_letters

PIECES = "piece_bpe_32k.model"
#: Texts in one row of the intermediate table, and stretches in one call of a tokenizer, in bytes.
_BLOCK, _CALL = 6 << 20, 1 << 17
_COUNTS = ("n_a", "n_b", "n_groups", "n_links")


def byte_ends(begin: np.ndarray, end: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Where each token ends, from spans that are only as fine as characters.

    A span is sure unless it is empty or the next one starts inside it, as when tokens share a
    character. There the tokens' own ``sizes`` in bytes are added to where the first of them starts."""
    unsure = np.append(begin[1:] < end[:-1], False) | (begin == end)
    if not unsure.any():
        return end
    opens = np.append(True, ~unsure[:-1])
    first = np.maximum.accumulate(np.where(opens, np.arange(len(end)), 0))
    before = np.cumsum(sizes) - sizes
    return np.where(unsure, begin[first] + before - before[first] + sizes, end)


@dataclass
class Aligned:
    """Some stretches' tokens: per stretch the counts, the groups as text, each after a semicolon,
    and whether both tokenizers give its bytes back; and the linked ids with their stretch."""

    counts: np.ndarray
    groups: list[pa.BinaryArray]
    good: np.ndarray
    a: np.ndarray
    b: np.ndarray
    stretch: np.ndarray


class Aligner:
    """A byte-level tokenizer, A, beside one of pieces with byte fallback, B."""

    def __init__(self, a_path: str, b_path: str):
        self.a, self.b = Tokenizer.from_file(a_path), SentencePieceProcessor(model_file=b_path)
        self.a.encode_special_tokens = True
        with open(a_path, encoding="utf-8") as file:
            content = json.load(file)
        letters = byte_letters()
        special = {x["content"] for x in content["added_tokens"]}
        entries = {i: w.encode() if w in special else bytes(letters[c] for c in w) for w, i in content["model"]["vocab"].items()}
        entries |= {x["id"]: x["content"].encode() for x in content["added_tokens"]}
        self.a_bytes = [entries[i] for i in range(len(entries))]
        names = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.b_bytes = [
            bytes([int(w[3:5], 16)]) if self.b.is_byte(i) else w.replace("▁", " ").encode() for i, w in enumerate(names)
        ]
        if any("▁" in w.lstrip("▁") for w in names):
            raise ValueError("a piece goes over a space, so texts can't be cut before one")
        self.a_sizes, self.b_sizes = (np.array([len(w) for w in x]) for x in (self.a_bytes, self.b_bytes))
        self.names = [str(i) for i in range(max(len(self.a_bytes), len(self.b_bytes)))]
        self.digits = np.array([len(x) for x in self.names])

    def align(self, stretches: pa.BinaryArray) -> Aligned:
        """All ``stretches``, which start with a space, in few calls of the tokenizers."""
        data, at = contents(stretches)
        # In a row, those are tokenized as if alone that start with one space and end without.
        joins = (at[1:] - at[:-1] > 1) & AFTER_CUT[data[np.minimum(at[:-1] + 1, len(data) - 1)]] & (data[at[1:] - 1] != 32)
        calls, start = [], 0
        while start < len(joins):
            end = start + 1
            if joins[start]:
                end = min(int(np.searchsorted(at, at[start] + _CALL)), len(joins))
                odd = np.flatnonzero(~joins[start:end])
                end = max(start + 1, start + int(odd[0]) if len(odd) else end)
            calls.append((start, end))
            start = end
        parts = []
        while calls:
            start, end = calls.pop()
            found = self._call(data[at[start] : at[end]].tobytes(), at[start : end + 1] - at[start], start)
            if found is None and end - start > 1:
                calls += [(start, (start + end) // 2), ((start + end) // 2, end)]
            else:
                parts.append((start, end, found))
        parts.sort(key=lambda p: p[0])
        counts, good = np.zeros((4, len(joins)), np.int64), np.zeros(len(joins), bool)
        groups, links = [], [np.zeros((3, 0), np.int32)]
        for start, end, found in parts:
            good[start:end] = found is not None
            if found is None:
                groups.append(pa.array([b""], pa.binary()))
                continue
            counts[:, start:end] = found[0]
            groups.append(found[1])
            links.append(found[2])
        return Aligned(counts, groups, good, *np.concatenate(links, 1))

    def _call(self, data: bytes, at: np.ndarray, first: int) -> tuple[np.ndarray, pa.BinaryArray, np.ndarray] | None:
        text = data.decode()
        coded = self.a.encode(text, add_special_tokens=False)
        a = np.array(coded.ids, np.int64)
        # B puts a space before each text itself. Its spans are those of its proto, in bytes.
        other = self.b.encode(text[1:], return_type="offset_mapping", return_bytes=True, num_threads=1)
        b = np.array(other["ids"], np.int64)
        if b"".join([self.a_bytes[i] for i in coded.ids]) != data or b"".join([self.b_bytes[i] for i in other["ids"]]) != data:
            return None
        characters = np.flatnonzero(np.append(np.frombuffer(data, np.uint8) & 0xC0, 0) != 0x80)
        a_end = byte_ends(*characters[np.array(coded.offsets, np.int64).T], self.a_sizes[a])
        begin, end = np.array(other["offsets"], np.int64).T + 1
        begin[0] = 0
        b_end = byte_ends(begin, end, self.b_sizes[b])
        # Between two neighbouring ends of either kind lies the overlap of one pair of tokens.
        ends = np.sort(np.concatenate([a_end, b_end]))
        ends = ends[np.diff(ends, prepend=0) > 0]
        both = np.intersect1d(a_end, b_end, assume_unique=True)
        stretch = np.searchsorted(at, ends) - 1 + first
        links = np.stack([a[np.searchsorted(a_end, ends)], b[np.searchsorted(b_end, ends)], stretch]).astype(np.int32)
        counts = np.stack([np.diff(np.searchsorted(x, at, "right")) for x in (a_end, b_end, both, ends)])
        return counts, self._groups(a, b, a_end, b_end, both, at), links

    def _groups(self, a, b, a_end, b_end, both, at) -> pa.BinaryArray:
        """``;a1,a2|b1`` for each group, per stretch."""
        ids = np.concatenate([a, b])
        place = np.concatenate([2 * np.searchsorted(both, a_end), 2 * np.searchsorted(both, b_end) + 1])
        order = np.argsort(place, kind="stable")
        ids, place = ids[order], place[order]
        marks = np.where(np.diff(place, prepend=-1) == 0, 0, 1 + place % 2).tolist()
        text = "".join([",;|"[m] + self.names[i] for m, i in zip(marks, ids.tolist())])
        done = np.concatenate([[0], np.cumsum(self.digits[ids] + 1)])
        groups_before = np.searchsorted(both, at, "right")
        return from_offsets(text.encode(), done[np.searchsorted(place, 2 * groups_before)])


@lru_cache(1)
def aligner(a_path: str, b_path: str) -> Aligner:
    """Loaded once per process."""
    return Aligner(a_path, b_path)


def _packed(values: np.ndarray) -> bytes:
    return zstandard.ZstdCompressor(level=1).compress(np.ascontiguousarray(values, np.int32).tobytes())


def _unpacked(data: bytes) -> np.ndarray:
    return np.frombuffer(zstandard.ZstdDecompressor().decompress(data), np.int32)


_BLOCKS = pa.schema(
    [("block", pa.int64()), ("id", pa.list_(pa.int64())), *((c, pa.list_(pa.int64())) for c in _COUNTS),
     ("groups_sha256", pa.list_(pa.string())), ("at", pa.binary()), ("which", pa.binary()), ("link_at", pa.binary()),
     ("link", pa.binary()), ("pair", pa.list_(pa.int64())), ("n", pa.list_(pa.int64()))]
)
_BLOCKS_DDL = (
    "block bigint, id array<bigint>, n_a array<bigint>, n_b array<bigint>, n_groups array<bigint>, n_links array<bigint>, "
    "groups_sha256 array<string>, at binary, which binary, link_at binary, link binary, pair array<bigint>, n array<bigint>"
)


def _blocks(paths: tuple[str, str]):
    """One row per block of texts: what is known of each text, its stretches, their links as places
    in ``pair`` (A's id times 2**32, plus B's), and how often the block has each pair linked."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both, number = aligner(*paths), TaskContext.get().partitionId() << 32
        for batch in batches:
            filled = np.asarray(pc.fill_null(pc.binary_length(batch.column(1)), 0)) > 0
            ids = np.asarray(batch.column(0))
            for block in stretch_blocks(batch.column(1), _BLOCK, b" ", whole=True):
                found = both.align(block.different)
                valid = filled[block.rows] & (sums(~found.good[block.which], block.at) == 0)
                times = np.bincount(block.which[np.repeat(valid, np.diff(block.at))], minlength=len(found.good))
                pair, slot = np.unique(found.a.astype(np.int64) << 32 | found.b, return_inverse=True)
                n = np.bincount(slot, times[found.stretch], len(pair)).astype(np.int64)
                text, ends = contents(pa.concat_arrays(found.groups).take(pa.array(block.which)))
                groups = text.tobytes()
                digests = [
                    hashlib.sha256(groups[a + 1 : b]).hexdigest() if v else ""
                    for a, b, v in zip(ends[block.at[:-1]].tolist(), ends[block.at[1:]].tolist(), valid.tolist())
                ]
                counts = [sums(c[block.which], block.at) * valid for c in found.counts]
                row = [number, ids[block.rows], *counts, digests, _packed(block.at), _packed(block.which),
                       _packed(np.searchsorted(found.stretch, np.arange(len(found.good) + 1))), _packed(slot), pair, n]
                yield pa.RecordBatch.from_arrays([pa.array([x], f.type) for x, f in zip(row, _BLOCKS)], schema=_BLOCKS)
                number += 1

    return run


def _scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds each text's sums over its links to what a block knows. ``scores`` holds pairs' places,
    twice their counts, and 1 more if no other pair of the same B id has a higher count."""
    for batch in batches:
        for i in range(batch.num_rows):
            row = {name: batch.column(name)[i] for name in batch.schema.names}
            at, which, link_at, link = (_unpacked(row[c].as_py()) for c in ("at", "which", "link_at", "link"))
            score = np.zeros(int(link.max(initial=-1)) + 1, np.int64)
            if row["scores"].is_valid:
                places, values = row["scores"].values.flatten()
                score[np.asarray(places)] = np.asarray(values)
            valid = np.asarray(row["n_a"].values) > 0
            totals = (sums(sums(value[link], link_at)[which], at) * valid for value in (score & 1, score >> 1))
            yield pa.RecordBatch.from_arrays(
                [row["id"].values, *(row[c].values for c in _COUNTS), *map(pa.array, totals), row["groups_sha256"].values],
                ["id", *_COUNTS, "n_best", "count_sum", "groups_sha256"],
            )


def align_texts(documents: DataFrame, key: str = "doc_id", text: str = "text", folder: str | None = None) -> DataFrame:
    """How the tokens of two tokenizers cover each text: ``key, n_a, n_b, n_groups, n_links, n_best,
    count_sum, groups_sha256``.

    Both read a space and the text. Tokens of A and B are linked where they share bytes. Places at
    which both have a token's end cut them into groups, whose ids ``groups_sha256`` digests, written
    as ``a1,a2|b1;a3|b2``. A pair of ids counts as often as its tokens are linked in all texts:
    ``count_sum`` adds this up over a text's links, and ``n_best`` counts those whose A id is the one
    most often linked with their B id, ties included. Texts that are null or empty, or that a
    tokenizer doesn't give back, have no tokens: zeros and an empty digest. ``key`` must be a bigint.

    Texts are tokenized once, in blocks. Pair counts go back to the blocks that have the pair, so
    what a task holds depends on a block and not on all texts. ``folder`` has the vocabulary files
    and defaults to the environment variable TOKENIZER_DIR."""
    folder = folder or os.environ["TOKENIZER_DIR"]
    paths = (os.path.join(folder, VOCABULARY), os.path.join(folder, PIECES))
    rows = documents.select(F.col(key).cast("bigint").alias("id"), F.col(text).alias("text"))
    blocks = stored(rows.mapInArrow(_blocks(paths), _BLOCKS_DDL), "aligned-blocks")
    pairs = blocks.select("block", F.posexplode(F.arrays_zip("pair", "n")).alias("place", "_p")).select("block", "place", "_p.*")
    counts = pairs.groupBy("pair").agg(F.sum("n").alias("count"))
    per_b = Window.partitionBy(F.col("pair").bitwiseAND((1 << 32) - 1))  # at most as many rows as A has ids
    scores = counts.select("pair", (2 * F.col("count") + (F.col("count") == F.max("count").over(per_b)).cast("int")).alias("score"))
    known = pairs.join(scores, "pair").groupBy("block").agg(F.collect_list(F.struct("place", "score")).alias("scores"))
    found = blocks.drop("pair", "n").join(known, "block", "left").mapInArrow(
        _scored, ", ".join(f"{c} bigint" for c in ("id", *_COUNTS, "n_best", "count_sum")) + ", groups_sha256 string"
    )
    return found.withColumnRenamed("id", key)
