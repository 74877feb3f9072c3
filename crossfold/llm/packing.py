"""Packing token sequences for training under several limits at once."""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crossfold.llm.tokens import encoder, vocabulary_path

PIECES_SCHEMA = "doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint"


@dataclass(frozen=True)
class Limits:
    """What one packed sequence may hold: tokens, pieces, and tokens that bear loss."""

    tokens: int = 1024
    segments: int = 128
    loss_tokens: int = 1024


def token_pieces(documents: DataFrame, most: int = Limits.tokens, folder: str | None = None, end_id: int = 0) -> DataFrame:
    """The pieces of every document's token ids, each followed by ``end_id``: ``doc_id, start,
    length, ids_crc32, doc_tokens``.

    A document is cut every ``most`` ids, so each id lies in one piece. ``ids_crc32`` is the
    CRC-32 of the piece's ids as little-endian 32-bit integers. A null or empty text is
    ``end_id`` alone."""
    path = vocabulary_path(folder)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coding, names = encoder(path), [c.split()[0] for c in PIECES_SCHEMA.split(", ")]
        for batch in batches:
            rows = []
            for key, ids in zip(batch.column(0).to_pylist(), coding.encode_all(batch.column(1))):
                whole = np.append(ids, np.uint32(end_id)).astype("<u4")
                rows += [
                    (key, start, len(part := whole[start : start + most]), zlib.crc32(part), len(whole))
                    for start in range(0, len(whole), most)
                ]
            columns = np.array(rows, np.int64).reshape(-1, len(names)).T
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names)

    return documents.select("doc_id", "text").mapInArrow(cut, PIECES_SCHEMA)


def fill(sizes: np.ndarray, limits: np.ndarray) -> np.ndarray:
    """The bin, from 0, of every item (a row of ``sizes``), so that no bin's sum exceeds
    ``limits`` in any dimension.

    One bin is filled at a time: of the items that still fit, it takes the one whose size has the
    largest dot product with the room left, both as shares of the limits. So items that use much
    of what is plentiful go first. An item over a limit by itself gets a bin of its own."""
    shares = sizes / limits
    bins = np.full(len(sizes), -1, np.int64)
    order = np.argsort(-shares.sum(1), kind="stable")
    number = 0
    while len(order):
        own, left = shares[order], np.ones(sizes.shape[1])
        open_items = np.ones(len(order), bool)
        at = 0
        while True:
            open_items[at] = False
            bins[order[at]] = number
            left = left - own[at]
            fits = np.flatnonzero(open_items & (own <= left + 1e-12).all(1))
            if not len(fits):
                break
            at = fits[np.argmax(own[fits] @ left)]
        order = order[open_items]
        number += 1
    return bins


def pack(
    pieces: DataFrame, key: Column, tokens: str, loss_tokens: str, limits: Limits = Limits(), group: int = 4096
) -> DataFrame:
    """``pieces`` with the sequence each lies in, ``sequence_id``, and its ``offset`` there.

    Rows are dealt by a hash of ``key``, which should tell them apart, and packed in groups of
    ``group`` in each task, so memory doesn't grow with the table. Offsets have no gaps from 0.
    Columns of those names are replaced. A piece longer than a limit is alone in its sequence;
    nulls in ``tokens`` and ``loss_tokens`` count as 0."""
    names = ("sequence_id", "offset")
    dealt = (
        pieces.drop(*names).withColumn("_deal", F.xxhash64(key)).repartition("_deal").sortWithinPartitions("_deal")
    )
    kept = dealt.columns
    most = np.array([limits.tokens, limits.segments, limits.loss_tokens], float)

    def packed(frame: pd.DataFrame, first: int) -> pd.DataFrame:
        frame = frame.reset_index(drop=True)
        need = frame[tokens].fillna(0).to_numpy(np.int64)
        bins = fill(np.column_stack([need, np.ones(len(need)), frame[loss_tokens].fillna(0)]).astype(float), most)
        order = np.argsort(bins, kind="stable")
        before = np.cumsum(need[order]) - need[order]
        opens = np.flatnonzero(np.diff(bins[order], prepend=-1))
        offset = np.empty(len(need), np.int64)
        offset[order] = before - np.repeat(before[opens], np.diff(np.append(opens, len(need))))
        return frame.assign(sequence_id=bins + first, offset=offset)

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        first = TaskContext.get().partitionId() << 40
        rest: list[pd.DataFrame] = []
        held = 0
        for frame in frames:
            for start in range(0, len(frame), group):
                part = frame.iloc[start : start + group]
                full = part[tokens] >= limits.tokens
                if full.any():
                    alone = part[full]
                    yield alone.assign(sequence_id=np.arange(len(alone)) + first, offset=np.int64(0))
                    first += len(alone)
                rest.append(part[~full])
                held += len(rest[-1])
                if held >= group:
                    yield (done := packed(pd.concat(rest), first))
                    first, rest, held = int(done["sequence_id"].max()) + 1, [], 0
        if held:
            yield packed(pd.concat(rest), first)

    schema = dealt.withColumns({n: F.lit(0).cast("bigint") for n in names}).schema
    return dealt.select(*kept).mapInPandas(run, schema).drop("_deal")
