"""Chats as token ids with a loss mask, assembled segment by segment."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from crossfold.llm.tokens import Encoder, encoder, vocabulary_path

#: One turn reads TURN role TEXT text END. Their ids follow the vocabulary's last one, so no text
#: can be encoded to them.
TURN, TEXT, END = MARKS = ("<|turn|>", "<|text|>", "<|end|>")
#: What opens a control string of this or another common template: `<|`, `<s>`, `[INST]`, `<<SYS>>`.
_CONTROL = r"(?=\||/?s>|/?INST\]|</?SYS>>)"
_ESCAPE = re.compile(r"([<\[])(\\*)" + _CONTROL)
_UNESCAPE = re.compile(r"([<\[])\\(\\*)" + _CONTROL)
FORMATTED_SCHEMA = (
    "conv_id bigint, position bigint, first_token bigint, token_ids array<int>, loss_mask array<boolean>"
)


def escape(text: str) -> str:
    """``text`` without control strings: each gets a backslash behind its first character, also
    if it has some there already."""
    return _ESCAPE.sub(r"\1\\\2", text)


def unescape(text: str) -> str:
    """The text that ``escape`` was given."""
    return _UNESCAPE.sub(r"\1\2", text)


def format_chats(conversations: DataFrame, learned: str = "assistant", folder: str | None = None) -> DataFrame:
    """One row per turn of ``conversations`` (conv_id, turn, role, text): ``position`` in its
    conversation from 0, ``first_token`` (ids of the conversation before it), ``token_ids`` and
    ``loss_mask``.

    A conversation's rows, joined by position, are its training sequence. Texts and roles are
    escaped and encoded apart from the marks between them. The mask covers the texts of the role
    ``learned`` and the marks that end them. Rows follow ``turn``, nulls first; ties go by role
    and text, and repeated rows stay. Null roles and texts are empty. Turns are streamed in order,
    so a conversation of any length takes little memory."""
    path = vocabulary_path(folder)
    ordered = (
        conversations.select("conv_id", "turn", "role", "text")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "turn", "role", "text")
    )

    def assemble(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coding = encoder(path)
        turn, text, end = (np.array([coding.size + i], np.uint32) for i in range(3))
        last, position, token = object(), 0, 0
        for batch in batches:
            chats, _, roles, texts = (c.to_pylist() for c in batch.columns)
            segments = [escape(x or "") for pair in zip(roles, texts) for x in pair]
            encoded = list(coding.encode_all(pa.array(segments, pa.string())))
            rows = []
            for i, chat in enumerate(chats):
                if chat != last:
                    last, position, token = chat, 0, 0
                parts = [turn, encoded[2 * i], text, encoded[2 * i + 1], end]
                edges = np.cumsum([len(x) for x in parts])
                mask = np.arange(edges[-1]) >= (edges[2] if roles[i] == learned else edges[-1])
                rows.append((chat, position, token, np.concatenate(parts).astype(np.int32), mask))
                position, token = position + 1, token + int(edges[-1])
            yield pa.RecordBatch.from_arrays(
                [
                    *(pa.array([r[k] for r in rows], pa.int64()) for k in range(3)),
                    pa.array([r[3] for r in rows], pa.list_(pa.int32())),
                    pa.array([r[4] for r in rows], pa.list_(pa.bool_())),
                ],
                ["conv_id", "position", "first_token", "token_ids", "loss_mask"],
            )

    return ordered.mapInArrow(assemble, FORMATTED_SCHEMA)


def read_turn(coding: Encoder, ids: np.ndarray, mask: np.ndarray) -> tuple[str, str, str, int]:
    """What a formatted turn says: its role, its text, the text under the loss mask, and the
    number of characters of the turn written out with its marks."""
    marks = np.flatnonzero(ids >= coding.size)
    if ids[marks].tolist() != [coding.size, coding.size + 1, coding.size + 2] or marks[0] or marks[-1] != len(ids) - 1:
        raise ValueError("not one formatted turn")
    said = [coding.coding.decode(x.tolist()) for x in (ids[1 : marks[1]], ids[marks[1] + 1 : -1], ids[mask & (ids < coding.size)])]
    chars = len(said[0]) + len(said[1]) + sum(map(len, MARKS))
    return unescape(said[0]), unescape(said[1]), unescape(said[2]), chars
