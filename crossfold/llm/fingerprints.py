"""Fingerprints of texts: the smallest hashes of their word shingles.

A fingerprint is a string that holds up to ``SIZE`` hashes. Fingerprints of parts merge into the
fingerprint of the whole, and two of them estimate how alike their texts are."""

from __future__ import annotations

import base64
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crossfold.llm.words import blocks, shingles, word_hashes

SIZE = 128


def smallest(hashes: np.ndarray, size: int = SIZE) -> np.ndarray:
    """The ``size`` smallest different hashes, or all if there are fewer, in order."""
    if len(hashes) > 8 * size:  # enough are expected below this bound, unless many are repeated
        few = np.unique(hashes[hashes < np.uint64(int(2.0**64 * 3 * size / len(hashes)))])
        if len(few) >= size:
            return few[:size]
    ordered = np.sort(hashes)
    return ordered[np.diff(ordered, prepend=~ordered[:1]) != 0][:size]


def pack_hashes(hashes: np.ndarray) -> str:
    return base64.b64encode(hashes.astype("<u8").tobytes()).decode()


def unpack_hashes(fingerprint: str) -> np.ndarray:
    return np.frombuffer(base64.b64decode(fingerprint), "<u8")


def text_fingerprints(texts: pa.Array) -> list[str]:
    """The fingerprint of each text by its runs of five words; null and wordless texts give ''."""
    found = []
    for _, _, data, starts in blocks(texts):
        words, _, _, offsets = word_hashes(data, starts)
        runs, at = shingles(words, offsets)
        found += [pack_hashes(smallest(runs[a:b])) for a, b in zip(at[:-1].tolist(), at[1:].tolist())]
    return found


def fingerprint(text: Column) -> Column:
    """The fingerprint of a text column. Equal texts have equal fingerprints."""

    @F.pandas_udf("string")
    def made(texts: pd.Series) -> pd.Series:
        return pd.Series(text_fingerprints(pa.array(texts, pa.string())), dtype="object")

    return made(text)


def _common(a: np.ndarray, b: np.ndarray) -> tuple[int, int]:
    """Of the smallest hashes of both sets together: how many are in both, and how many there are."""
    union, counts = np.unique(np.concatenate([a, b]), return_counts=True)
    size = len(union) if max(len(a), len(b)) < SIZE else SIZE
    return int((counts[:size] == 2).sum()), min(size, len(union))


def _distinct(a: np.ndarray) -> float:
    return float(len(a)) if len(a) < SIZE else (SIZE - 1) / ((float(a[-1]) + 1) / 2.0**64)


def estimate(name: str, a: str, b: str) -> float:
    """The ``resemblance`` or ``containment`` of two fingerprints."""
    x, y = unpack_hashes(a), unpack_hashes(b)
    both, size = _common(x, y)
    if name == "resemblance":
        return both / size if size else 1.0
    part = _distinct(x)
    union = _distinct(np.unique(np.concatenate([x, y]))[:SIZE])
    return min(1.0, both / size * union / part) if part else 1.0


def _pairwise(name: str, a: Column, b: Column) -> Column:
    @F.pandas_udf("double")
    def compared(left: pd.Series, right: pd.Series) -> pd.Series:
        return pd.Series([estimate(name, x or "", y or "") for x, y in zip(left, right)], dtype="float64")

    return compared(a, b)


def resemblance(a: Column, b: Column) -> Column:
    """The estimated share of shingles that two fingerprinted texts have in common, of all that
    either has; 1 if neither has any."""
    return _pairwise("resemblance", a, b)


def containment(a: Column, b: Column) -> Column:
    """The estimated share of the first text's shingles that the second has too."""
    return _pairwise("containment", a, b)


def distinct_shingles(a: Column) -> Column:
    """The estimated number of different shingles behind a fingerprint, exact below ``SIZE``."""

    @F.pandas_udf("double")
    def counted(values: pd.Series) -> pd.Series:
        return pd.Series([_distinct(unpack_hashes(x or "")) for x in values], dtype="float64")

    return counted(a)


def merge_fingerprints(rows: DataFrame, key: str, column: str = "fingerprint") -> DataFrame:
    """``key, column``: the fingerprint of all texts of each key together.

    Every task first merges what it has of a key, so a key with a large share of the rows sends
    one row per task. Null keys form one group, null fingerprints are empty."""
    narrow = rows.select(key, column)

    def merged(frames: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, held, begun = None, np.zeros(0, np.uint64), False
        for batch in frames:
            done: list[tuple] = []
            for value, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if begun and value != last:
                    done.append((last, pack_hashes(held)))
                    held = held[:0]
                last, begun = value, True
                held = np.unique(np.concatenate([held, unpack_hashes(text or "")]))[:SIZE]
            if done:
                yield pa.RecordBatch.from_arrays(
                    [pa.array([x[0] for x in done], batch.schema.field(0).type), pa.array([x[1] for x in done])], [key, column]
                )
            kind = batch.schema.field(0).type
        if begun:
            yield pa.RecordBatch.from_arrays([pa.array([last], kind), pa.array([pack_hashes(held)])], [key, column])

    partly = narrow.sortWithinPartitions(key).mapInArrow(merged, narrow.schema)
    return partly.repartition(key).sortWithinPartitions(key).mapInArrow(merged, narrow.schema)
