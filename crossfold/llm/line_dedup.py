"""Removing lines that repeat, exactly or nearly, across documents."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crossfold.llm.candidates import alike_components, each_meeting, paired_tiles
from crossfold.llm.components import stars
from crossfold.llm.tables import perhaps_in, stored, surely_not_in
from crossfold.llm.words import mix

#: A line's shingles are its runs of eight bytes.
SHINGLE = 8
#: Lines are compared if all hashes of a band agree: at a similarity of 0.75, 99 % of them.
BANDS, ROWS = 8, 3
SIMILARITY = 0.75
#: Shorter lines are compared for equality only, and those under ``LEAST`` characters, such as brackets
#: and marks between sections, are never taken for repeated text.
SHORTEST, LEAST = 20, 8
#: Different shingles, and bytes of lines, that are compared at a time when many lines meet.
_COLUMNS, _BYTES = 1024, 1 << 18
#: Bits of a line's bitmap, as a power of two, and words of bitmaps that are compared at a time.
_BITS, _WORDS = 12, 1 << 18


def _shingles(data: np.ndarray) -> np.ndarray:
    """The run of eight bytes at every place of a buffer."""
    return np.ndarray(len(data) - SHINGLE + 1, "<u8", data, strides=(1,))


def _bands(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Postings of lines (id, line): one key per band of their MinHash signature."""
    factors = np.random.default_rng(11).integers(1 << 20, 1 << 32, BANDS * ROWS, np.uint32) | np.uint32(1)
    for batch in batches:
        ids, lines = np.asarray(batch.column(0), np.int64), batch.column(1).cast(pa.large_binary())
        _, one = np.unique(ids, return_index=True)
        keys = np.zeros((BANDS, len(one)), np.uint64)
        # Few lines at a time, whose hashes stay in a core's cache.
        for first in range(0, len(one), 128):
            part = one[first : first + 128]
            rows = [x for x in lines.take(pa.array(part)).to_pylist()]
            ends = np.cumsum([len(x) for x in rows])
            begins = ends - [len(x) for x in rows]
            data = np.frombuffer(b"".join(rows) + b"\0" * SHINGLE, np.uint8)
            mixed = (mix(_shingles(data)) >> np.uint64(32)).astype(np.uint32)
            edges = np.column_stack([begins, ends - SHINGLE + 1]).ravel()
            product = np.empty_like(mixed)
            for band in range(BANDS):
                key = np.full(len(part), band, np.uint64)
                for factor in factors[band * ROWS : (band + 1) * ROWS]:
                    key = mix(key + np.minimum.reduceat(np.multiply(mixed, factor, out=product), edges)[::2])
                keys[band, first : first + 128] = key
        yield pa.RecordBatch.from_arrays(
            [pa.array(keys.ravel().view(np.int64)), pa.array(np.tile(ids[one], BANDS)), pa.array(np.ones(keys.size, np.int64))],
            ["key", "id", "size"],
        )


def _different(values: np.ndarray) -> int:
    """How many different values an array has."""
    ordered = np.sort(values)
    return 1 + int(np.count_nonzero(ordered[1:] != ordered[:-1]))


def line_similarity(a: str | bytes, b: str | bytes) -> float:
    """The Jaccard similarity of two lines' runs of eight bytes."""
    x, y = (_shingles(np.frombuffer(t.encode() if isinstance(t, str) else t, np.uint8)) for t in (a, b))
    either = _different(np.concatenate([x, y]))
    return (_different(x) + _different(y) - either) / either


def bitmaps(lines: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """A bitmap of each line's shingles in 64-bit words, and the number of its runs of eight bytes. Two
    bitmaps differ in at most as many bits as shingles are in only one of the lines."""
    sizes = np.array([len(x) for x in lines])
    total, first, bits = np.cumsum(sizes), 0, []
    while first < len(lines):
        last = max(first + 1, int(np.searchsorted(total, total[first] - sizes[first] + _BYTES, "right")))
        runs = _shingles(np.frombuffer(b"".join(lines[first:last]) + b"\0" * (SHINGLE - 1), np.uint8))
        place = ((runs * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - _BITS)).astype(np.int64)
        place += np.repeat(np.arange(last - first) << _BITS, sizes[first:last])
        ends = np.cumsum(sizes[first:last])
        # Runs that a line's end cuts belong to no line.
        place[(ends[:, None] - np.arange(1, SHINGLE)).ravel()] = (last - first) << _BITS
        has = np.zeros((last - first + 1, 1 << _BITS), bool)
        has.ravel()[place] = True
        bits.append(np.packbits(has[:-1], axis=1).view(np.uint64))
        first = last
    return np.concatenate(bits), sizes - SHINGLE + 1


def _alike(a: pd.Series, b: pd.Series) -> pd.Series:
    return pd.Series([line_similarity(x, y) >= SIMILARITY for x, y in zip(a, b)], dtype="bool")


def alike_lines(lines: list[bytes], left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The places in ``lines`` of all pairs of ``left`` and ``right`` that are at least ``SIMILARITY`` alike."""
    if not len(left) or not len(right):
        return left[:0], right[:0]
    longer, other = (left, right) if len(left) >= len(right) else (right, left)
    if len(longer) > 1 and sum(len(lines[i]) for i in (*left, *right)) > _BYTES:
        halves = [alike_lines(lines, half, other) for half in np.array_split(longer, 2)]
        found = tuple(np.concatenate(x) for x in zip(*halves))
        return found if longer is left else found[::-1]
    both = np.concatenate([left, right])
    i, j = _alike_places([lines[i] for i in both], len(left))
    return left[i], right[j]


def _alike_places(lines: list[bytes], first: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of one of the ``first`` lines and one of the others, each numbered from 0."""
    left, right = np.arange(first), np.arange(first, len(lines))
    runs = [_shingles(np.frombuffer(x, np.uint8)) for x in lines]
    values, column, count = np.unique(np.concatenate(runs), return_inverse=True, return_counts=True)
    cells = np.unique(np.repeat(np.arange(len(runs)), [len(x) for x in runs]) * len(values) + column)
    row, column = np.divmod(cells, len(values))
    sizes = np.bincount(row, minlength=len(runs))
    # Shingles that occur once can't be common to two lines.
    held = count[column] > 1
    row, column = row[held], (np.cumsum(count > 1) - 1)[column[held]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    both = np.zeros((len(left), len(right)), np.float32)
    for first in range(0, int(column[-1]) + 1 if len(column) else 0, _COLUMNS):
        a, b = np.searchsorted(column, [first, first + _COLUMNS])
        has = np.zeros((len(runs), _COLUMNS), np.float32)
        has[row[a:b], column[a:b] - first] = 1
        both += has[left] @ has[right].T
    i, j = np.nonzero(both / (sizes[left][:, None] + sizes[right] - both) >= SIMILARITY)
    return i, j


def _possible_pairs(lines: list[bytes], left: np.ndarray, right: np.ndarray, component: np.ndarray) -> np.ndarray:
    """The places in ``lines`` of pairs of ``left`` and ``right`` that are in different components and whose
    bitmaps allow them to be ``SIMILARITY`` alike, the likeliest first."""
    bits, runs = bitmaps(lines)
    found, share = [np.zeros((2, 0), np.int64)], [np.zeros(0)]
    step = max(1, _WORDS // max(1, bits[right].size))
    for part in (left[i : i + step] for i in range(0, len(left), step)):
        apart = np.bitwise_count(bits[part][:, None] ^ bits[right]).sum(2, dtype=np.int64) / (runs[part][:, None] + runs[right])
        i, j = np.nonzero(
            ((1 + SIMILARITY) * apart <= 1 - SIMILARITY + 1e-9) & (component[part][:, None] != component[right])
        )
        found.append(np.stack([part[i], right[j]]))
        share.append(apart[i, j])
    return np.concatenate(found, 1)[:, np.argsort(np.concatenate(share), kind="stable")]


def _tile_links(rows: pa.Table) -> pa.RecordBatch:
    """Links (a, b) that join the alike lines of two tiles (low, high, tile, id, component, line).

    As many pairs as there are lines are compared one by one, without those that are joined by then; what
    is left is compared together."""
    low, high, tile, ids, component = (rows.column(c).to_numpy() for c in ("low", "high", "tile", "id", "component"))
    lines, component = rows.column("line").cast(pa.large_binary()).to_pylist(), component.copy()
    pairs = _possible_pairs(lines, np.flatnonzero(tile == low), np.flatnonzero(tile == high), component)
    links = [np.zeros((2, 0), np.int64)]
    for i, j in pairs[:, : len(lines)].T.tolist():
        if component[i] != component[j] and line_similarity(lines[i], lines[j]) >= SIMILARITY:
            component[component == component[j]] = component[i]
            links.append(np.array([[i], [j]]))
    rest = pairs[:, len(lines) :]
    rest = rest[:, component[rest[0]] != component[rest[1]]]
    links.append(np.stack(alike_lines(lines, *map(np.unique, rest))))
    i, j = np.concatenate(links, 1)
    return pa.RecordBatch.from_arrays([pa.array(x) for x in stars(ids[i], ids[j])], ["a", "b"])


def _packed(texts: pd.Series) -> pd.Series:
    """Compressed texts, which take less room in a shuffle."""
    pack = zstandard.ZstdCompressor(level=3).compress
    return pd.Series([None if t is None else pack(t.encode()) for t in texts], dtype="object")


def _without(texts: pd.Series, gone: pd.Series) -> pd.Series:
    """Compressed texts as plain ones, without the lines at the places ``gone``."""
    unpack = zstandard.ZstdDecompressor().decompress

    def kept(packed: bytes | None, places: np.ndarray | None) -> str | None:
        text = None if packed is None else unpack(packed).decode()
        if text is None or places is None:
            return text
        drop = set(np.asarray(places).tolist())
        return "\n".join(x for i, x in enumerate(text.split("\n")) if i not in drop)

    return pd.Series([kept(t, g) for t, g in zip(texts, gone)], dtype="object")


def drop_repeated_lines(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``documents`` with ``text`` without repeated lines, and ``removed_lines``, their number.

    Lines end with a line feed. Lines of at least ``LEAST`` characters besides white space at their ends
    that are equal form groups, and so do lines of at least ``SHORTEST`` characters that are at least
    ``SIMILARITY`` alike, also through other lines; each group keeps the line that comes first by ``key``
    and place. Candidates come from MinHash bands, and all lines that share a band are compared in full or
    already in one group. A null text stays null, and a document may be left with an empty text. ``key`` must be a bigint without nulls; an earlier ``removed_lines`` is replaced."""
    lines = (
        documents.select(F.col(key).alias("doc"), F.posexplode(F.split(text, "\n")).alias("place", "line"))
        .where(F.length(F.trim("line")) >= LEAST)
        .withColumn("id", F.xxhash64("line"))
    )
    # Two hashes tell lines apart: among billions of lines, one is the same for some that differ.
    places = stored(lines.select("doc", "place", "id", F.xxhash64(F.lit(1), "line").alias("other")), "lines")

    def texts_of(ids: DataFrame) -> DataFrame:
        held = perhaps_in(lines.select("id", "line"), "id", ids, "id")
        return held.groupBy("id").agg(F.first("line").alias("line"))

    def verify(pairs: DataFrame) -> DataFrame:
        texts = texts_of(pairs.select(F.explode(F.array("a", "b")).alias("id")))
        both = pairs.join(texts.toDF("a", "x"), "a").join(texts.toDF("b", "y"), "b")
        return both.where(F.pandas_udf(_alike, "boolean")("x", "y")).select("a", "b")

    def compare(tiles: DataFrame) -> DataFrame:
        names = ["key", "low", "high"]
        met = paired_tiles(tiles.join(texts_of(tiles.select("id")), "id")).select(*names, "tile", "id", "component", "line")
        return met.repartition(*names).sortWithinPartitions(*names).mapInArrow(each_meeting(_tile_links), "a bigint, b bigint")

    postings = lines.where(F.length("line") >= SHORTEST).select("id", "line").mapInArrow(_bands, "key bigint, id bigint, size bigint")
    groups = alike_components(postings, verify, compare)
    alike = groups.unionByName(groups.select(F.col("component").alias("id"), "component")).distinct()
    other = F.when(F.col("component").isNull(), F.col("other")).otherwise(F.lit(0))
    grouped = stored(
        places.join(alike, "id", "left").select("doc", "place", F.coalesce("component", "id").alias("line"), other.alias("other")),
        "line-groups",
    )
    first = stored(
        grouped.groupBy("line", "other").agg(F.min(F.struct("doc", "place")).alias("first"), F.count("*").alias("n")).where("n > 1"),
        "repeated-lines",
    )
    gone = stored(
        perhaps_in(grouped, "line", first, "line")
        .join(first, ["line", "other"])
        .where("doc != first.doc or place != first.place")
        .groupBy("doc")
        .agg(F.collect_list("place").alias("__gone")),
        "removed-lines",
    )
    # Documents that lose nothing aren't shuffled. Functions declared so run once for each text, in one
    # process a task, also when later steps filter by the new text.
    pack, drop = (F.pandas_udf(f, kind).asNondeterministic() for f, kind in ((_packed, "binary"), (_without, "string")))
    rows = documents.drop("removed_lines")
    packed = perhaps_in(rows, key, gone, "doc").withColumn(text, pack(text))
    touched = packed.join(gone.withColumnRenamed("doc", "__doc"), F.col(key) == F.col("__doc"), "left")
    return (
        touched.withColumn(text, drop(text, "__gone"))
        .withColumn("removed_lines", F.coalesce(F.array_size("__gone"), F.lit(0)))
        .drop("__gone", "__doc")
        .unionByName(surely_not_in(rows, key, gone, "doc").withColumn("removed_lines", F.lit(0)))
    )
