"""Texts with a high Jaccard similarity of their word shingles: an exact, size-aware join."""

from __future__ import annotations

from collections.abc import Iterator
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crossfold.llm.candidates import alike_components, each_meeting, paired_tiles
from crossfold.llm.tables import perhaps_in, stored
from crossfold.llm.words import blocks, mix, shingles, word_hashes

#: Links need `LINK[0] * intersection >= LINK[1] * union`.
LINK = (100, 75)
#: Most shingles whose counts order the sets' elements; it bounds what is sent to every task.
COMMON = 1 << 20
_COUNTED = 1 << 21
_LARGEST_LIGHT = 64
#: Words of bitmaps that a task compares at a time.
_AT_ONCE = 1 << 20


def needed(size: int) -> int:
    """The fewest shingles that a set of ``size`` shares with any set it links with."""
    return -(-size * LINK[1] // LINK[0])


def _sets(batch: pa.RecordBatch) -> Iterator[tuple[pa.Array, list[np.ndarray]]]:
    """The texts of a batch (id, text) in small blocks: their ids, and each text's different shingle
    hashes in ascending order."""
    for first, last, data, starts in blocks(batch.column(1)):
        words, _, _, offsets = word_hashes(data, starts)
        runs, at = shingles(words, offsets)
        found = []
        for a, b in zip(at[:-1].tolist(), at[1:].tolist()):
            ordered = np.sort(runs[a:b])
            found.append(ordered[np.append(True, ordered[1:] != ordered[:-1])] if b > a else ordered)
        yield batch.column(0).slice(first, last - first), found


def parities(values: np.ndarray) -> np.ndarray:
    """A bitmap of a set in 64-bit words: elements are dealt to at least twice as many bits as there
    are elements, and a bit tells whether its number of elements is odd. The number of words is a power of
    two, and the bitmap of half the length is the exclusive or of both halves.

    Two bitmaps of one length differ in at most as many bits as elements are in only one of the sets."""
    words = 1 << max(0, (len(values) - 1).bit_length() - 5)
    odd = np.bincount((values & np.uint64(64 * words - 1)).astype(np.int64), minlength=64 * words) & 1
    return np.packbits(odd.astype(np.uint8), bitorder="little").view("<i8")


def may_link(x: Column, y: Column, sizes: Column) -> Column:
    """Whether the sets of two bitmaps, of ``sizes`` elements together, can be alike enough to link."""

    def differences(a: Column, b: Column) -> Column:
        return F.aggregate(F.zip_with(a, b, lambda p, q: F.bit_count(p.bitwiseXOR(q))), F.lit(0), lambda total, n: total + n)

    def half(a: Column) -> Column:
        n = F.greatest(F.floor(F.size(a) / 2).cast("int"), F.lit(1))
        return F.zip_with(F.slice(a, F.lit(1), n), F.slice(a, n + 1, n), lambda p, q: p.bitwiseXOR(q))

    # Sizes of sets that link differ by less than a factor of two, and so do the lengths of their bitmaps.
    apart = (
        F.when(F.size(x) == F.size(y), differences(x, y))
        .when(F.size(x) == 2 * F.size(y), differences(half(x), y))
        .when(2 * F.size(x) == F.size(y), differences(x, half(y)))
    )
    return F.coalesce(sum(LINK) * apart <= (LINK[0] - LINK[1]) * sizes, F.lit(False))


def near_pairs(rows: pa.Table) -> pa.RecordBatch:
    """Pairs (a, b) of sets (low, high, tile, id, component, size, bits), one from each of two tiles, that are in
    different components and that may link by their sizes and bitmaps (as ``may_link`` says)."""
    low, high, tile, ids, component, sizes = (
        rows.column(c).to_numpy() for c in ("low", "high", "tile", "id", "component", "size")
    )
    bits = rows.column("bits").combine_chunks()
    widths, words = np.asarray(bits.value_lengths(), np.int64), np.asarray(bits.flatten()).view(np.uint64)
    begin = np.cumsum(widths) - widths

    def maps(at: np.ndarray, width: int) -> np.ndarray:
        """The bitmaps of equal length at ``at``, folded to ``width`` words."""
        whole = words[begin[at][:, None] + np.arange(widths[at[0]])]
        return whole if whole.shape[1] == width else whole[:, :width] ^ whole[:, width:]

    found = [np.zeros((2, 0), np.int64)]
    for x in np.unique(widths[tile == low]):
        left = np.flatnonzero((tile == low) & (widths == x))
        for y in (x // 2, x, 2 * x):
            right = np.flatnonzero((tile == high) & (widths == y))
            if not y or not len(right):
                continue
            width = min(x, y)
            others = maps(right, width)
            step = max(1, _AT_ONCE // others.size)
            for part in (left[i : i + step] for i in range(0, len(left), step)):
                apart = np.bitwise_count(maps(part, width)[:, None] ^ others).sum(2, dtype=np.int64)
                a, b = sizes[part][:, None], sizes[right]
                good = (sum(LINK) * apart <= (LINK[0] - LINK[1]) * (a + b)) & (
                    LINK[0] * np.minimum(a, b) >= LINK[1] * np.maximum(a, b)
                )
                i, j = np.nonzero(good & (component[part][:, None] != component[right]))
                found.append(np.stack([ids[part[i]], ids[right[j]]]))
    pairs = np.concatenate(found, 1)
    return pa.RecordBatch.from_arrays([pa.array(pairs.max(0)), pa.array(pairs.min(0))], ["a", "b"])


_SUMMARY = "id bigint, size bigint, one bigint, two bigint, bits array<bigint>"


def _summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per text: id, set size, two sums that tell sets apart, and the set's ``parities``. And,
    without an id, the shingles that several texts of a task share: number of texts and value."""

    def rows(columns: list, bits: list[np.ndarray] | None) -> pa.RecordBatch:
        maps = pa.nulls(len(columns[1]), pa.list_(pa.int64())) if bits is None else pa.array(bits, pa.list_(pa.int64()))
        return pa.RecordBatch.from_arrays([*(pa.array(c, pa.int64()) for c in columns), maps], ["id", "size", "one", "two", "bits"])

    def repeated(held: list[np.ndarray]) -> pa.RecordBatch:
        values = np.concatenate(held)
        held.clear()
        values.sort()  # in place: a task's memory stays near that of the values themselves
        thirds = values[2:][values[2:] == values[:-2]]
        often = thirds[np.append(True, thirds[1:] != thirds[:-1])] if len(thirds) else thirds
        counts = np.searchsorted(values, often, "right") - np.searchsorted(values, often)
        return rows([pa.nulls(len(often), pa.int64()), counts, often.view(np.int64), np.zeros(len(often), np.int64)], None)

    held, total = [], 0
    for batch in batches:
        for ids, sets in _sets(batch):
            one, two = (np.array([f(x).sum(dtype=np.uint64) for x in sets], np.uint64).view(np.int64) for f in (np.asarray, mix))
            yield rows([ids, np.array([len(x) for x in sets]), one, two], [parities(x) for x in sets])
            held += sets
            total += sum(map(len, sets))
            if total > _COUNTED:
                yield repeated(held)
                total = 0
    if held:
        yield repeated(held)


def light_limit(sizes: dict[int, int], length: float) -> int:
    """The largest size at which a set counts as small.

    A small set has one key per pair of its rarest shingles, a large one a key per rare shingle,
    whose list costs its expected ``length`` to scan. Sets that can link with both kinds pay twice.
    ``sizes`` counts the sets of each size."""

    def cost(limit: int) -> float:
        pairs = sum(n * comb(s - needed(s) + 2, 2) for s, n in sizes.items() if 2 < s <= limit)
        return pairs + sum(n * (s - needed(s) + 1) * length for s, n in sizes.items() if s > 2 and s >= needed(limit + 1))

    return min(range(2, _LARGEST_LIGHT), key=cost)


def _postings(light: int, common: np.ndarray, rank: np.ndarray):
    """Keys of each set. Elements are ordered by how common they are, then by hash. Sets that share
    enough elements share one among the first few, or two if each gives one element more."""
    known = np.zeros(1 << 22, bool)
    known[(common >> np.uint64(42)).astype(np.int64)] = True
    heavy = needed(light + 1)

    def rarest(values: np.ndarray, most: int) -> np.ndarray:
        maybe = np.flatnonzero(known[(values >> np.uint64(42)).astype(np.int64)])
        if len(maybe):
            at = np.minimum(np.searchsorted(common, values[maybe]), len(common) - 1)
            found = common[at] == values[maybe]
            if found.any():
                order = np.zeros(len(values), np.int64)
                order[maybe[found]] = rank[at[found]]
                values = values[np.argsort(order, kind="stable")]
        return values[:most]

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, sets in (block for batch in batches for block in _sets(batch)):
            out: list[np.ndarray] = [np.zeros(0, np.uint64)]
            counts, sizes = np.zeros(len(ids), np.int64), np.array([len(x) for x in sets])
            for i, values in enumerate(sets):
                size = len(values)
                if size < 3:  # such sets link with equal sets only
                    continue
                first = rarest(values, size - needed(size) + 2)
                if size <= light:
                    a, b = np.triu_indices(len(first), 1)
                    low, high = np.minimum(first[a], first[b]), np.maximum(first[a], first[b])
                    out.append(mix(mix(low) + high))
                    counts[i] += len(a)
                if size >= heavy:
                    out.append(first[:-1])
                    counts[i] += len(first) - 1
            key = np.concatenate(out).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [pa.array(x) for x in (key, np.repeat(np.asarray(ids, np.int64), counts), np.repeat(sizes, counts))], ["key", "id", "size"]
            )

    return keys


def _full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text's set."""
    for ids, sets in (block for batch in batches for block in _sets(batch)):
        yield pa.RecordBatch.from_arrays([ids, pa.array([x.view(np.int64) for x in sets], pa.list_(pa.int64()))], ["id", "shingles"])


def link_texts(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key, n_shingles, component_id`` for every document: the number of its different shingles,
    and the smallest key reachable by links, itself included.

    Words are runs without spaces and control characters 0x09 to 0x0D, with A to Z in lower case;
    a shingle is five words in a row, or all words of a shorter text. Two documents link when 100
    times their common shingles are at least 75 times those that either has. Documents without
    words link with nothing; a null text is empty. ``key`` must be a bigint without nulls.

    Equal sets are joined first and compared once. Small sets are then looked up by pairs of their
    rarest shingles, and large ones by single rare shingles (see ``light_limit``), so a passage
    that many documents share doesn't bring them together. Candidates whose bitmaps differ too much can't
    link (see ``parities``); all others are compared in full. In long lists, bitmaps are compared in tiles."""
    source = documents.select(F.col(key).cast("bigint").alias("id"), F.col(text).alias("text"))
    rows = stored(source.mapInArrow(_summaries, _SUMMARY), "shingle-sets")
    sets = rows.where("id is not null")
    same = ["size", "one", "two"]
    classes = stored(sets.where("size > 0").groupBy(*same).agg(F.min("id").alias("first")), "equal-sets")

    often = (
        rows.where("id is null").groupBy("one").agg(F.sum("size").alias("texts"))
        .orderBy(F.desc("texts"), "one").limit(COMMON).toPandas()
    )
    values, texts = often["one"].to_numpy(np.int64).view(np.uint64), often["texts"].to_numpy(np.int64)
    order = np.argsort(values)
    # A histogram of small sizes; larger sets count as one size.
    spread = sets.groupBy(F.least("size", F.lit(2 * _LARGEST_LIGHT)).alias("size")).agg(F.count("*"), F.sum("size")).collect()
    total = sum(r[2] for r in spread) or 1
    length = 1 + float((texts.astype(float) ** 2).sum()) / total
    light = light_limit({r[0]: r[1] for r in spread}, length)

    chosen = perhaps_in(source, "id", classes, "first")
    postings = chosen.mapInArrow(_postings(light, values[order], texts[order]), "key bigint, id bigint, size bigint")

    def both(pairs: DataFrame, found: DataFrame) -> DataFrame:
        """``pairs`` (a, b) with the second column of ``found`` for each, as x and y."""
        return pairs.join(found.toDF("a", "x"), "a").join(found.toDF("b", "y"), "b")

    def rows_of(pairs: DataFrame, rows: DataFrame) -> DataFrame:
        return perhaps_in(rows, "id", pairs.select(F.explode(F.array("a", "b")).alias("id")), "id")

    def linked(near: DataFrame) -> DataFrame:
        full = rows_of(near, source).mapInArrow(_full_sets, "id bigint, shingles array<bigint>")
        common = F.size(F.array_intersect("x", "y")).cast("bigint")
        return both(near, full).where(LINK[0] * common >= LINK[1] * (F.size("x") + F.size("y") - common)).select("a", "b")

    def verify(pairs: DataFrame) -> DataFrame:
        maps = rows_of(pairs, sets).select("id", F.struct("size", "bits"))
        may = may_link(F.col("x.bits"), F.col("y.bits"), F.col("x.size") + F.col("y.size"))
        return linked(stored(both(pairs, maps).where(may).select("a", "b"), "near-pairs"))

    def compare(tiles: DataFrame) -> DataFrame:
        names = ["key", "low", "high"]
        maps = rows_of(tiles.select(F.col("id").alias("a"), F.col("id").alias("b")), sets).select("id", "size", "bits")
        met = paired_tiles(tiles.join(maps, "id")).select(*names, "tile", "id", "component", "size", "bits")
        near = met.repartition(*names).sortWithinPartitions(*names).mapInArrow(each_meeting(near_pairs), "a bigint, b bigint")
        return linked(stored(near.distinct(), "near-pairs"))

    groups = alike_components(postings, verify, compare, LINK[1] / LINK[0])
    return (
        sets.join(classes, same, "left")
        .join(groups.withColumnRenamed("id", "first"), "first", "left")
        .select(F.col("id").alias(key), F.col("size").alias("n_shingles"), F.coalesce("component", "first", "id").alias("component_id"))
    )
