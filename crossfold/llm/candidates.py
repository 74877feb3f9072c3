"""From inverted lists to connected components, without listing all pairs of a list.

A posting says that a row has a key; rows that share a key may be alike. Lists of a few rows are
compared pair by pair. In a longer list every row is first compared with its neighbours and the
list's first row. What is left are lists whose rows are still in different components: all such rows
are compared with each other in tiles. So a list whose rows are all alike costs in
proportion to its length."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crossfold.llm.components import components
from crossfold.llm.tables import stored
from crossfold.llm.words import mix

#: Longest list that is compared pair by pair.
SHORT = 8
#: Rows of a longer list that are compared with as many others at a time.
TILE = 512
LISTS_SCHEMA = "key bigint, a bigint, b bigint, shared bigint, short bigint"


def _rows(key: np.ndarray | None, *columns: np.ndarray) -> pa.RecordBatch:
    keys = pa.nulls(len(columns[0]), pa.int64()) if key is None else pa.array(key, pa.int64())
    return pa.RecordBatch.from_arrays([keys, *(pa.array(x, pa.int64()) for x in columns)], ["key", "a", "b", "shared", "short"])


def _list_links(share: float) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Reads postings (key, id, size) in order. Gives pairs a > b of rows that share keys, with
    the number of such keys and how many of them are not known to have long lists, and for lists longer than
    ``SHORT`` their postings, as key, a = id and b = size. Pairs whose smaller size is under ``share`` of the larger are left out."""

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros((5, 0), np.int64)  # key, id, size, place in the list, and the list's first row:
        first_of = np.zeros((2, 0), np.int64)  # its id and size
        for batch in batches:
            if not batch.num_rows:
                continue
            new = np.stack([np.asarray(c, np.int64) for c in batch.columns])
            kept = held.shape[1]
            rows = np.concatenate([held[:3], new], 1)
            key, ids, size = rows
            n = len(key)
            opens = np.append(True, key[1:] != key[:-1])
            start = np.maximum.accumulate(np.where(opens, np.arange(n), 0))
            place = np.arange(n) - start
            first = np.stack([ids[start], size[start]])
            if kept:
                same = start == 0
                place[same] += held[3, 0]
                first[:, same] = first_of[:, :1]
            fresh = np.arange(n) >= kept
            ends = np.flatnonzero(np.append(key[1:] != key[:-1], True))
            brief = np.repeat(place[ends] < SHORT, np.diff(ends, prepend=-1))
            a, b, sizes, short = [], [], [], []
            for d in range(1, SHORT):
                at = np.flatnonzero(fresh[d:] & (key[d:] == key[:-d])) + d
                a.append(ids[at])
                b.append(ids[at - d])
                sizes.append(np.stack([size[at], size[at - d]]))
                short.append(brief[at])
            far = np.flatnonzero(fresh & (place >= SHORT))
            a.append(ids[far])
            b.append(first[0, far])
            sizes.append(np.stack([size[far], first[1, far]]))
            short.append(brief[far])
            a, b, sizes, short = np.concatenate(a), np.concatenate(b), np.concatenate(sizes, 1), np.concatenate(short)
            good = (a != b) & (sizes.min(0) >= share * sizes.max(0))
            a, b = a[good], b[good]
            _, one, pair, shared = np.unique(
                mix(a.view(np.uint64)) + b.view(np.uint64), return_index=True, return_inverse=True, return_counts=True
            )
            yield _rows(None, a[one], b[one], shared, np.bincount(pair[short[good]], minlength=len(one)))
            tenth = far[place[far] == SHORT]
            long = np.concatenate([far, *(tenth - d for d in range(1, SHORT + 1))])
            if len(long):
                yield _rows(key[long], ids[long], size[long], *np.ones((2, len(long)), np.int64))
            last = slice(max(0, n - SHORT), n)
            held, first_of = np.stack([key, ids, size, place, place])[:, last], first[:, last]

    return links


def _apart(pairs: DataFrame, groups: DataFrame) -> DataFrame:
    """``pairs`` (a, b) that ``groups`` (id, component) doesn't join."""
    for side in ("a", "b"):
        named = groups.select(F.col("id").alias(side), F.col("component").alias(f"_{side}"))
        pairs = pairs.join(named, side, "left").withColumn(f"_{side}", F.coalesce(f"_{side}", side))
    return pairs.where("_a != _b").select("a", "b")


def _linked_lists(postings: DataFrame, share: float) -> DataFrame:
    ordered = postings.repartition("key").sortWithinPartitions("key", "id")
    return ordered.mapInArrow(_list_links(share), LISTS_SCHEMA)


def _tiles(postings: DataFrame, groups: DataFrame) -> DataFrame:
    """``id, component, key, main, rest, tile`` for the rows of lists with several components. The
    largest component is in the tiles from 0 to ``main - 1``, and all others in ``rest`` more."""
    named = postings.select("key", "id").join(groups, "id", "left").withColumn("component", F.coalesce("component", "id"))
    most = (
        named.groupBy("key", "component").count().groupBy("key")
        .agg(F.max_by("component", "count").alias("_most"), F.max("count").alias("_in"), F.sum("count").alias("_all"))
        .where("_all > _in")
        .select("key", "_most", F.ceil(F.col("_in") / TILE).alias("main"), F.ceil((F.col("_all") - F.col("_in")) / TILE).alias("rest"))
    )
    place = F.xxhash64("id", F.lit("tile"))
    tile = F.when(F.col("component") == F.col("_most"), F.pmod(place, "main")).otherwise(F.col("main") + F.pmod(place, "rest"))
    return named.join(most, "key").withColumn("tile", tile).drop("_most")


def paired_tiles(tiles: DataFrame) -> DataFrame:
    """The rows of ``tiles`` once for each tile that theirs meets, with ``low`` and ``high``, the numbers
    of both. Tiles of a list's largest component meet only the others."""
    first = F.when(F.col("tile") < F.col("main"), F.col("main")).otherwise(F.lit(0))
    met = tiles.withColumn("_met", F.explode(F.sequence(first, F.col("main") + F.col("rest") - 1)))
    return met.withColumns({"low": F.least("tile", "_met"), "high": F.greatest("tile", "_met")}).drop("_met", "main", "rest")


def each_meeting(
    compare: Callable[[pa.Table], pa.RecordBatch],
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Reads rows of ``paired_tiles`` in the order of key, low and high, and gives what ``compare`` returns for
    the rows of each two tiles that meet."""

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            if not batch.num_rows:
                continue
            new = pa.Table.from_batches([batch])
            held = new if held is None else pa.concat_tables([held, new])
            names = np.stack([held.column(c).to_numpy() for c in ("key", "low", "high")])
            ends = np.flatnonzero((names[:, 1:] != names[:, :-1]).any(0)) + 1
            for a, b in zip([0, *ends[:-1]], ends):
                yield compare(held.slice(a, b - a))
            if len(ends):
                held = held.slice(ends[-1])
        if held is not None:
            yield compare(held)

    return compared


def alike_components(
    postings: DataFrame,
    verify: Callable[[DataFrame], DataFrame],
    compare: Callable[[DataFrame], DataFrame],
    share: float = 0.0,
) -> DataFrame:
    """``id, component`` (the smallest id reachable) for the rows that have links.

    ``postings``: key, id, size. ``verify`` takes pairs (a, b) and returns those that are links.
    ``compare`` takes the rows of long lists that links don't join yet, in tiles for ``paired_tiles``,
    and returns links (a, b) that join what is alike. So every pair that shares a key, and whose sizes allow
    it by ``share``, is compared or already joined, and the pairs of long lists are never written. Repeated
    postings count once."""
    lists = stored(_linked_lists(postings.select("key", "id", F.col("size").cast("bigint")), share), "lists")
    pairs = lists.where("key is null").groupBy("a", "b").agg(F.sum("shared").alias("shared"), F.sum("short").alias("short"))
    # First each row with the one it shares most with: that joins most groups.
    likely = stored(pairs.groupBy("a").agg(F.max_by("b", F.struct("shared", -F.col("b"))).alias("b")), "likely-pairs")
    links = stored(verify(likely), "near-links")
    groups = components(links)
    # Pairs that only long lists give are compared in tiles.
    rest = stored(_apart(pairs.where("short > 0").select("a", "b").join(likely, ["a", "b"], "left_anti"), groups), "other-pairs")
    more = [] if rest.isEmpty() else [verify(rest)]
    long = lists.where("key is not null").select("key", F.col("a").alias("id")).distinct()
    tiles = stored(_tiles(long, groups), "tiles")
    more += [] if tiles.isEmpty() else [compare(tiles)]
    if not more:
        return groups
    return components(reduce(DataFrame.unionByName, more, groups.toDF("a", "b")))
