"""Connected components of a distributed list of links."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crossfold.llm.tables import stored

#: Links that a task joins at a time.
_AT_ONCE = 1 << 19


def stars(u: np.ndarray, v: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each id of the links (u, v) that isn't the smallest of its component there, and that smallest id."""
    ids, places = np.unique(np.concatenate([u, v]), return_inverse=True)
    a, b = places[: len(u)], places[len(u) :]
    least = np.arange(len(ids))
    while True:
        x, y = least[a], least[b]
        if (x == y).all():
            rest = np.flatnonzero(least != np.arange(len(ids)))
            return ids[rest], ids[least[rest]]
        np.minimum.at(least, np.maximum(x, y), np.minimum(x, y))
        while (least[least] != least).any():
            least = least[least]


def _joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links (u, v) as stars, as far as a task's own links show."""

    def joined(held: list[pa.RecordBatch]) -> pa.RecordBatch:
        u, v = (np.concatenate([np.asarray(b.column(i), np.int64) for b in held]) for i in (0, 1))
        return pa.RecordBatch.from_arrays([pa.array(x) for x in stars(u, v)], ["u", "v"])

    held, rows = [], 0
    for batch in batches:
        held.append(batch)
        rows += batch.num_rows
        if rows >= _AT_ONCE:
            yield joined(held)
            held, rows = [], 0
    if rows:
        yield joined(held)


def _with_least(links: DataFrame) -> DataFrame:
    """Each link (u, v) with ``least``, the smallest v of its u."""
    return links.join(links.groupBy("u").agg(F.min("v").alias("least")), "u")


def _ends(first: tuple, second: tuple, names: list[str]) -> Column:
    """Two rows for each link; numbers stand for themselves."""
    rows = (
        F.struct(*((F.lit(x) if isinstance(x, int) else F.col(x)).alias(n) for x, n in zip(row, names)))
        for row in (first, second)
    )
    return F.inline(F.array(*rows))


def components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``id, component``: the smallest id reachable from each id by ``links``, for every id
    that is not itself the smallest of its component. Ids without links are not listed.

    Every task first joins the links it holds, at most ``_AT_ONCE`` at a time; there are as many tasks as that
    takes, so few rounds are left. Then large-star and small-star steps alternate:
    every id hands its larger, then its smaller neighbours to the smallest one, until only stars
    are left. Each step is a grouped minimum and a join, so no component is ever gathered in one
    place; each round is written to the shared work folder."""
    now = links.select(F.greatest(a, b).cast("bigint").alias("u"), F.least(a, b).cast("bigint").alias("v")).where("u > v")
    while True:
        now = stored(now, "links")
        tasks = now.count() // _AT_ONCE + 1
        now = stored(now.coalesce(tasks).mapInArrow(_joined, "u bigint, v bigint").distinct(), "links")
        # In stars, an id has one smaller neighbour or larger ones, not both.
        roles = now.select(_ends(("u", 1, 0), ("v", 0, 1), ["id", "below", "above"])).groupBy("id")
        found = roles.agg(F.sum("below").alias("below"), F.max("above").alias("above"))
        if not found.where("below > 0 and below + above > 1").count():
            return now.select(F.col("u").alias("id"), F.col("v").alias("component"))
        both = now.select(_ends(("u", "v"), ("v", "u"), ["u", "v"]))
        large = _with_least(both).where("v > u").select(F.col("v").alias("u"), F.least("u", "least").alias("v")).distinct()
        now = _with_least(large).select(_ends(("u", "least"), ("v", "least"), ["u", "v"])).where("u > v")
