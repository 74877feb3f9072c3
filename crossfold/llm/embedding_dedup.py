"""Near-duplicate vectors by sorted projection passes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crossfold.llm.components import components
from crossfold.llm.tables import stored

#: Passes are planned so that this share of close pairs meets, even if a third of all vectors
#: have a cosine of 0.8 with each other.
RECALL = 0.999
LEAST_PASSES = 12
WINDOW = 1024
BITS = 48


def _unit(vector: np.ndarray | None) -> list[float] | None:
    """``vector`` at length 1 in double precision, or None if it has no direction."""
    if vector is None or not len(vector):
        return None
    x = np.asarray(vector, float)
    if not np.isfinite(x).all() or not (top := np.abs(x).max()):
        return None
    x = x / top
    return (x / np.sqrt(x @ x)).tolist()


def _joined(pairs: tuple[np.ndarray, np.ndarray], ids: np.ndarray) -> np.ndarray:
    """For each of ``ids``, the smallest one reachable by ``pairs`` of positions."""
    a, b = pairs
    least = ids.copy()
    while True:
        before = least.copy()
        np.minimum.at(least, a, least[b])
        np.minimum.at(least, b, least[a])
        if (before == least).all():
            return least


def _alike(left: list, right: list, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the pairs whose cosine reaches ``threshold``; vectors of different length
    are not alike."""
    sizes = np.array([len(x) for x in left]), np.array([len(x) for x in right])
    found = []
    for size in np.intersect1d(*sizes):
        a, b = (np.flatnonzero(s == size) for s in sizes)
        near = np.stack([left[i] for i in a]) @ np.stack([right[i] for i in b]).T >= threshold
        i, j = np.nonzero(near)
        found.append((a[i], b[j]))
    empty = np.zeros(0, np.int64)
    return tuple(np.concatenate([empty, *(f[k] for f in found)]).astype(np.int64) for k in (0, 1))


def passes_for(count: int) -> int:
    """How many passes bring ``RECALL`` of the close pairs among ``count`` vectors within a window.

    In such a third, a random plane leaves 88 % of close pairs and 72 % of others on one side, so a
    pass that narrows it to a window keeps a close pair with this chance."""
    chance = min(0.99, (3 * WINDOW / max(count, 1)) ** (np.log(0.88) / np.log(0.72)))
    return max(LEAST_PASSES, int(np.ceil(np.log(1 - RECALL) / np.log(1 - chance))))


def _centres(units: DataFrame) -> dict[int, np.ndarray]:
    """The mean vector of each length."""

    def sums(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total: dict[int, list] = {}
        for frame in frames:
            for size, rows in frame["unit"].groupby(frame["unit"].str.len()):
                held = total.setdefault(size, [0, 0.0])
                held[0] += len(rows)
                held[1] = held[1] + np.stack(rows).sum(0)
        yield pd.DataFrame(
            [(size, at, x, n) for size, (n, whole) in total.items() for at, x in enumerate(whole)], columns=["size", "at", "x", "n"]
        )

    rows = units.select("unit").mapInPandas(sums, "size int, at int, x double, n bigint").groupBy("size", "at")
    means = rows.agg((F.sum("x") / F.sum("n")).alias("x")).orderBy("size", "at").toPandas()
    return {int(size): part["x"].to_numpy() for size, part in means.groupby("size")}


def _window_links(units: DataFrame, threshold: float) -> DataFrame:
    """Links found among neighbours in the orders of all passes' random hashes."""
    passes, centres = passes_for(units.count()), _centres(units)

    def places(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for size, rows in frame.groupby(frame["unit"].str.len()):
                vectors = np.stack(rows["unit"]) - centres[size]
                for number in range(passes):
                    planes = np.random.default_rng([number, int(size)]).normal(size=(int(size), BITS))
                    place = (vectors @ planes > 0) @ (1 << np.arange(BITS, dtype=np.int64)[::-1])
                    yield pd.DataFrame({"pass": number, "place": place, "id": rows["id"].to_numpy()})

    keys = ["pass", "place", "id"]
    ordered = units.select("id", "unit").mapInPandas(places, "pass int, place bigint, id bigint")
    ordered = ordered.repartitionByRange(*keys).sortWithinPartitions(*keys).select("id", F.monotonically_increasing_id().alias("at"))
    ordered = stored(ordered, "vector-orders").withColumn("part", F.shiftright("at", 33))
    # Numbers run on over the edges of partitions, so windows do too.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = ordered.groupBy("part").count().select("part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"))
    number = F.col("start") + F.col("at").bitwiseAND((1 << 33) - 1)
    blocks = ordered.join(F.broadcast(starts), "part").select("id", F.floor(number / WINDOW).alias("own"))
    met = blocks.withColumn("block", F.explode(F.array("own", F.col("own") + 1))).join(units.select("id", "unit"), "id")

    def links(rows: pd.DataFrame) -> pd.DataFrame:
        new = np.flatnonzero(rows["own"] == rows["block"])
        ids, vectors = rows["id"].to_numpy(), list(rows["unit"])
        i, j = _alike([vectors[x] for x in new], vectors, threshold)
        least = _joined((new[i], j), ids)
        return pd.DataFrame({"a": ids, "b": least})[ids != least]

    def near(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = None
        for frame in frames:
            frame = frame if rest is None else pd.concat([rest, frame], ignore_index=True)
            runs = np.flatnonzero(frame["block"].diff().fillna(1).to_numpy())
            for a, b in zip(runs[:-1], runs[1:]):
                yield links(frame.iloc[a:b])
            rest = frame.iloc[runs[-1] :] if len(runs) else None
        if rest is not None:
            yield links(rest)

    return met.repartition("block").sortWithinPartitions("block").mapInPandas(near, "a bigint, b bigint")


def _link_counts(units: DataFrame, groups: DataFrame, threshold: float) -> DataFrame:
    """``id, linked``: the number of rows that each vector of a component links with directly.
    A component is compared in tiles of about ``WINDOW`` vectors, each pair of tiles by itself."""
    tiles = groups.groupBy("component").agg(F.ceil(F.count("*") / WINDOW).alias("tiles"))
    tiled = (
        groups.join(tiles, "component")
        .join(units, "id")
        .withColumn("tile", F.pmod(F.xxhash64("id"), F.col("tiles")))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
        .withColumns({"low": F.least("tile", "other"), "high": F.greatest("tile", "other")})
    )
    keys = ["component", "low", "high"]

    def count(rows: pd.DataFrame) -> pd.DataFrame:
        i, j = _alike(list(rows["unit"]), list(rows["unit"]), threshold)
        ids, copies, tile = (rows[c].to_numpy() for c in ("id", "copies", "tile"))
        # A tile's own pairs count where it meets itself.
        good = (i != j) & ((tile[i] != tile[j]) | (rows["low"].iloc[0] == rows["high"].iloc[0]))
        return pd.DataFrame({"id": ids, "linked": np.bincount(i[good], copies[j[good]], len(ids)).astype(np.int64)})

    def counted(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = None
        for frame in frames:
            frame = frame if rest is None else pd.concat([rest, frame], ignore_index=True)
            runs = np.flatnonzero((frame[keys] != frame[keys].shift()).any(axis=1).to_numpy())
            done = [count(frame.iloc[a:b]) for a, b in zip(runs[:-1], runs[1:])]
            rest = frame.iloc[runs[-1] :] if len(runs) else None
            if done:
                yield pd.concat(done)
        if rest is not None:
            yield count(rest)

    return (
        tiled.select(*keys, "id", "unit", "copies", "tile")
        .repartition(*keys)
        .sortWithinPartitions(*keys, "id")
        .mapInPandas(counted, "id bigint, linked bigint")
        .groupBy("id")
        .agg(F.sum("linked").alias("linked"))
    )


def link_vectors(rows: DataFrame, key: str = "vec_id", vector: str = "embedding", threshold: float = 0.95) -> DataFrame:
    """``key, n_links, component_id, kept`` for every vector: how many others have a cosine of at
    least ``threshold`` with it, the smallest key reachable by such links, and whether it is that.

    Each pass sorts the centred vectors by the signs of random projections, one after the other, and
    compares each with at least ``WINDOW`` neighbours before it. Larger tables take more passes. What the passes link
    is joined into components, and links are counted within each component, so a vector's count
    doesn't depend on the passes once its component is found. Equal vectors are compared once.

    Vectors that are null, empty or zero or hold null or non-finite numbers link with nothing, nor
    do vectors of different length. ``key`` must be a bigint without nulls or repeats."""

    @F.pandas_udf("array<double>")
    def unit(vectors: pd.Series) -> pd.Series:
        return pd.Series([_unit(x) for x in vectors], dtype="object")

    clean = F.when(~F.exists(vector, lambda x: x.isNull()), F.col(vector).cast("array<double>"))
    named = stored(rows.select(F.col(key).alias("id"), unit(clean).alias("unit")), "unit-vectors")
    valid = named.where("unit is not null")
    units = stored(valid.groupBy("unit").agg(F.min("id").alias("first"), F.count("*").alias("copies")), "distinct-vectors")
    own = named.join(units, "unit", "left").select("id", "first", F.coalesce("copies", F.lit(1)).alias("copies"))
    units = units.withColumnRenamed("first", "id")
    joined = components(_window_links(units, threshold))
    roots = joined.select(F.col("component").alias("id"), "component").distinct()
    groups = stored(joined.unionByName(roots), "vector-groups")
    counts = _link_counts(units, groups, threshold)
    return (
        own.join(groups.join(counts, "id", "left").withColumnRenamed("id", "first"), "first", "left")
        .select(
            F.col("id").alias(key),
            (F.coalesce("linked", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component", "first", "id").alias("component_id"),
        )
        .withColumn("kept", F.col(key) == F.col("component_id"))
    )
