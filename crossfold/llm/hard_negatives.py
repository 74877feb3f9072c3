"""Hard negatives: rows of another label that score high against an anchor, but clearly below a positive.

Anchors hang on a spanning tree of short edges. A row's score against one anchor bounds its score against
the next: they differ by no more than the edge's length times the row's norm. So only rows whose bounds
reach a window that is asked for are scored again."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crossfold.llm.tables import stored

#: Anchors on one tree, and most rows that a task compares with them.
TREE, MOST_ROWS = 1024, 1 << 16
#: Integer scores are exact below this bound.
_LIMIT = 2.0**53
_TREES = "block int, id bigint, label bigint, vector array<double>, place int, parent int, edge double"
_FOUND = "anchor bigint, window bigint, given bigint, id bigint, score bigint"


def _matrix(vectors: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """One row per vector; shorter ones end in zeros."""
    held = vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    sizes = np.asarray(pc.list_value_length(held), np.int64)
    out = np.zeros((len(held), int(sizes.max(initial=1))))
    place = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    out[np.repeat(np.arange(len(held)), sizes), place] = np.asarray(held.flatten())
    return out


def spanning_tree(points: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The minimum spanning tree of ``points``: their order, each one's parent as a place in that order
    (-1 for the root), and the length of the edge to it.

    Parents come first. A parent's largest branch comes last, so that on the way through the order few
    points at a time have branches to come."""
    n = len(points)
    near, parent = np.full(n, np.inf), np.full(n, -1)
    left, found = np.ones(n, bool), [0]
    left[0] = False
    while len(found) < n:
        length = np.sqrt(((points - points[found[-1]]) ** 2).sum(1))
        closer = left & (length < near)
        near[closer], parent[closer] = length[closer], found[-1]
        found.append(int(np.argmin(np.where(left, near, np.inf))))
        left[found[-1]] = False
    size = np.ones(n, np.int64)
    children: list[list[int]] = [[] for _ in range(n)]
    for i in found[:0:-1]:
        size[parent[i]] += size[i]
        children[parent[i]].append(i)
    order, waiting = [], [0]
    while waiting:
        order.append(waiting.pop())
        waiting += sorted(children[order[-1]], key=lambda i: -size[i])
    place = np.empty(n, np.int64)
    place[order] = np.arange(n)
    return np.array(order), np.where(parent[order] < 0, -1, place[parent[order]]), np.where(parent[order] < 0, 0.0, near[order])


def _tree(anchors: pa.Table) -> pa.Table:
    order, parent, edge = spanning_tree(_matrix(anchors.column("vector")))
    rows = anchors.take(pa.array(order))
    for name, values, kind in (("place", range(len(order)), pa.int32()), ("parent", parent, pa.int32()), ("edge", edge, pa.float64())):
        rows = rows.append_column(name, pa.array(values, kind))
    return rows


def _first(scores: np.ndarray, count: int) -> np.ndarray:
    """Places of the ``count`` highest scores; of equal ones the first."""
    if len(scores) > count:
        held = np.flatnonzero(scores >= np.partition(scores, -count)[-count])
    else:
        held = np.arange(len(scores))
    return held[np.argsort(-scores[held], kind="stable")][:count]


def reaching(least: np.ndarray, most: np.ndarray, windows: list[tuple[float, float]], count: int) -> np.ndarray:
    """True for rows whose bounds leave open that they are among the ``count`` highest scores of a window."""
    wanted = np.zeros(len(least), bool)
    for low, high in windows:
        sure = least[(least >= low) & (most <= high)]
        if len(sure) >= count:  # so many score at least this
            low = np.partition(sure, -count)[-count]
        wanted |= (most >= low) & (least <= high)
    return wanted


def _best(count: int, same_label: bool):
    """For each window of each anchor of a tree, the first ``count`` rows whose scores lie in it."""

    def run(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        found: list[tuple[np.ndarray, ...]] = []
        if anchors.num_rows and rows.num_rows:
            anchors, rows = anchors.sort_by("place"), rows.sort_by("id")
            both = _matrix(pa.chunked_array([*anchors.column("vector").chunks, *rows.column("vector").chunks]))
            tips, points = both[: anchors.num_rows], both[anchors.num_rows :]
            norms = np.sqrt((points**2).sum(1)) * (1 + 1e-9)
            ids, labels = rows.column("id").to_numpy(), rows.column("label").to_numpy()
            parent, edge = anchors.column("parent").to_numpy(), anchors.column("edge").to_numpy()
            last_child = {int(p): i for i, p in enumerate(parent)}
            bounds = {-1: (np.full(len(ids), -np.inf), np.full(len(ids), np.inf))}
            names, own = anchors.column("id").to_pylist(), anchors.column("label").to_numpy()
            for i, windows in enumerate(anchors.column("windows").to_pylist()):
                up = int(parent[i])
                least, most = bounds[up]
                if up >= 0:
                    least, most = least - edge[i] * norms, most + edge[i] * norms
                else:
                    least, most = least.copy(), most.copy()
                allowed = (labels == own[i]) & (ids != names[i]) if same_label else labels != own[i]
                at = np.flatnonzero(allowed)
                at = at[reaching(least[at], most[at], [(w["low"], w["high"]) for w in windows], count)]
                scores = points[at] @ tips[i]
                least[at] = most[at] = scores
                for w in windows:
                    inside = np.flatnonzero((scores >= w["low"]) & (scores <= w["high"]))
                    first = inside[_first(scores[inside], count)]
                    given = np.full((3, len(first)), [[names[i]], [w["name"]], [w["given"]]], np.int64)
                    found.append((*given, ids[at[first]], scores[first].astype(np.int64)))
                if last_child.get(up) == i:
                    del bounds[up]
                if i in last_child:
                    bounds[i] = (least, most)
        columns = [np.concatenate([np.zeros(0, np.int64), *(f[c] for f in found)]) for c in range(5)]
        return pa.table(columns, names=["anchor", "window", "given", "id", "score"])

    return run


def _matches(rows: DataFrame, trees: DataFrame, blocks: int, parts: int, count: int, same_label: bool) -> DataFrame:
    """``anchor, window, given, id, score, rank`` for the windows in ``trees``, over all ``rows``."""
    part = F.pmod(F.xxhash64("id"), F.lit(parts)).cast("int").alias("part")
    met = rows.select(F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"), part, "id", "label", "vector")
    spread = trees.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    keys = ["block", "part"]
    found = spread.groupBy(*keys).cogroup(met.groupBy(*keys)).applyInArrow(_best(count, same_label), _FOUND)
    order = Window.partitionBy("anchor", "window").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def mine_hard_negatives(
    vectors: DataFrame,
    anchors: Column,
    key: str = "vec_id",
    vector: str = "embedding",
    label: str = "label",
    positives: int = 5,
    negatives: int = 10,
    percent: tuple[int, int] = (30, 90),
    scale: int = 256,
) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    Rows for which ``anchors`` is true are compared with all rows. Components are rounded down to
    integers after multiplication by ``scale``, and a score is the inner product; higher scores come
    first, then smaller keys. An anchor's positives are its first ``positives`` other rows of its label.
    For each of them come the first ``negatives`` rows of other labels that score between ``percent``
    of the positive's score; below zero there are none.

    Rows without a key, label or vector, or with a component that is null or not finite, take no part. Of rows
    with equal keys one is used. A shorter vector counts as if it ended in zeros. Scores must stay below 2**53.

    Anchors are dealt to trees of about ``TREE``, and each tree meets the rows in parts of at most about
    ``MOST_ROWS``, so a task's memory doesn't depend on the table. The work is that of all anchors with all rows,
    less what the bounds save."""
    given = vectors.select(
        F.col(key).cast("bigint").alias("id"), F.col(label).cast("bigint").alias("label"),
        F.transform(F.col(vector), lambda x: x.cast("double")).alias("vector"), F.coalesce(anchors, F.lit(False)).alias("anchor"),
    )
    bad = F.exists("vector", lambda x: x.isNull() | x.isNaN() | (F.abs(x) == float("inf")))
    whole = given.where("id is not null and label is not null and vector is not null").where(~bad)
    one = whole.groupBy("id").agg(F.max(F.struct("label", "vector", "anchor")).alias("_r")).select("id", "_r.*")
    scaled = F.transform("vector", lambda x: F.floor(x * scale).cast("double"))
    rows = stored(one.withColumn("vector", scaled), "scaled-vectors")
    total, tips = rows.agg(F.count("*"), F.count_if("anchor")).first()
    blocks = max(1, -(-tips // TREE))
    # More rows a part send fewer results; fewer rows a part keep more tasks busy.
    parts = max(1, round(total**0.5 / 32), -(-total // MOST_ROWS))
    block = F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int").alias("block")
    trees = stored(rows.where("anchor").select(block, "id", "label", "vector").groupBy("block").applyInArrow(_tree, _TREES), "anchor-trees")

    def windows(name: Column, score: Column, low: Column, high: Column) -> Column:
        return F.struct(name.alias("name"), score.alias("given"), low.cast("double").alias("low"), high.cast("double").alias("high"))

    zero = F.lit(0).cast("bigint")
    every = trees.withColumn("windows", F.array(windows(zero, zero, F.lit(-_LIMIT), F.lit(_LIMIT))))
    near = stored(_matches(rows, every, blocks, parts, positives, True), "positives")
    least, most = (F.col("score") * p / 100 for p in percent)
    asked = near.groupBy(F.col("anchor").alias("id")).agg(F.collect_list(windows(F.col("id"), F.col("score"), F.ceil(least), F.floor(most))).alias("windows"))
    found = _matches(rows, trees.join(asked, "id", "left").withColumn("windows", F.coalesce("windows", F.array())), blocks, parts, negatives, False)
    return found.select(
        F.col("anchor").alias("anchor_id"), F.col("window").alias("positive_id"), "rank", F.col("id").alias("negative_id"),
        F.col("given").alias("positive_score"), F.col("score").alias("negative_score"),
    )
