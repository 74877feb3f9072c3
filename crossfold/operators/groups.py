"""Connected groups of overlapping blocks.

Blocks have a fixed height, so two blocks of a sheet overlap exactly when their anchors are
fewer than ``height`` rows apart, and a group is a maximal run of anchors with gaps below
``height``: a run starts at an anchor whose previous anchor is ``height`` or more rows
above it (or that has none), and every block belongs to the nearest start at or above it.

Both lookups ("previous anchor" and "nearest start above") are done in two levels: a
window within chunks of ``chunk`` rows of a sheet, and, for the first anchors of a chunk,
a value carried from the summaries of the sheet's earlier chunks. Chunk windows share one
partitioning, and the per-sheet window runs over one summary row per chunk, so a sheet with
a very large number of blocks never lands in a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crossfold.layout import BLOCK_KEY, DEFAULT_LAYOUT, Layout
from crossfold.operators.blocks import find_anchors


def _carried(summaries: DataFrame, column: str, name: str) -> DataFrame:
    """Per (sheet, chunk), the maximum of ``column`` over the sheet's earlier chunks."""
    before = Window.partitionBy("sheet_id").orderBy("_c").rowsBetween(Window.unboundedPreceding, -1)
    return summaries.select("sheet_id", "_c", F.max(column).over(before).alias(name))


def overlapping_block_groups(grid: DataFrame, layout: Layout = DEFAULT_LAYOUT, chunk: int = 4096) -> DataFrame:
    blocks = find_anchors(grid, layout).select(*BLOCK_KEY)
    anchors = (
        blocks.select("sheet_id", "anchor_idx")
        .distinct()
        .withColumn("_c", F.floor(F.col("anchor_idx") / chunk))
        .repartition("sheet_id", "_c")
    )
    in_chunk = Window.partitionBy("sheet_id", "_c").orderBy("anchor_idx")
    with_prev = anchors.withColumn("_prev", F.lag("anchor_idx").over(in_chunk))
    last = with_prev.groupBy("sheet_id", "_c").agg(F.max("anchor_idx").alias("_last"))
    prev = with_prev.join(_carried(last, "_last", "_prev_chunk"), ["sheet_id", "_c"])
    gap = F.col("anchor_idx") - F.coalesce(F.col("_prev"), F.col("_prev_chunk"))
    flagged = prev.withColumn(
        "_start", F.when(gap.isNull() | (gap >= layout.height), F.col("anchor_idx"))
    )
    running = flagged.withColumn(
        "_local", F.max("_start").over(in_chunk.rowsBetween(Window.unboundedPreceding, 0))
    )
    starts = flagged.groupBy("sheet_id", "_c").agg(F.max("_start").alias("_chunk_start"))
    first = running.join(_carried(starts, "_chunk_start", "_carried_start"), ["sheet_id", "_c"]).select(
        "sheet_id", "anchor_idx", F.coalesce("_local", "_carried_start").alias("group_first")
    )
    labelled = blocks.join(first, ["sheet_id", "anchor_idx"])
    sizes = labelled.groupBy("sheet_id", "group_first").agg(F.count(F.lit(1)).alias("group_size"))
    return labelled.join(sizes, ["sheet_id", "group_first"]).select(*BLOCK_KEY, "group_first", "group_size")


OVERLAPPING_BLOCK_GROUPS_SQL = """
WITH g AS (SELECT sheet_id, row_idx, any_value(cells) AS cells FROM sheet_grid GROUP BY sheet_id, row_idx),
pat(product) AS (VALUES ('ÓLEO DIESEL TOTAL'), ('GLP TOTAL')),
b AS (SELECT g.sheet_id, g.row_idx AS anchor_idx, pat.product
      FROM g JOIN pat ON contains(coalesce(g.cells[2], ''), pat.product)),
p AS (SELECT DISTINCT sheet_id, anchor_idx FROM b),
s AS (SELECT *, CASE WHEN anchor_idx - lag(anchor_idx) OVER (PARTITION BY sheet_id ORDER BY anchor_idx) <= 17
                     THEN 0 ELSE 1 END AS is_start FROM p),
r AS (SELECT *, sum(is_start) OVER (PARTITION BY sheet_id ORDER BY anchor_idx) AS grp FROM s),
f AS (SELECT *, min(anchor_idx) OVER (PARTITION BY sheet_id, grp) AS group_first FROM r),
j AS (SELECT b.sheet_id, b.anchor_idx, b.product, f.group_first FROM b JOIN f USING (sheet_id, anchor_idx))
SELECT sheet_id, anchor_idx, product, group_first,
       count(*) OVER (PARTITION BY sheet_id, group_first) AS group_size
FROM j
"""
