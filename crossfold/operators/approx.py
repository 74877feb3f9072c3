"""Approximate summaries that combine map-side, so hot keys never gather in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crossfold.layout import DEFAULT_LAYOUT, Layout
from crossfold.operators.blocks import find_anchors, label
from crossfold.operators.facts import current_facts


def approx_distinct_sheets_per_product(grid: DataFrame, layout: Layout = DEFAULT_LAYOUT, lg_k: int = 14) -> DataFrame:
    """Distinct sheets holding a block of each product, from mergeable theta sketches.

    With ``lg_k = 14`` the sketch is exact for thousands of sheets and keeps a relative error
    near 1% for large ones. Repeated grid rows cannot change a distinct count, so the grid
    is not de-duplicated first."""
    anchors = find_anchors(grid, layout, dedupe=False)
    return anchors.groupBy("product").agg(
        F.theta_sketch_estimate(F.theta_sketch_agg("sheet_id", lg_k)).alias("sheets")
    )


def approx_volume_quantiles(history: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median, 90th and 99th percentile of current monthly volumes per product and unit.
    Each value is an input volume whose rank is within ``rows / accuracy`` of the exact one."""
    q = F.percentile_approx("volume", [0.5, 0.9, 0.99], accuracy)
    g = current_facts(history).groupBy("product", "unit").agg(F.count(F.lit(1)).alias("rows"), q.alias("_q"))
    return g.select(
        "product", "unit", "rows", F.get("_q", 0).alias("p50"), F.get("_q", 1).alias("p90"), F.get("_q", 2).alias("p99")
    )


def approx_frequent_labels(grid: DataFrame, layout: Layout = DEFAULT_LAYOUT, min_share: float = 0.001) -> DataFrame:
    """Column-B labels holding at least ``min_share`` of the distinct grid rows.

    Copies of a row share their label, so de-duplicating ``(sheet, row, label)`` needs no cell
    arrays. Counts are exact (partial aggregation per task, then one shuffle of one row per
    label and task); the row total is a scalar subquery, not a join."""
    rows = grid.select("sheet_id", "row_idx", label(layout).alias("label")).distinct()
    total = rows.select(F.count(F.lit(1)))
    counts = rows.where(F.col("label") != "").groupBy("label").agg(F.count(F.lit(1)).alias("rows"))
    return counts.where(F.col("rows") >= F.lit(min_share) * total.scalar())
