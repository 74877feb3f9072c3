"""Operators on the decoded sheet grid: ``sheet_id, row_idx, cells``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def dedupe_grid_rows(grid: DataFrame) -> DataFrame:
    """One row per distinct ``(sheet_id, row_idx)`` with its cells and how many copies it had.

    Copies of a position are identical, so any of them may stand for the rest. The
    aggregation combines map-side before the shuffle, so a sheet that was landed many times
    costs one row per position and task."""
    return grid.groupBy("sheet_id", "row_idx").agg(
        F.any_value("cells").alias("cells"), F.count(F.lit(1)).alias("copies")
    )


def distinct_grid(grid: DataFrame) -> DataFrame:
    """The grid with every position once (no copy count)."""
    return grid.select("sheet_id", "row_idx", "cells").dropDuplicates(["sheet_id", "row_idx"])


def sheet_profile(grid: DataFrame) -> DataFrame:
    """Per sheet: distinct rows, repeated copies, blank rows, first/last row and width.

    One partial aggregation per position, then one per sheet; a very large sheet is
    combined map-side in both steps and never gathered into one task."""
    per_row = grid.groupBy("sheet_id", "row_idx").agg(
        F.count(F.lit(1)).alias("copies"),
        F.max(F.size("cells")).alias("width"),
        F.bool_and(F.forall("cells", lambda c: c == "")).alias("blank"),
    )
    return per_row.groupBy("sheet_id").agg(
        F.count(F.lit(1)).alias("rows"),
        (F.sum("copies") - F.count(F.lit(1))).alias("repeats"),
        F.count_if("blank").alias("blank_rows"),
        F.min("row_idx").alias("first_row"),
        F.max("row_idx").alias("last_row"),
        F.max("width").cast("int").alias("width"),
    )


DEDUPE_GRID_ROWS_SQL = """
SELECT sheet_id, row_idx, any_value(cells) AS cells, count(*) AS copies FROM sheet_grid GROUP BY sheet_id, row_idx
"""

SHEET_PROFILE_SQL = """
WITH r AS (SELECT sheet_id, row_idx, count(*) AS copies, max(len(cells)) AS width,
                  bool_and(len(list_filter(cells, lambda x: x <> '')) = 0) AS blank
           FROM sheet_grid GROUP BY sheet_id, row_idx)
SELECT sheet_id, count(*) AS rows, sum(copies) - count(*) AS repeats, count(*) FILTER (WHERE blank) AS blank_rows,
       min(row_idx) AS first_row, max(row_idx) AS last_row, CAST(max(width) AS INTEGER) AS width
FROM r GROUP BY sheet_id
"""
