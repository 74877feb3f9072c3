"""Read the value cells of every block in one pass over the grid.

``block_value_rows`` keeps, from the sliced and annotated blocks, what every later output
needs: each month row of an accepted block (its cells, unit, place, label and the block's
year columns) and one row per rejected block with its reason. From that table facts, the
quarantine of non-numeric cells and the rejected-block report are narrow explodes or
filters, and the wide cross-tab rows a narrow projection, so a job that needs several of
them scans and shuffles the grid once and writes one table (``materialize_block_rows``),
partitioned by kind so that each output reads only its own part.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crossfold.functions import is_number, load_time, month_index, month_start, to_number
from crossfold.layout import BLOCK_KEY, DEFAULT_LAYOUT, FACT_COLUMNS, Layout
from crossfold.operators.blocks import (
    BLOCK_CELLS_SQL,
    NUMBER_SQL,
    annotate_blocks,
    is_month_row,
    label,
    reject_reason,
    slice_blocks,
)


def with_year_columns(ann: DataFrame, layout: Layout = DEFAULT_LAYOUT) -> DataFrame:
    """Add ``_years`` (the block's allowed-year positions) and ``_from_c`` (the header from
    column C on) to annotated block rows, so per-cell expressions only look them up. A year's
    first column is the one where ``array_position(_from_c, year)`` points back at it."""
    start = layout.label_col + 1
    header = F.col("header")
    return ann.withColumn("_years", F.col("years")).withColumn(
        "_from_c", F.slice(header, start + 1, F.greatest(F.size(header) - start, F.lit(1)))
    )


def block_value_rows(grid: DataFrame, layout: Layout = DEFAULT_LAYOUT, tasks: int | None = None) -> DataFrame:
    """``sheet_id, anchor_idx, product, row_idx, title, unit, uf, reason, dados, cells, _years,
    _from_c, kind``: every month row of an accepted block (``kind = 'month'``) and the anchor
    row of every rejected block (``kind = 'rejected'``, with its reason)."""
    ann = with_year_columns(annotate_blocks(slice_blocks(grid, layout=layout, tasks=tasks), layout), layout)
    reason = reject_reason(F.col("geo_row"), F.col("header_row"))
    month = reason.isNull() & is_month_row(layout)
    rejected = reason.isNotNull() & (F.col("row_idx") == F.col("anchor_idx"))
    return ann.where(month | rejected).select(
        *BLOCK_KEY,
        "row_idx",
        "title",
        "unit",
        "uf",
        reason.alias("reason"),
        F.upper(label(layout)).alias("dados"),
        "cells",
        "_years",
        "_from_c",
        F.when(reason.isNull(), F.lit("month")).otherwise(F.lit("rejected")).alias("kind"),
    )


def cells_from_rows(rows: DataFrame, layout: Layout = DEFAULT_LAYOUT) -> DataFrame:
    """One row per (month row, year column) cell: ``position, year, value, first`` and
    ``kind`` ``number``, ``blank`` or ``text``. Plain array lookups, compiled code."""
    start = layout.label_col + 1
    exploded = rows.where(F.col("kind") == "month").select(
        *BLOCK_KEY, "row_idx", "unit", "uf", "dados", "cells", "_from_c", F.explode("_years").alias("c")
    )
    position = F.col("c.position").cast("int")
    year = F.col("c.year")
    value = F.coalesce(F.get(F.col("cells"), position), F.lit(""))
    kind = F.when(value == "", "blank").when(is_number(value), "number").otherwise("text")
    return exploded.select(
        *BLOCK_KEY,
        "row_idx",
        "unit",
        "uf",
        "dados",
        position.alias("position"),
        year.alias("year"),
        value.alias("value"),
        (F.array_position(F.col("_from_c"), year) == position - (start - 1)).alias("first"),
        kind.alias("kind"),
    )


def classify_block_cells(grid: DataFrame, layout: Layout = DEFAULT_LAYOUT, tasks: int | None = None) -> DataFrame:
    """Every value cell of accepted blocks, classified (see ``cells_from_rows``)."""
    return cells_from_rows(block_value_rows(grid, layout, tasks), layout)


def materialize_block_rows(grid: DataFrame, path: str, layout: Layout = DEFAULT_LAYOUT) -> DataFrame:
    """Write ``block_value_rows`` to ``path`` partitioned by kind and read it back: the single
    pass over the grid that facts, reports and wide rows share."""
    rows = block_value_rows(grid, layout)
    rows.write.mode("overwrite").partitionBy("kind").parquet(path)
    return grid.sparkSession.read.schema(rows.schema).parquet(path)


def facts_from_cells(cells: DataFrame, layout: Layout = DEFAULT_LAYOUT, at: dt.datetime | None = None) -> DataFrame:
    """Typed facts from the numeric cells: one per non-blank numeric month cell."""
    created = load_time(at)
    return cells.where(F.col("kind") == "number").select(
        month_start(F.col("year").cast("int"), month_index(F.col("dados"), layout.months)).alias("year_month"),
        "uf",
        "product",
        "unit",
        F.col("value").cast("double").alias("volume"),
        created.alias("created_at"),
    ).select(*FACT_COLUMNS)


def quarantine_from_cells(cells: DataFrame) -> DataFrame:
    """Cells under a year column of a month row that hold text instead of a number."""
    return cells.where(F.col("kind") == "text").select(*BLOCK_KEY, "row_idx", "year", "value")


def rejected_from_rows(rows: DataFrame) -> DataFrame:
    """Blocks without a geography or a header row, with the reason."""
    return rows.where(F.col("kind") == "rejected").select(*BLOCK_KEY, "title", "reason")


def wide_from_rows(rows: DataFrame, layout: Layout = DEFAULT_LAYOUT) -> DataFrame:
    """One row per month row, one ``cl_<year>`` double per allowed year (null when the block
    has no such column, or the cell is blank or text; the first column of a repeated year).
    A per-row year -> value map, so the pivot needs no shuffle."""
    start = layout.label_col + 1
    months = rows.where(F.col("kind") == "month")
    cells, from_c = F.col("cells"), F.col("_from_c")
    first_only = F.filter(
        F.col("_years"), lambda s: F.array_position(from_c, s["year"]) == s["position"] - (start - 1)
    )
    by_year = F.map_from_entries(
        F.transform(
            first_only,
            lambda s: F.struct(s["year"], to_number(F.coalesce(F.get(cells, s["position"]), F.lit("")))),
        )
    )
    return months.select(
        *BLOCK_KEY,
        "row_idx",
        "unit",
        "uf",
        "dados",
        *[F.try_element_at(by_year, F.lit(y)).alias(f"{layout.prefix}{y}") for y in layout.years],
    )


def wide_rows(grid: DataFrame, layout: Layout = DEFAULT_LAYOUT) -> DataFrame:
    """Wide rows straight from the grid (see ``wide_from_rows``)."""
    return wide_from_rows(block_value_rows(grid, layout), layout)


EXTRACT_CROSSTABS_SQL = BLOCK_CELLS_SQL + """
, firsts AS (SELECT *, row_number() OVER (PARTITION BY sheet_id, anchor_idx, product, row_idx, year ORDER BY position) AS k
             FROM cells)
SELECT m.sheet_id, m.anchor_idx, m.product, m.row_idx, m.unit, m.uf, m.dados,
""" + ",\n".join(
    f"       max(CASE WHEN f.year = '{y}' AND f.k = 1 AND {NUMBER_SQL.replace('value', 'f.value')} "
    f"THEN CAST(f.value AS DOUBLE) END) AS cl_{y}"
    for y in range(1995, 2023)
) + """
FROM mrows m LEFT JOIN firsts f USING (sheet_id, anchor_idx, product, row_idx)
GROUP BY m.sheet_id, m.anchor_idx, m.product, m.row_idx, m.unit, m.uf, m.dados
"""

UNPIVOT_YEARS_SQL = BLOCK_CELLS_SQL + f"""
, firsts AS (SELECT *, row_number() OVER (PARTITION BY sheet_id, anchor_idx, product, row_idx, year ORDER BY position) AS k
             FROM cells)
SELECT sheet_id, anchor_idx, product, row_idx, unit, uf, dados, year, CAST(value AS DOUBLE) AS volume
FROM firsts WHERE k = 1 AND {NUMBER_SQL}
"""

QUARANTINE_NON_NUMERIC_CELLS_SQL = BLOCK_CELLS_SQL + f"""
SELECT sheet_id, anchor_idx, product, row_idx, year, value FROM cells WHERE value <> '' AND NOT {NUMBER_SQL}
"""

# The facts of every sheet, without the load time.
SHEET_FACTS_SQL = BLOCK_CELLS_SQL + f"""
SELECT make_date(CAST(year AS INTEGER),
                 list_position(['JANEIRO','FEVEREIRO','MARÇO','ABRIL','MAIO','JUNHO','JULHO','AGOSTO',
                                'SETEMBRO','OUTUBRO','NOVEMBRO','DEZEMBRO'], dados), 1) AS year_month,
       uf, product, unit, CAST(value AS DOUBLE) AS volume
FROM cells WHERE {NUMBER_SQL}
"""
