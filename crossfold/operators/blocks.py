"""Locate and cut cross-tab blocks out of sheet grids.

Spark rows have no position, so the positional slicing of a spreadsheet becomes an
equi-join on ``(sheet_id, row_idx)``: each anchor expands into the row numbers of its
block, which are joined to the grid. Per-block attributes (unit, place, header) are
windows over the block key, and a block is at most ``height`` rows, so no window
partition ever grows with the size of a sheet.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crossfold.functions import cell, empty_to_null, parenthesized_label
from crossfold.layout import BLOCK_KEY, DEFAULT_LAYOUT, Layout
from crossfold.operators.grid import distinct_grid


def label(layout: Layout = DEFAULT_LAYOUT) -> Column:
    return cell(layout.label_col)


def geo_cell(layout: Layout = DEFAULT_LAYOUT) -> Column:
    return cell(layout.geo_col)


def is_geo_row(layout: Layout = DEFAULT_LAYOUT) -> Column:
    lab = label(layout)
    return reduce(lambda a, b: a | b, [lab.contains(m) for m in layout.geo_markers])


def is_header_row(layout: Layout = DEFAULT_LAYOUT) -> Column:
    return label(layout) == layout.header_label


def is_month_row(layout: Layout = DEFAULT_LAYOUT) -> Column:
    return F.upper(label(layout)).isin(list(layout.months))


def is_total_row(layout: Layout = DEFAULT_LAYOUT) -> Column:
    return label(layout) == layout.total_label


def find_anchors(grid: DataFrame, layout: Layout = DEFAULT_LAYOUT, dedupe: bool = True) -> DataFrame:
    """Every ``(sheet, row, pattern)`` whose label contains the pattern (case-sensitive
    substring), found in one pass over the grid for all patterns. A row that names two
    products anchors two blocks. Copies of a row are removed after matching, so only the
    (few) anchor rows are shuffled, never the grid."""
    lab = label(layout)
    hits = F.array_compact(F.array(*[F.when(lab.contains(p), F.lit(p)) for p in layout.patterns]))
    anchors = grid.select(
        "sheet_id",
        F.col("row_idx").alias("anchor_idx"),
        F.explode(hits).alias("product"),
        lab.alias("title"),
    )
    return anchors.dropDuplicates(["sheet_id", "anchor_idx", "product"]) if dedupe else anchors


def slice_blocks(
    grid: DataFrame, anchors: DataFrame | None = None, layout: Layout = DEFAULT_LAYOUT, tasks: int | None = None
) -> DataFrame:
    """The anchor row and the next ``height - 1`` rows of every block, as present in the grid.

    Blocks closer than ``height`` rows share rows, which then appear under each block; the
    last block of a sheet ends with the sheet. With ``tasks``, rows are dealt to that many, and so
    are the blocks. The join merges sorted rows, so no row numbers are gathered to be sent to every task."""
    rows = distinct_grid(grid if tasks is None else grid.repartition(tasks, "sheet_id", "row_idx"))
    if anchors is None:
        anchors = find_anchors(grid, layout)
    members = anchors.select(
        *BLOCK_KEY,
        F.explode(F.sequence(F.col("anchor_idx"), F.col("anchor_idx") + (layout.height - 1))).alias("row_idx"),
    )
    blocks = members.hint("merge").join(rows, ["sheet_id", "row_idx"]).select(*BLOCK_KEY, "row_idx", "cells")
    return blocks if tasks is None else blocks.repartition(tasks, *BLOCK_KEY)


def _block_window() -> Window:
    return Window.partitionBy(*BLOCK_KEY)


def annotate_blocks(blocks: DataFrame, layout: Layout = DEFAULT_LAYOUT) -> DataFrame:
    """Stamp every block row with its block's attributes:

    ``title`` (anchor label), ``unit``, ``geo_row``, ``uf``, ``header_row``, ``header``
    (the header row's cells), ``years`` (the header's allowed-year positions, worked out on
    the header row only), ``total_row`` and ``total`` (the yearly totals row)."""
    w = _block_window()
    row = F.col("row_idx")
    geo_at = F.when(is_geo_row(layout), row)
    header_at = F.when(is_header_row(layout), row)
    total_at = F.when(is_total_row(layout), row)
    title = F.min_by(label(layout), row).over(w)
    return blocks.select(
        "*",
        title.alias("title"),
        empty_to_null(parenthesized_label(title)).alias("unit"),
        F.min(geo_at).over(w).alias("geo_row"),
        empty_to_null(parenthesized_label(F.min_by(geo_cell(layout), geo_at).over(w))).alias("uf"),
        F.min(header_at).over(w).alias("header_row"),
        F.min_by("cells", header_at).over(w).alias("header"),
        F.min_by(F.when(is_header_row(layout), year_positions(F.col("cells"), layout)), header_at).over(w).alias("years"),
        F.min(total_at).over(w).alias("total_row"),
        F.min_by("cells", total_at).over(w).alias("total"),
    )


def block_attributes(blocks: DataFrame, layout: Layout = DEFAULT_LAYOUT) -> DataFrame:
    """One row per block with ``title, unit, geo_row, uf, header_row, header``."""
    row = F.col("row_idx")
    geo_at = F.when(is_geo_row(layout), row)
    header_at = F.when(is_header_row(layout), row)
    title = F.min_by(label(layout), row)
    return blocks.groupBy(*BLOCK_KEY).agg(
        title.alias("title"),
        empty_to_null(parenthesized_label(title)).alias("unit"),
        F.min(geo_at).alias("geo_row"),
        empty_to_null(parenthesized_label(F.min_by(geo_cell(layout), geo_at))).alias("uf"),
        F.min(header_at).alias("header_row"),
        F.min_by("cells", header_at).alias("header"),
    )


def block_unit(blocks: DataFrame, layout: Layout = DEFAULT_LAYOUT) -> DataFrame:
    return block_attributes(blocks, layout).select(*BLOCK_KEY, "title", "unit")


def block_geography(blocks: DataFrame, layout: Layout = DEFAULT_LAYOUT) -> DataFrame:
    return block_attributes(blocks, layout).select(*BLOCK_KEY, "geo_row", "uf")


def filter_geo_rows(blocks: DataFrame, layout: Layout = DEFAULT_LAYOUT) -> DataFrame:
    return blocks.where(is_geo_row(layout))


def filter_header_rows(blocks: DataFrame, layout: Layout = DEFAULT_LAYOUT) -> DataFrame:
    return blocks.where(is_header_row(layout))


def filter_month_rows(blocks: DataFrame, layout: Layout = DEFAULT_LAYOUT) -> DataFrame:
    """Rows whose label upper-cased is exactly a month: case is ignored, spaces and accent
    forms are not, and rows above the header count too."""
    return blocks.where(is_month_row(layout))


def year_positions(header: Column, layout: Layout = DEFAULT_LAYOUT) -> Column:
    """Array of ``struct(position, year)`` for header cells (from column C on) that equal an
    allowed year, in sheet order."""
    years = list(layout.years)
    start = layout.label_col + 1
    pairs = F.transform(header, lambda h, i: F.struct(i.alias("position"), h.alias("year")))
    return F.filter(pairs, lambda s: (s["position"] >= start) & s["year"].isin(years))


def select_year_columns(blocks: DataFrame, layout: Layout = DEFAULT_LAYOUT) -> DataFrame:
    """Per block, the header positions that hold an allowed year, in sheet order."""
    headers = (
        filter_header_rows(blocks, layout)
        .groupBy(*BLOCK_KEY)
        .agg(F.min_by("cells", "row_idx").alias("header"))
    )
    return headers.select(*BLOCK_KEY, F.inline(year_positions(F.col("header"), layout))).select(
        *BLOCK_KEY, F.col("position").cast("int"), "year"
    )


def promote_header(blocks: DataFrame, layout: Layout = DEFAULT_LAYOUT) -> DataFrame:
    """Pair every cell (from column C on) of every block row with the header's name for it.
    Names stay data, so blocks with different headers share one schema."""
    start = layout.label_col + 1
    annotated = annotate_blocks(blocks, layout).where(F.col("header").isNotNull())
    header = F.col("header")
    pairs = F.transform(
        header,
        lambda h, i: F.struct(
            i.alias("position"), h.alias("name"), F.coalesce(F.get(F.col("cells"), i), F.lit("")).alias("value")
        ),
    )
    kept = F.filter(pairs, lambda s: (s["position"] >= start) & (s["name"] != ""))
    return annotated.select(
        *BLOCK_KEY, "row_idx", label(layout).alias("label"), F.inline(kept)
    ).select(*BLOCK_KEY, "row_idx", F.col("position").cast("int"), "label", "name", "value")


def reject_reason(geo_row: Column, header_row: Column) -> Column:
    return (
        F.when(geo_row.isNull() & header_row.isNull(), "neither")
        .when(geo_row.isNull(), "no_geography")
        .when(header_row.isNull(), "no_header")
    )


def reject_malformed_blocks(blocks: DataFrame, layout: Layout = DEFAULT_LAYOUT) -> DataFrame:
    """Blocks that cannot be extracted because they lack a geography or a header row."""
    attrs = block_attributes(blocks, layout)
    return attrs.select(
        *BLOCK_KEY, "title", reject_reason(F.col("geo_row"), F.col("header_row")).alias("reason")
    ).where(F.col("reason").isNotNull())


# DuckDB statements for the block operators, over a view named sheet_grid. BLOCK_ROWS_SQL
# de-duplicates the grid, finds the anchors and cuts the blocks; ``lab`` is column B.
BLOCK_ROWS_SQL = """
WITH g AS (SELECT sheet_id, row_idx, any_value(cells) AS cells FROM sheet_grid GROUP BY sheet_id, row_idx),
pat(product) AS (VALUES ('ÓLEO DIESEL TOTAL'), ('GLP TOTAL')),
a AS (SELECT g.sheet_id, g.row_idx AS anchor_idx, pat.product, coalesce(g.cells[2], '') AS title
      FROM g JOIN pat ON contains(coalesce(g.cells[2], ''), pat.product)),
b AS (SELECT a.sheet_id, a.anchor_idx, a.product, g.row_idx, g.cells,
             coalesce(g.cells[2], '') AS lab, coalesce(g.cells[3], '') AS c3
      FROM a JOIN g ON g.sheet_id = a.sheet_id AND g.row_idx BETWEEN a.anchor_idx AND a.anchor_idx + 17),
attrs AS (
    SELECT sheet_id, anchor_idx, product,
           arg_min(lab, row_idx) AS title,
           min(row_idx) FILTER (WHERE contains(lab, 'FED') OR contains(lab, 'REG')) AS geo_row,
           arg_min(c3, row_idx) FILTER (WHERE contains(lab, 'FED') OR contains(lab, 'REG')) AS geo_cell,
           min(row_idx) FILTER (WHERE lab = 'Dados') AS header_row,
           arg_min(cells, row_idx) FILTER (WHERE lab = 'Dados') AS header
    FROM b GROUP BY ALL
),
years AS (
    SELECT sheet_id, anchor_idx, product, CAST(i - 1 AS INTEGER) AS position, header[i] AS year
    FROM attrs, LATERAL generate_series(1, len(header)) AS t(i)
    WHERE header IS NOT NULL AND i >= 3
      AND header[i] IN (SELECT CAST(y AS VARCHAR) FROM range(1995, 2023) AS r(y))
)
"""

FIND_ANCHORS_SQL = BLOCK_ROWS_SQL + "SELECT sheet_id, anchor_idx, product, title FROM a"

SLICE_BLOCKS_SQL = BLOCK_ROWS_SQL + "SELECT sheet_id, anchor_idx, product, row_idx, cells FROM b"

FILTER_GEO_ROWS_SQL = BLOCK_ROWS_SQL + """
SELECT sheet_id, anchor_idx, product, row_idx, cells FROM b WHERE contains(lab, 'FED') OR contains(lab, 'REG')
"""

FILTER_HEADER_ROWS_SQL = BLOCK_ROWS_SQL + """
SELECT sheet_id, anchor_idx, product, row_idx, cells FROM b WHERE lab = 'Dados'
"""

FILTER_MONTH_ROWS_SQL = BLOCK_ROWS_SQL + """
SELECT sheet_id, anchor_idx, product, row_idx, cells FROM b
WHERE upper(lab) IN ('JANEIRO','FEVEREIRO','MARÇO','ABRIL','MAIO','JUNHO','JULHO','AGOSTO','SETEMBRO','OUTUBRO','NOVEMBRO','DEZEMBRO')
"""

BLOCK_UNIT_SQL = BLOCK_ROWS_SQL + """
SELECT sheet_id, anchor_idx, product, title, nullif(trim(string_split(title, '(')[-1], ')'), '') AS unit FROM attrs
"""

BLOCK_GEOGRAPHY_SQL = BLOCK_ROWS_SQL + """
SELECT sheet_id, anchor_idx, product, geo_row, nullif(trim(string_split(geo_cell, '(')[-1], ')'), '') AS uf FROM attrs
"""

SELECT_YEAR_COLUMNS_SQL = BLOCK_ROWS_SQL + "SELECT sheet_id, anchor_idx, product, position, year FROM years"

PROMOTE_HEADER_SQL = BLOCK_ROWS_SQL + """
SELECT b.sheet_id, b.anchor_idx, b.product, b.row_idx, CAST(i - 1 AS INTEGER) AS position, b.lab AS label,
       a.header[i] AS name, coalesce(b.cells[i], '') AS value
FROM b JOIN attrs a USING (sheet_id, anchor_idx, product), LATERAL generate_series(3, len(a.header)) AS t(i)
WHERE a.header IS NOT NULL AND a.header[i] <> ''
"""

REJECT_MALFORMED_BLOCKS_SQL = BLOCK_ROWS_SQL + """
SELECT sheet_id, anchor_idx, product, title,
       CASE WHEN geo_row IS NULL AND header_row IS NULL THEN 'neither'
            WHEN geo_row IS NULL THEN 'no_geography' ELSE 'no_header' END AS reason
FROM attrs WHERE geo_row IS NULL OR header_row IS NULL
"""

# Month-row cells under year columns of accepted blocks, shared by the cell-level statements.
BLOCK_CELLS_SQL = BLOCK_ROWS_SQL + """
, cells AS (
    SELECT b.sheet_id, b.anchor_idx, b.product, b.row_idx, upper(b.lab) AS dados, y.position, y.year,
           coalesce(b.cells[y.position + 1], '') AS value,
           nullif(trim(string_split(a.title, '(')[-1], ')'), '') AS unit,
           nullif(trim(string_split(a.geo_cell, '(')[-1], ')'), '') AS uf
    FROM b JOIN attrs a USING (sheet_id, anchor_idx, product) JOIN years y USING (sheet_id, anchor_idx, product)
    WHERE a.geo_row IS NOT NULL AND a.header_row IS NOT NULL
      AND upper(b.lab) IN ('JANEIRO','FEVEREIRO','MARÇO','ABRIL','MAIO','JUNHO','JULHO','AGOSTO','SETEMBRO','OUTUBRO','NOVEMBRO','DEZEMBRO')
),
mrows AS (
    SELECT b.sheet_id, b.anchor_idx, b.product, b.row_idx, upper(b.lab) AS dados,
           nullif(trim(string_split(a.title, '(')[-1], ')'), '') AS unit,
           nullif(trim(string_split(a.geo_cell, '(')[-1], ')'), '') AS uf
    FROM b JOIN attrs a USING (sheet_id, anchor_idx, product)
    WHERE a.geo_row IS NOT NULL AND a.header_row IS NOT NULL
      AND upper(b.lab) IN ('JANEIRO','FEVEREIRO','MARÇO','ABRIL','MAIO','JUNHO','JULHO','AGOSTO','SETEMBRO','OUTUBRO','NOVEMBRO','DEZEMBRO')
)
"""

NUMBER_SQL = "regexp_full_match(value, '[+-]?[0-9]+(\\.[0-9]+)?([eE][+-]?[0-9]+)?')"
