"""Sheets -> cross-tab blocks -> wide rows or typed facts."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crossfold.layout import DEFAULT_LAYOUT, Layout
from crossfold.operators.cells import (
    block_value_rows,
    cells_from_rows,
    facts_from_cells,
    materialize_block_rows,
    quarantine_from_cells,
    rejected_from_rows,
    wide_from_rows,
)


@dataclass
class Extraction:
    """The facts of a set of sheets, with the two reports that explain what was left out."""

    facts: DataFrame
    rejected: DataFrame
    quarantined: DataFrame


def extract(
    grid: DataFrame, layout: Layout = DEFAULT_LAYOUT, at: dt.datetime | None = None, rows: DataFrame | None = None
) -> Extraction:
    """Lazy facts and reports. Pass ``rows`` (materialized ``block_value_rows``) to derive all
    three from one scan of the grid; ``grid`` is then not read."""
    rows = block_value_rows(grid, layout) if rows is None else rows
    cells = cells_from_rows(rows, layout)
    return Extraction(
        facts=facts_from_cells(cells, layout, at),
        rejected=rejected_from_rows(rows),
        quarantined=quarantine_from_cells(cells),
    )


def _materialize(grid: DataFrame, layout: Layout, report_dir: str) -> DataFrame:
    """Write the block rows once under ``report_dir/rows`` (``kind=rejected`` is the report of
    blocks without a geography or header row) and the non-numeric cells under
    ``report_dir/quarantine``, and return the stored rows."""
    rows = materialize_block_rows(grid, f"{report_dir}/rows", layout)
    quarantine_from_cells(cells_from_rows(rows, layout)).write.mode("overwrite").parquet(f"{report_dir}/quarantine")
    return rows


def sheets_to_facts(
    grid: DataFrame,
    layout: Layout = DEFAULT_LAYOUT,
    at: dt.datetime | None = None,
    report_dir: str | None = None,
) -> DataFrame:
    """Every anchored month-by-year block of every sheet, straight into the typed monthly
    fact table ``year_month, uf, product, unit, volume, created_at``.

    With ``report_dir``, the grid is read once: the block rows are stored there (rejected
    blocks reported under ``rows/kind=rejected``), the non-numeric cells are quarantined
    under ``quarantine``, and the facts are read from the stored rows."""
    if report_dir is None:
        return extract(grid, layout, at).facts
    return extract(grid, layout, at, rows=_materialize(grid, layout, report_dir)).facts


def extract_crosstabs(
    grid: DataFrame, layout: Layout = DEFAULT_LAYOUT, report_dir: str | None = None
) -> DataFrame:
    """Wide rows: one per month row of every accepted block, one ``cl_<year>`` per allowed
    year. With ``report_dir``, rejected blocks and non-numeric cells are reported there as in
    ``sheets_to_facts`` and the wide rows are projected from the stored rows, with no
    shuffle beyond the block window in either case."""
    rows = block_value_rows(grid, layout) if report_dir is None else _materialize(grid, layout, report_dir)
    return wide_from_rows(rows, layout)


def read_reports(spark: SparkSession, report_dir: str, at: dt.datetime | None = None) -> Extraction:
    """The facts and reports written under ``report_dir`` by ``sheets_to_facts`` or
    ``extract_crosstabs``."""
    return extract(None, at=at, rows=spark.read.parquet(f"{report_dir}/rows"))


def unpivot_years(wide: DataFrame, layout: Layout = DEFAULT_LAYOUT) -> DataFrame:
    """Wide block rows to long rows: one per (row, year column) with a value; zero and
    negative values stay, nulls go."""
    ids = [c for c in wide.columns if not c.startswith(layout.prefix)]
    values = [c for c in wide.columns if c.startswith(layout.prefix)]
    if not values:
        empty = wide.where(F.lit(False))
        return empty.select(*ids, F.lit(None).cast("string").alias("year"), F.lit(None).cast("double").alias("volume"))
    long = wide.select(*ids, *[F.col(v).cast("double").alias(v) for v in values]).unpivot(
        ids, values, "name", "volume"
    )
    return long.where(F.col("volume").isNotNull()).select(
        *ids, F.substring_index("name", "_", -1).alias("year"), "volume"
    )


__all__ = ["Extraction", "extract", "extract_crosstabs", "read_reports", "sheets_to_facts", "unpivot_years"]
