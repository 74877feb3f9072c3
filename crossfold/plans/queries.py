"""One callable per named query: ``fn(spark, tables_dir) -> DataFrame``.

``tables_dir`` is a folder holding the input tables as ``<name>.parquet``: ``sheet_grid``,
``landed_files``, ``block_csvs`` and ``facts_history``. Jobs with side outputs (reports,
quarantines, written datasets, serving tables, checkpoints) write them under the session's
shared work folder (``spark.checkpoint.dir``), one fresh subfolder per run.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from crossfold.operators import approx as ax
from crossfold.operators import blocks as bx
from crossfold.operators import facts as fx
from crossfold.operators import grid as gx
from crossfold.operators import groups as grp
from crossfold.operators import loads as lx
from crossfold.operators import quality as qx
from crossfold.operators.cells import wide_rows
from crossfold.plans import extraction as ex
from crossfold.plans import workflow as wf
from crossfold.session import run_folder
from crossfold.sources import landing as ld
from crossfold.operators.forecast import forecast_monthly_volume as forecast
from crossfold.sources.serving import publish_facts as publish_to_table
from crossfold.sources.serving import replace_table_rows
from crossfold.sources.tables import read_table


def _history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "facts_history")


# ---- fact history analytics ---------------------------------------------------------


def duplicate_facts_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fact rows published more than once, with how often."""
    return fx.duplicate_facts_report(_history(spark, tables_dir))


def monthly_volume_by_product_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current volume and row count per product, unit, place and month."""
    return fx.monthly_volume_by_product_state(_history(spark, tables_dir))


def annual_volume_by_product_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current volume and months covered per product, unit, place and year."""
    return fx.annual_volume_by_product_state(_history(spark, tables_dir))


def yoy_growth_by_product_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each month's current volume against the same month a year earlier."""
    return fx.yoy_growth_by_product_state(_history(spark, tables_dir))


def state_share_of_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each place's share of a product's monthly volume over all places."""
    return fx.state_share_of_product(_history(spark, tables_dir))


def top_states_by_product_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five places with the largest yearly volume per product, unit and year."""
    return fx.top_states_by_product_year(_history(spark, tables_dir))


def missing_months_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Months inside each series' span that have no current fact."""
    return fx.missing_months_report(_history(spark, tables_dir))


def rolling_12m_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trailing twelve-month volume for every month of every series."""
    return fx.rolling_12m_volume(_history(spark, tables_dir))


def cumulative_ytd_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Year-to-date volume for every month of every series."""
    return fx.cumulative_ytd_volume(_history(spark, tables_dir))


def facts_to_crosstab(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current facts pivoted back into month-by-year cross-tabs."""
    return fx.facts_to_crosstab(_history(spark, tables_dir))


def latest_facts_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current facts: each key's rows from its latest load."""
    return fx.latest_facts_snapshot(_history(spark, tables_dir))


def facts_release_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys whose latest load revised the volume of the load before."""
    return fx.facts_release_diff(_history(spark, tables_dir))


def unit_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products and places whose current facts use more than one unit."""
    return fx.unit_conflicts(_history(spark, tables_dir))


def series_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Span, months present and loads seen for every series."""
    return fx.series_coverage(_history(spark, tables_dir))


def seasonal_profile_by_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each product's volume spreads over the calendar months."""
    return fx.seasonal_profile_by_product(_history(spark, tables_dir))


def volume_anomaly_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Months far from the series' median for that calendar month (robust z-score)."""
    return fx.volume_anomaly_flags(_history(spark, tables_dir))


def region_rollup_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Regions against the sum of their states, and the country against its regions."""
    from crossfold.operators.rollups import region_rollup_check as check

    return check(_history(spark, tables_dir))


def municipality_rollup_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """States against the sum of their municipalities."""
    from crossfold.operators.rollups import municipality_rollup_check as check

    return check(_history(spark, tables_dir))


def series_revision_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per series and load: months published, revised and new, and the total revision."""
    return fx.series_revision_history(_history(spark, tables_dir))


def state_product_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each product's share of a place's yearly volume, per unit."""
    return fx.state_product_mix(_history(spark, tables_dir))


def preview_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first twenty fact rows in a fixed total order."""
    return fx.preview_facts(_history(spark, tables_dir))



def forecast_monthly_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Twelve-month seasonal forecasts with drift for every series."""
    return forecast(_history(spark, tables_dir))


def approx_volume_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile volume per product and unit."""
    return ax.approx_volume_quantiles(_history(spark, tables_dir))


# ---- sheets and blocks --------------------------------------------------------------


def _grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "sheet_grid")


def _blocks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bx.slice_blocks(_grid(spark, tables_dir))


def dedupe_grid_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every sheet position once, with how many copies it had."""
    return gx.dedupe_grid_rows(_grid(spark, tables_dir))


def sheet_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, blank rows, repeats, width and extent of every sheet."""
    return gx.sheet_profile(_grid(spark, tables_dir))


def find_anchors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Title rows that name a searched product, in every sheet."""
    return bx.find_anchors(_grid(spark, tables_dir))


def slice_blocks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every block's rows: the anchor and the seventeen rows after it."""
    return _blocks(spark, tables_dir)


def filter_geo_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Block rows that carry a geography label."""
    return bx.filter_geo_rows(_blocks(spark, tables_dir))


def filter_header_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Block rows that are header rows."""
    return bx.filter_header_rows(_blocks(spark, tables_dir))


def filter_month_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Block rows labelled with a month."""
    return bx.filter_month_rows(_blocks(spark, tables_dir))


def select_year_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per block, the header columns that hold an allowed year."""
    return bx.select_year_columns(_blocks(spark, tables_dir))


def block_unit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each block's unit, from the last parentheses of its title."""
    return bx.block_unit(_blocks(spark, tables_dir))


def block_geography(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each block's place, from its first geography row."""
    return bx.block_geography(_blocks(spark, tables_dir))


def promote_header(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every block cell paired with the header's name for its column."""
    return bx.promote_header(_blocks(spark, tables_dir))


def reject_malformed_blocks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Blocks that lack a geography or a header row, with the reason."""
    return bx.reject_malformed_blocks(_blocks(spark, tables_dir))


def quarantine_non_numeric_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Value cells that hold text instead of a number."""
    return qx.quarantine_non_numeric_cells(_grid(spark, tables_dir))


def extract_crosstabs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Wide rows of every accepted block, reporting rejected blocks and text cells."""
    return ex.extract_crosstabs(_grid(spark, tables_dir), report_dir=run_folder(spark, "extract_crosstabs"))


def unpivot_years(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Wide block rows as long rows, one per year with a value."""
    return ex.unpivot_years(wide_rows(_grid(spark, tables_dir)))


def sheets_to_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed monthly facts of every sheet, reporting what was left out."""
    return ex.sheets_to_facts(_grid(spark, tables_dir), report_dir=run_folder(spark, "sheets_to_facts"))


def month_label_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labels that look like months but are dropped for spaces, accents or spelling."""
    return qx.month_label_audit(_grid(spark, tables_dir))


def reconcile_sheet_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Printed yearly totals against the sum of the month values."""
    return qx.reconcile_sheet_totals(_grid(spark, tables_dir))


def block_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sheet and product: blocks found, rejected, years covered and facts given."""
    return qx.block_inventory(_grid(spark, tables_dir))


def uf_name_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Places written several ways across blocks."""
    return qx.uf_name_variants(_grid(spark, tables_dir))


def overlapping_block_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of blocks that share rows, directly or in a chain."""
    return grp.overlapping_block_groups(_grid(spark, tables_dir))


def approx_distinct_sheets_per_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate number of sheets holding each product's blocks."""
    return ax.approx_distinct_sheets_per_product(_grid(spark, tables_dir))


def approx_frequent_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Column-B labels that hold at least 0.1% of the sheet rows."""
    return ax.approx_frequent_labels(_grid(spark, tables_dir))


def conflicting_source_volumes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Months for which sheets or blocks state different volumes."""
    return qx.conflicting_source_volumes(_grid(spark, tables_dir))


def uncovered_crosstabs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cross-tabs that no searched product picks up, with the values left behind."""
    return qx.uncovered_crosstabs(_grid(spark, tables_dir))


# ---- loads over time ----------------------------------------------------------------


def load_completeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The months that each load was expected to publish and did not."""
    return lx.load_completeness(_history(spark, tables_dir))


def facts_validity_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The published volumes with the periods in which they held."""
    return lx.facts_validity_history(_history(spark, tables_dir))


def unit_normalized_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current volumes in cubic metres, whatever unit they were recorded in."""
    return lx.unit_normalized_volume(_history(spark, tables_dir), read_table(spark, tables_dir, "unit_factors"))


# ---- landed files -------------------------------------------------------------------

RELEASE_AT = dt.datetime(2027, 1, 1)


def _landed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "landed_files")


def stage_raw_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newest copy of every landed path, written as the raw landing table."""
    return ld.stage_raw_files(_landed(spark, tables_dir), f"{run_folder(spark, 'stage_raw_files')}/raw")


def validate_landed_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed copy checked for emptiness, encoding and rows; bad ones quarantined."""
    root = run_folder(spark, "validate_landed_files")
    return ld.validate_landed_files(_landed(spark, tables_dir), quarantine=f"{root}/quarantine")


def scan_sheet_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newest valid copy of every sheet export decoded into grid rows."""
    root = run_folder(spark, "scan_sheet_grid")
    return ld.scan_sheet_grid(_landed(spark, tables_dir), skipped=f"{root}/skipped")


def landing_to_serving(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole workflow from landed files to the published serving table."""
    root = run_folder(spark, "landing_to_serving")
    return wf.landing_to_serving(_landed(spark, tables_dir), root, table="serving_landing_facts")


def landing_revision_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Facts each newer copy of a landed file added, removed or changed."""
    return wf.landing_revision_diff(_landed(spark, tables_dir))


# ---- block files --------------------------------------------------------------------


def _block_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "block_csvs")


def extraction_route_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups where facts from sheets and from the block-CSV hop differ."""
    return wf.extraction_route_check(_grid(spark, tables_dir), run_folder(spark, "extraction_route_check"))


# ---- stored and served facts --------------------------------------------------------


def publish_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fact history copied into a freshly recreated serving table."""
    root = run_folder(spark, "publish_facts")
    return publish_to_table(_history(spark, tables_dir), "serving_facts", location=f"{root}/serving_facts")
