"""Whole workflows: landing to serving, route checks, revisions and release merges."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crossfold.functions import month_index, month_start
from crossfold.layout import DEFAULT_LAYOUT, FACT_COLUMNS, FACT_KEY, Layout
from crossfold.operators.cells import classify_block_cells
from crossfold.plans.compile import compile_facts, write_block_csv
from crossfold.plans.extraction import sheets_to_facts
from crossfold.sources.landing import decode_sheet_exports, read_file_listing, stage_raw_files, validate_landed_files
from crossfold.sources.parquet import scan_partitioned_parquet, write_partitioned_parquet
from crossfold.sources.serving import publish_facts, replace_table_rows

GROUP = ("product", "unit", "uf", "year_month")


def landing_to_serving(
    listing: DataFrame,
    root: str,
    table: str,
    url: str | None = None,
    properties: dict | None = None,
    layout: Layout = DEFAULT_LAYOUT,
) -> DataFrame:
    """Land the files, decode the sheets, extract facts, store them partitioned and publish
    them, with every side output under ``root``:

    ``raw`` (landing table), ``quarantine`` (undecodable copies), ``reports`` (rejected
    blocks and non-numeric cells), ``compiled`` (partitioned facts), ``serving`` (the
    serving table's files when it lives in the session catalog)."""
    raw = stage_raw_files(listing, f"{root}/raw")
    validate_landed_files(listing, quarantine=f"{root}/quarantine")
    grid = decode_sheet_exports(raw)
    facts = sheets_to_facts(grid, layout, report_dir=f"{root}/reports")
    write_partitioned_parquet(facts, f"{root}/compiled", layout.partition_by)
    stored = scan_partitioned_parquet(listing.sparkSession, f"{root}/compiled")
    return publish_facts(stored, table, location=f"{root}/serving", url=url, properties=properties)


def publish_compiled(
    spark, path: str, table: str, url: str | None = None, properties: dict | None = None, location: str | None = None
) -> DataFrame:
    """Copy a stored (partitioned) fact dataset into the serving table, dropping and
    recreating it, in fact-column order."""
    return publish_facts(scan_partitioned_parquet(spark, path), table, location=location, url=url, properties=properties)


def _grouped(facts: DataFrame, side: str) -> DataFrame:
    """Rows and volume per group, placed in the ``a_*`` or ``b_*`` columns (zeros in the other)."""
    g = facts.groupBy(*GROUP).agg(F.count(F.lit(1)).alias("_rows"), F.sum("volume").alias("_volume"))
    zero_rows, zero_volume = F.lit(0).cast("bigint"), F.lit(0.0)
    mine = side == "a"
    return g.select(
        *GROUP,
        (F.col("_rows") if mine else zero_rows).alias("a_rows"),
        (zero_rows if mine else F.col("_rows")).alias("b_rows"),
        (F.col("_volume") if mine else zero_volume).alias("a_volume"),
        (zero_volume if mine else F.col("_volume")).alias("b_volume"),
    )


def compare_fact_routes(a: DataFrame, b: DataFrame, rel_tol: float = 1e-9) -> DataFrame:
    """Groups (product, unit, uf, year_month) where two fact tables differ in rows or volume.
    Both sides are aggregated, stacked and aggregated again, so nulls in the key group
    together and no join is needed."""
    both = _grouped(a, "a").unionByName(_grouped(b, "b"))
    g = both.groupBy(*GROUP).agg(*[F.sum(c).alias(c) for c in ("a_rows", "b_rows", "a_volume", "b_volume")])
    scale = F.greatest(F.abs("a_volume"), F.abs("b_volume"))
    differs = (F.col("a_rows") != F.col("b_rows")) | (F.abs(F.col("a_volume") - F.col("b_volume")) > rel_tol * scale)
    return g.where(differs)


def extraction_route_check(grid: DataFrame, root: str, layout: Layout = DEFAULT_LAYOUT) -> DataFrame:
    """Facts extracted straight from the sheets against facts compiled from the per-block
    CSVs written under ``root/blocks``. Expected to be empty."""
    at = dt.datetime(2000, 1, 1)
    direct = sheets_to_facts(grid, layout, at=at)
    write_block_csv(grid, f"{root}/blocks", layout)
    listing = read_file_listing(grid.sparkSession, f"{root}/blocks")
    hop = compile_facts(listing, at=at, layout=layout)
    return compare_fact_routes(direct, hop)


def copy_sums(listing: DataFrame, layout: Layout = DEFAULT_LAYOUT) -> DataFrame:
    """Facts of every landed copy (not only the newest) summed per copy and key:
    ``path, modificationTime, product, unit, uf, year_month, volume``. Each copy is decoded as
    its own sheet, so copies of one path never mix."""
    copy_id = F.concat(F.col("path"), F.lit("\u0001"), F.col("modificationTime").cast("string"))
    ids = listing.select("path", "modificationTime", copy_id.alias("_copy")).distinct()
    decoded = decode_sheet_exports(listing.select(copy_id.alias("path"), "modificationTime", "length", "content"))
    cells = classify_block_cells(decoded, layout).where(F.col("kind") == "number")
    sums = (
        cells.select(
            F.col("sheet_id").alias("_copy"),
            "product",
            "unit",
            "uf",
            month_start(F.col("year").cast("int"), month_index(F.col("dados"), layout.months)).alias("year_month"),
            F.col("value").cast("double").alias("volume"),
        )
        .groupBy("_copy", *GROUP)
        .agg(F.sum("volume").alias("volume"))
    )
    return sums.join(ids, "_copy").select("path", "modificationTime", *GROUP, "volume")


def landing_revision_diff(listing: DataFrame, layout: Layout = DEFAULT_LAYOUT, rel_tol: float = 1e-9) -> DataFrame:
    """For paths landed more than once, the facts each newer copy added, removed or changed
    against the copy before it (invalid copies count as copies without facts). Each copy's
    sums are emitted as the new side of itself and as the old side of the next copy, and one
    aggregation pairs them; the copy-order window holds one row per copy of a path."""
    copies = listing.select("path", "modificationTime").distinct()
    w = Window.partitionBy("path").orderBy("modificationTime")
    order = copies.select("path", "modificationTime", F.lead("modificationTime").over(w).alias("_next"),
                          F.lag("modificationTime").over(w).alias("_prev"))
    sums = copy_sums(listing, layout).join(order, ["path", "modificationTime"])
    none = F.lit(None).cast("double")
    as_new = sums.select("path", "modificationTime", *GROUP, none.alias("old"), F.col("volume").alias("new"))
    as_old = sums.where(F.col("_next").isNotNull()).select(
        "path", F.col("_next").alias("modificationTime"), *GROUP, F.col("volume").alias("old"), none.alias("new")
    )
    paired = as_new.unionByName(as_old).groupBy("path", "modificationTime", *GROUP).agg(
        F.max("old").alias("old_volume"), F.max("new").alias("new_volume")
    )
    newer = paired.join(order.where(F.col("_prev").isNotNull()).select("path", "modificationTime"),
                        ["path", "modificationTime"])
    scale = F.greatest(F.abs("old_volume"), F.abs("new_volume"))
    change = (
        F.when(F.col("old_volume").isNull(), "added")
        .when(F.col("new_volume").isNull(), "removed")
        .when(F.abs(F.col("new_volume") - F.col("old_volume")) > rel_tol * scale, "changed")
    )
    return newer.select(
        "path", "modificationTime", *GROUP, change.alias("change"), "old_volume", "new_volume"
    ).where(F.col("change").isNotNull())


def merge_release(published: DataFrame, release: DataFrame) -> DataFrame:
    """Every release row, plus every published row whose key (null-safe) the release does not
    have. Duplicates stay on both sides; merging the same release again changes nothing."""
    release = release.select(*[F.col(f.name).cast(f.dataType) for f in published.select(*FACT_COLUMNS).schema.fields])
    keys = release.select(*FACT_KEY).distinct()
    cond = [published[k].eqNullSafe(keys[k]) for k in FACT_KEY]
    kept = published.join(keys, cond, "left_anti")
    return kept.select(*FACT_COLUMNS).unionByName(release)


def release_preview_diff(published: DataFrame, release: DataFrame, rel_tol: float = 1e-9) -> DataFrame:
    """What merging ``release`` would change, per key of the release: ``new`` (no current
    fact), ``revised`` (a different volume) or ``unchanged``, with both volumes. Both sides
    are summed per key and stacked, so one aggregation pairs them and nulls in the key match."""
    from crossfold.operators.facts import latest_rows

    none = F.lit(None).cast("double")
    # Merged rows share a load time, so repeated ones will count once among the current facts.
    cur = latest_rows(published).groupBy(*FACT_KEY).agg(F.sum("volume").alias("current_volume"))
    rel = release.groupBy(*FACT_KEY).agg(F.sum_distinct("volume").alias("release_volume"))
    both = cur.select(*FACT_KEY, "current_volume", none.alias("release_volume")).unionByName(
        rel.select(*FACT_KEY, none.alias("current_volume"), "release_volume")
    )
    g = both.groupBy(*FACT_KEY).agg(F.max("current_volume").alias("current_volume"), F.max("release_volume").alias("release_volume"))
    scale = F.greatest(F.abs("current_volume"), F.abs("release_volume"))
    change = (
        F.when(F.col("current_volume").isNull(), "new")
        .when(F.abs(F.col("release_volume") - F.col("current_volume")) > rel_tol * scale, "revised")
        .otherwise("unchanged")
    )
    return g.where(F.col("release_volume").isNotNull()).select(
        *FACT_KEY, "current_volume", "release_volume", change.alias("change")
    )


def upsert_facts_release(published_table: str, release: DataFrame, root: str) -> DataFrame:
    """Merge ``release`` into the catalog table ``published_table`` and replace the table's
    rows with the result in one commit (a new version folder under ``root``)."""
    spark = release.sparkSession
    merged = merge_release(spark.table(published_table), release)
    return replace_table_rows(merged, published_table, root)


__all__ = [
    "compare_fact_routes",
    "extraction_route_check",
    "landing_revision_diff",
    "landing_to_serving",
    "merge_release",
    "publish_compiled",
    "release_preview_diff",
    "upsert_facts_release",
]
