"""Data-quality reports over sheets and blocks: what was read, what was dropped and why."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crossfold.functions import is_number, month_index, month_start, to_number
from crossfold.functions.unicode import nfc, strip_accents
from crossfold.layout import BLOCK_KEY, DEFAULT_LAYOUT, Layout
from crossfold.operators.blocks import (
    BLOCK_CELLS_SQL,
    BLOCK_ROWS_SQL,
    NUMBER_SQL,
    annotate_blocks,
    block_attributes,
    is_header_row,
    is_month_row,
    label,
    reject_reason,
    slice_blocks,
)
from crossfold.operators.cells import classify_block_cells, quarantine_from_cells
from crossfold.sources.tables import row_tasks

#: Sheet rows whose values one task sorts at a time; a row may hold dozens of them.
GRID_ROWS = 100_000


def quarantine_non_numeric_cells(grid: DataFrame, layout: Layout = DEFAULT_LAYOUT) -> DataFrame:
    """Month-row cells under a year column of an accepted block that hold text."""
    return quarantine_from_cells(classify_block_cells(grid, layout))


def month_label_audit(grid: DataFrame, layout: Layout = DEFAULT_LAYOUT) -> DataFrame:
    """Block labels that fold (trim spaces, strip accents, upper-case) to a month name but are
    not a month once merely upper-cased, so extraction drops their rows silently.

    Only the distinct candidate labels go through the Unicode fold, and the fold result is
    joined back by label; the join side is as large as the set of such variants."""
    rows = slice_blocks(grid, layout=layout).select(*BLOCK_KEY, "row_idx", label(layout).alias("label"))
    months = list(layout.months)
    folded_months = F.create_map(*[x for m in months for x in (F.lit(_fold_ascii(m)), F.lit(m))])
    candidates = (
        rows.select("label")
        .distinct()
        .where(~F.upper("label").isin(months) & (F.length(F.trim("label")) > 0))
        .withColumn("_fold", F.upper(strip_accents(F.trim("label"))))
        .select("label", F.try_element_at(folded_months, F.col("_fold")).alias("month"))
        .where(F.col("month").isNotNull())
    )
    hits = rows.join(candidates, "label")
    return hits.groupBy("label", "month").agg(
        F.count_distinct("sheet_id", "row_idx").alias("rows"),
        F.count_distinct(*BLOCK_KEY).alias("blocks"),
    )


def _fold_ascii(text: str) -> str:
    import unicodedata

    decomposed = unicodedata.normalize("NFD", text.strip(" "))
    return "".join(ch for ch in decomposed if not unicodedata.combining(ch)).upper()


def reconcile_sheet_totals(grid: DataFrame, layout: Layout = DEFAULT_LAYOUT, tolerance: float = 1.0) -> DataFrame:
    """Each accepted block's printed yearly totals against the sum of its numeric month cells.

    Month rows contribute their cells and the anchor row the totals row's cells (both plain
    array lookups after exploding the block's year columns), so one aggregation on the block
    key, already the window's partitioning, does the check."""
    ann = annotate_blocks(slice_blocks(grid, layout=layout), layout)
    accepted = ann.where(F.col("geo_row").isNotNull() & F.col("header_row").isNotNull() & F.col("total").isNotNull())
    is_totals = F.col("row_idx") == F.col("anchor_idx")
    rows = accepted.where(is_month_row(layout) | is_totals).select(
        *BLOCK_KEY, is_totals.alias("_totals"), "cells", "total", F.explode("years").alias("y")
    )
    position = F.col("y.position")
    # Numbers are added up in place; texts, or whole rows of cells, would be sorted once per year column.
    text = F.coalesce(F.get(F.when(F.col("_totals"), F.col("total")).otherwise(F.col("cells")), position), F.lit(""))
    values = rows.select(*BLOCK_KEY, position.alias("position"), F.col("y.year").alias("year"), "_totals", to_number(text).alias("v"))
    g = values.groupBy(*BLOCK_KEY, "position", "year").agg(
        F.coalesce(F.sum(F.when(~F.col("_totals"), F.col("v"))), F.lit(0.0)).alias("computed"),
        F.max(F.when(F.col("_totals"), F.col("v"))).alias("reported"),
    )
    return g.where(F.col("reported").isNotNull()).select(
        *BLOCK_KEY, "year", "computed", "reported", (F.abs(F.col("computed") - F.col("reported")) <= tolerance).alias("matches")
    )


def block_inventory(grid: DataFrame, layout: Layout = DEFAULT_LAYOUT) -> DataFrame:
    """Per sheet and product: blocks found and rejected, the years the accepted blocks cover,
    and how many facts they give. Per-row fact counts are summed per block, then per sheet."""
    ann = annotate_blocks(slice_blocks(grid, layout=layout), layout)
    reason = reject_reason(F.col("geo_row"), F.col("header_row"))
    cells = F.col("cells")
    numeric = F.filter(
        F.col("years"),
        lambda s: is_number(F.coalesce(F.get(cells, s["position"]), F.lit(""))),
    )
    n_facts = F.when(reason.isNull() & is_month_row(layout), F.size(numeric)).otherwise(0)
    years = F.transform(F.col("years"), lambda s: s["year"])
    per_block = ann.groupBy(*BLOCK_KEY).agg(
        F.max(reason).alias("reason"),
        F.max(F.array_min(years)).alias("first_year"),
        F.max(F.array_max(years)).alias("last_year"),
        F.sum(n_facts).alias("facts"),
    )
    ok = F.col("reason").isNull()
    return per_block.groupBy("sheet_id", "product").agg(
        F.count(F.lit(1)).alias("blocks"),
        F.count_if(~ok).alias("rejected"),
        F.min(F.when(ok, F.col("first_year"))).alias("first_year"),
        F.max(F.when(ok, F.col("last_year"))).alias("last_year"),
        F.sum(F.when(ok, F.col("facts")).otherwise(0)).cast("bigint").alias("facts"),
    )


def uf_name_variants(grid: DataFrame, layout: Layout = DEFAULT_LAYOUT) -> DataFrame:
    """Places written several ways (case, spaces, accent forms) across block geography cells.
    The Unicode fold runs on the distinct place texts only."""
    ufs = block_attributes(slice_blocks(grid, layout=layout), layout).where(F.col("uf").isNotNull())
    per_text = ufs.groupBy("uf").agg(F.count(F.lit(1)).alias("_blocks"))
    folded = per_text.withColumn("fold", F.upper(F.regexp_replace(F.trim(nfc(F.col("uf"))), " +", " ")))
    g = folded.groupBy("fold").agg(
        F.array_sort(F.collect_list("uf")).alias("variants"), F.sum("_blocks").alias("blocks")
    )
    return g.where(F.size("variants") >= 2).select("fold", "variants", F.col("blocks").cast("bigint"))


MONTH_LABEL_AUDIT_SQL = BLOCK_ROWS_SQL + """
, m(month) AS (VALUES ('JANEIRO'),('FEVEREIRO'),('MARÇO'),('ABRIL'),('MAIO'),('JUNHO'),('JULHO'),('AGOSTO'),
                      ('SETEMBRO'),('OUTUBRO'),('NOVEMBRO'),('DEZEMBRO'))
SELECT b.lab AS label, m.month, count(DISTINCT (b.sheet_id, b.row_idx)) AS rows,
       count(DISTINCT (b.sheet_id, b.anchor_idx, b.product)) AS blocks
FROM b JOIN m ON upper(strip_accents(trim(b.lab))) = upper(strip_accents(m.month))
WHERE upper(b.lab) NOT IN (SELECT month FROM m)
GROUP BY b.lab, m.month
"""

RECONCILE_SHEET_TOTALS_SQL = BLOCK_ROWS_SQL + f"""
, tot AS (SELECT sheet_id, anchor_idx, product, arg_min(cells, row_idx) AS total
          FROM b WHERE lab = 'Total do Ano' GROUP BY ALL),
acc AS (SELECT * FROM attrs WHERE geo_row IS NOT NULL AND header_row IS NOT NULL),
mcells AS (
    SELECT b.sheet_id, b.anchor_idx, b.product, y.position, y.year, coalesce(b.cells[y.position + 1], '') AS value
    FROM b JOIN years y USING (sheet_id, anchor_idx, product)
    WHERE upper(b.lab) IN ('JANEIRO','FEVEREIRO','MARÇO','ABRIL','MAIO','JUNHO','JULHO','AGOSTO','SETEMBRO','OUTUBRO','NOVEMBRO','DEZEMBRO')
),
sums AS (SELECT sheet_id, anchor_idx, product, position, sum(CAST(value AS DOUBLE)) AS computed
         FROM mcells WHERE {NUMBER_SQL} GROUP BY ALL),
rep AS (SELECT y.sheet_id, y.anchor_idx, y.product, y.position, y.year, coalesce(t.total[y.position + 1], '') AS value
        FROM years y JOIN acc USING (sheet_id, anchor_idx, product) JOIN tot t USING (sheet_id, anchor_idx, product))
SELECT r.sheet_id, r.anchor_idx, r.product, r.year, coalesce(s.computed, 0.0) AS computed,
       CAST(r.value AS DOUBLE) AS reported,
       abs(coalesce(s.computed, 0.0) - CAST(r.value AS DOUBLE)) <= 1 AS matches
FROM rep r LEFT JOIN sums s USING (sheet_id, anchor_idx, product, position)
WHERE {NUMBER_SQL.replace("value", "r.value")}
"""

BLOCK_INVENTORY_SQL = BLOCK_CELLS_SQL + f"""
, yr AS (SELECT sheet_id, anchor_idx, product, min(year) AS fy, max(year) AS ly FROM years GROUP BY ALL),
nf AS (SELECT sheet_id, anchor_idx, product, count(*) AS facts FROM cells WHERE {NUMBER_SQL} GROUP BY ALL),
blk AS (SELECT a.sheet_id, a.anchor_idx, a.product, (a.geo_row IS NULL OR a.header_row IS NULL) AS bad, yr.fy, yr.ly,
               coalesce(nf.facts, 0) AS facts
        FROM attrs a LEFT JOIN yr USING (sheet_id, anchor_idx, product) LEFT JOIN nf USING (sheet_id, anchor_idx, product))
SELECT sheet_id, product, count(*) AS blocks, count(*) FILTER (WHERE bad) AS rejected,
       min(fy) FILTER (WHERE NOT bad) AS first_year, max(ly) FILTER (WHERE NOT bad) AS last_year,
       CAST(coalesce(sum(facts) FILTER (WHERE NOT bad), 0) AS BIGINT) AS facts
FROM blk GROUP BY sheet_id, product
"""

UF_NAME_VARIANTS_SQL = BLOCK_ROWS_SQL + """
, u AS (SELECT nullif(trim(string_split(geo_cell, '(')[-1], ')'), '') AS uf FROM attrs),
f AS (SELECT uf, upper(regexp_replace(trim(nfc_normalize(uf)), ' +', ' ', 'g')) AS fold FROM u WHERE uf IS NOT NULL)
SELECT fold, list_sort(list_distinct(list(uf))) AS variants, count(*) AS blocks
FROM f GROUP BY fold HAVING count(DISTINCT uf) >= 2
"""


def conflicting_source_volumes(grid: DataFrame, layout: Layout = DEFAULT_LAYOUT) -> DataFrame:
    """Per product, unit, place and month with at least two different volumes: the sheets and
    blocks that state one, how many volumes there are, and the smallest and greatest.

    Different sheets, blocks and volumes are counted by their ranks in sorted rows, which are dealt to more
    tasks the more there are."""
    tasks = row_tasks(grid, GRID_ROWS)
    cells = classify_block_cells(grid, layout, tasks).where(F.col("kind") == "number")
    month = month_start(F.col("year").cast("int"), month_index(F.col("dados"), layout.months))
    key = ("product", "unit", "uf", "year_month")
    values = cells.select("product", "unit", "uf", month.alias("year_month"), "sheet_id", "anchor_idx", F.col("value").cast("double").alias("v"))
    same = Window.partitionBy(*key)
    ranked = (
        values.repartition(tasks, *key)
        .withColumn("_volume", F.dense_rank().over(same.orderBy("v")))
        .withColumn("_block", F.dense_rank().over(same.orderBy("sheet_id", "anchor_idx")))
        .withColumn("_sheet", F.dense_rank().over(same.orderBy("sheet_id")))
    )
    return (
        ranked.groupBy(*key)
        .agg(
            F.max("_sheet").cast("bigint").alias("sheets"),
            F.max("_block").cast("bigint").alias("blocks"),
            F.max("_volume").cast("bigint").alias("volumes"),
            F.min("v").alias("lowest"),
            F.max("v").alias("highest"),
        )
        .where("volumes > 1")
    )


def uncovered_crosstabs(grid: DataFrame, layout: Layout = DEFAULT_LAYOUT) -> DataFrame:
    """Header rows that belong to no searched block, with the text of the title row four above
    and the number of values in the month rows of the thirteen rows below."""
    covered = block_attributes(slice_blocks(grid, layout=layout), layout).select("sheet_id", F.col("header_row").alias("row_idx"))
    headers = (
        grid.where(is_header_row(layout)).dropDuplicates(["sheet_id", "row_idx"]).join(covered, ["sheet_id", "row_idx"], "left_anti")
    )
    allowed = F.array(*[F.lit(y) for y in layout.years])
    years = F.filter(F.transform("cells", lambda c, i: F.when(F.array_contains(allowed, c), i)), lambda i: i.isNotNull())
    near = F.concat(F.array(F.lit(-4), F.lit(0)), F.sequence(F.lit(1), F.lit(13)))
    wanted = headers.select("sheet_id", F.col("row_idx").alias("_header"), years.alias("_years"), F.explode(near).alias("_step"))
    wanted = wanted.withColumn("row_idx", F.col("_header") + F.col("_step"))
    rows = wanted.join(grid, ["sheet_id", "row_idx"]).dropDuplicates(["sheet_id", "_header", "row_idx"])
    filled = F.size(F.filter("_years", lambda i: F.coalesce(F.get("cells", i), F.lit("")) != ""))
    return rows.groupBy("sheet_id", F.col("_header").alias("row_idx")).agg(
        F.coalesce(F.max(F.when(F.col("_step") == -4, label(layout))), F.lit("")).alias("title"),
        F.coalesce(F.sum(F.when((F.col("_step") > 0) & is_month_row(layout), filled)), F.lit(0)).cast("bigint").alias("values"),
    )
