"""Analytics over the published fact history ``year_month, uf, product, unit, volume,
created_at``.

Most reports start from the *current facts*: per key ``(product, uf, unit, year_month)``
the distinct rows of that key's latest load. The reduction never gathers a key into one
task (a key may be republished by very many loads): rows are de-duplicated and totalled
per key and load with map-side combining, and only the small per-load totals are
compared. Per-series windows then hold one row per month of a series, so no window grows
with the data.

Each report has a DuckDB statement of the same result over a view named
``facts_history``; the tests run both and compare.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crossfold.layout import FACT_COLUMNS, FACT_KEY, MONTHS, SERIES
from crossfold.sources.tables import row_tasks

# The current-facts reduction in DuckDB, shared by the statements below.
CURRENT_FACTS_SQL = """
WITH ranked AS (
    SELECT *, max(created_at) OVER (PARTITION BY product, uf, unit, year_month) AS latest
    FROM facts_history
),
cur AS (
    SELECT DISTINCT year_month, uf, product, unit, volume, created_at
    FROM ranked
    WHERE created_at = latest AND year_month IS NOT NULL
)
"""


def revised_volume(old: Column, new: Column, rel_tol: float = 1e-9) -> Column:
    """Whether two volumes differ by more than the order of their additions can explain."""
    return F.abs(new - old) > rel_tol * F.greatest(F.abs(old), F.abs(new))


def latest_rows(history: DataFrame, keep_null_month: bool = True) -> DataFrame:
    """Per key, the distinct rows whose ``created_at`` is the key's greatest; nulls in the key
    compare equal.

    Built so that no key is ever gathered into one task: the distinct and the per-key
    maximum combine map-side, and the final semi-join is keyed by key and load time, so a
    key republished by many loads spreads over as many partitions."""
    rows = history if keep_null_month else history.where(F.col("year_month").isNotNull())
    distinct = rows.select(*FACT_COLUMNS).dropDuplicates()
    latest = distinct.groupBy(*FACT_KEY).agg(F.max("created_at").alias("_latest"))
    cond = [distinct[k].eqNullSafe(latest[k]) for k in FACT_KEY] + [distinct["created_at"] == latest["_latest"]]
    return distinct.join(latest, cond, "left_semi")


def load_totals(history: DataFrame) -> DataFrame:
    """Volume and row count per key and load over the distinct dated rows:
    ``product, uf, unit, year_month, created_at, volume, rows``.

    Within one key and load, distinct rows are distinct volumes, so distinct aggregates do
    the de-duplication: they combine map-side by (key, load, volume) and shuffle once by
    (key, load)."""
    dated = history.where(F.col("year_month").isNotNull())
    return dated.groupBy(*FACT_KEY, "created_at").agg(
        F.sum_distinct("volume").alias("volume"), F.count_distinct("volume").alias("rows")
    )


def latest_facts_snapshot(history: DataFrame) -> DataFrame:
    """The current state of the published history, null months included."""
    return latest_rows(history, keep_null_month=True)


LATEST_FACTS_SNAPSHOT_SQL = """
WITH ranked AS (
    SELECT *, max(created_at) OVER (PARTITION BY product, uf, unit, year_month) AS latest
    FROM facts_history
)
SELECT DISTINCT year_month, uf, product, unit, volume, created_at FROM ranked WHERE created_at = latest
"""


def current_facts(history: DataFrame) -> DataFrame:
    """The current facts with a known month."""
    return latest_rows(history, keep_null_month=False)


def month_ordinal(ym: Column) -> Column:
    """Months since year 0, so that consecutive months differ by one."""
    return F.year(ym) * 12 + F.month(ym) - 1


def monthly_series(history: DataFrame) -> DataFrame:
    """Current volume per series and month: ``product, unit, uf, year_month, volume, rows``.

    The latest load of each key is picked from per-load totals (one row per key and load),
    so the rows themselves are only ever combined map-side, never gathered per key."""
    latest = load_totals(history).groupBy(*FACT_KEY).agg(
        F.max_by(F.struct("volume", "rows"), "created_at").alias("_c")
    )
    return latest.select("product", "unit", "uf", "year_month", "_c.volume", "_c.rows")


def monthly_volume_by_product_state(history: DataFrame) -> DataFrame:
    return monthly_series(history).select("product", "unit", "uf", "year_month", "volume", "rows")


MONTHLY_VOLUME_BY_PRODUCT_STATE_SQL = CURRENT_FACTS_SQL + """
SELECT product, unit, uf, year_month, sum(volume) AS volume, count(*) AS rows
FROM cur GROUP BY product, unit, uf, year_month
"""


def annual_volume_by_product_state(history: DataFrame) -> DataFrame:
    return (
        monthly_series(history)
        .groupBy("product", "unit", "uf", F.year("year_month").cast("int").alias("year"))
        .agg(F.sum("volume").alias("volume"), F.count(F.lit(1)).alias("months"))
    )


ANNUAL_VOLUME_BY_PRODUCT_STATE_SQL = CURRENT_FACTS_SQL + """
SELECT product, unit, uf, CAST(year(year_month) AS INTEGER) AS year,
       sum(volume) AS volume, count(DISTINCT year_month) AS months
FROM cur GROUP BY product, unit, uf, year(year_month)
"""


def _series_window(*extra: str) -> Window:
    return Window.partitionBy(*SERIES, *extra)


def yoy_growth_by_product_state(history: DataFrame) -> DataFrame:
    m = monthly_series(history).withColumn("_m", month_ordinal(F.col("year_month")))
    year_ago = _series_window().orderBy("_m").rangeBetween(-12, -12)
    previous = F.sum("volume").over(year_ago)
    return m.select(
        "product", "unit", "uf", "year_month", "volume", previous.alias("previous")
    ).withColumn(
        "growth",
        F.when(F.col("previous") != 0, (F.col("volume") - F.col("previous")) / F.col("previous")),
    )


YOY_GROWTH_BY_PRODUCT_STATE_SQL = CURRENT_FACTS_SQL + """
, m AS (SELECT product, unit, uf, year_month, sum(volume) AS volume FROM cur GROUP BY ALL)
SELECT a.product, a.unit, a.uf, a.year_month, a.volume, b.volume AS previous,
       CASE WHEN b.volume <> 0 THEN (a.volume - b.volume) / b.volume END AS growth
FROM m a LEFT JOIN m b
  ON a.product IS NOT DISTINCT FROM b.product AND a.unit IS NOT DISTINCT FROM b.unit
 AND a.uf IS NOT DISTINCT FROM b.uf AND b.year_month = a.year_month - INTERVAL 12 MONTH
"""


def state_share_of_product(history: DataFrame) -> DataFrame:
    m = monthly_series(history.where(F.col("uf").isNotNull()))
    total = F.sum("volume").over(Window.partitionBy("product", "unit", "year_month"))
    return m.select("product", "unit", "uf", "year_month", "volume", total.alias("total")).withColumn(
        "share", F.when(F.col("total") != 0, F.col("volume") / F.col("total"))
    )


STATE_SHARE_OF_PRODUCT_SQL = CURRENT_FACTS_SQL + """
, m AS (SELECT product, unit, uf, year_month, sum(volume) AS volume FROM cur WHERE uf IS NOT NULL GROUP BY ALL)
SELECT product, unit, uf, year_month, volume, total,
       CASE WHEN total <> 0 THEN volume / total END AS share
FROM (SELECT *, sum(volume) OVER (PARTITION BY product, unit, year_month) AS total FROM m)
"""


def top_states_by_product_year(history: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` places with the largest yearly volume per product, unit and year. The ranking
    window holds one row per place of a (product, unit, year), so it stays small."""
    yearly = (
        monthly_series(history)
        .where(F.col("uf").isNotNull())
        .groupBy("product", "unit", "uf", F.year("year_month").cast("int").alias("year"))
        .agg(F.sum("volume").alias("volume"))
    )
    w = Window.partitionBy("product", "unit", "year").orderBy(F.desc("volume"), F.asc("uf"))
    return (
        yearly.withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= k)
        .select("product", "unit", "year", "rank", "uf", "volume")
    )


TOP_STATES_BY_PRODUCT_YEAR_SQL = CURRENT_FACTS_SQL + """
, y AS (SELECT product, unit, uf, CAST(year(year_month) AS INTEGER) AS year, sum(volume) AS volume
        FROM cur WHERE uf IS NOT NULL GROUP BY product, unit, uf, year(year_month))
SELECT product, unit, year, rank, uf, volume FROM (
    SELECT *, CAST(row_number() OVER (PARTITION BY product, unit, year ORDER BY volume DESC, uf ASC) AS INTEGER) AS rank
    FROM y) WHERE rank <= 5
"""


def missing_months_report(history: DataFrame) -> DataFrame:
    """Months strictly inside a series' span with no current fact. Only the gaps are
    expanded, found by comparing each present month with the next one."""
    present = monthly_series(history).select(*SERIES, month_ordinal(F.col("year_month")).alias("_m"))
    nxt = F.lead("_m").over(_series_window().orderBy("_m"))
    gaps = present.select(*SERIES, "_m", nxt.alias("_next")).where(F.col("_next") > F.col("_m") + 1)
    missing = gaps.select(*SERIES, F.explode(F.sequence(F.col("_m") + 1, F.col("_next") - 1)).alias("_g"))
    return missing.select(
        *SERIES, F.make_date((F.col("_g") / 12).cast("int"), (F.col("_g") % 12 + 1).cast("int"), F.lit(1)).alias("year_month")
    )


MISSING_MONTHS_REPORT_SQL = CURRENT_FACTS_SQL + """
, s AS (SELECT product, unit, uf, min(year_month) AS f, max(year_month) AS l FROM cur GROUP BY ALL),
grid AS (SELECT product, unit, uf, CAST(g AS DATE) AS year_month
         FROM s, LATERAL generate_series(f, l, INTERVAL 1 MONTH) AS t(g))
SELECT g.product, g.unit, g.uf, g.year_month FROM grid g
WHERE NOT EXISTS (SELECT 1 FROM cur c WHERE c.product IS NOT DISTINCT FROM g.product
      AND c.unit IS NOT DISTINCT FROM g.unit AND c.uf IS NOT DISTINCT FROM g.uf AND c.year_month = g.year_month)
"""


def rolling_12m_volume(history: DataFrame) -> DataFrame:
    m = monthly_series(history).withColumn("_m", month_ordinal(F.col("year_month")))
    trailing = _series_window().orderBy("_m").rangeBetween(-11, 0)
    return m.select(
        "product",
        "unit",
        "uf",
        "year_month",
        "volume",
        F.sum("volume").over(trailing).alias("rolling"),
        F.count(F.lit(1)).over(trailing).cast("int").alias("months"),
    )


ROLLING_12M_VOLUME_SQL = CURRENT_FACTS_SQL + """
, m AS (SELECT product, unit, uf, year_month, sum(volume) AS volume,
               year(year_month) * 12 + month(year_month) - 1 AS o FROM cur GROUP BY ALL)
SELECT product, unit, uf, year_month, volume,
       sum(volume) OVER w AS rolling, CAST(count(*) OVER w AS INTEGER) AS months
FROM m WINDOW w AS (PARTITION BY product, unit, uf ORDER BY o RANGE BETWEEN 11 PRECEDING AND CURRENT ROW)
"""


def cumulative_ytd_volume(history: DataFrame) -> DataFrame:
    m = monthly_series(history).withColumn("_y", F.year("year_month"))
    ytd = _series_window("_y").orderBy("year_month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return m.select("product", "unit", "uf", "year_month", "volume", F.sum("volume").over(ytd).alias("ytd"))


CUMULATIVE_YTD_VOLUME_SQL = CURRENT_FACTS_SQL + """
, m AS (SELECT product, unit, uf, year_month, sum(volume) AS volume FROM cur GROUP BY ALL)
SELECT product, unit, uf, year_month, volume,
       sum(volume) OVER (PARTITION BY product, unit, uf, year(year_month) ORDER BY year_month
                         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS ytd
FROM m
"""


def facts_to_crosstab(history: DataFrame, first_year: int = 1995, last_year: int = 2022, months=MONTHS) -> DataFrame:
    """Current facts back into month-by-year cross-tabs: one row per product, unit, place and
    calendar month, one ``cl_<year>`` sum per year. A single aggregation with one conditional
    sum per year, so the pivot costs one shuffle."""
    years = list(range(first_year, last_year + 1))
    cur = monthly_series(history).where(F.year("year_month").between(first_year, last_year))
    year = F.year("year_month")
    agg = cur.groupBy("product", "unit", "uf", F.month("year_month").alias("_mo")).agg(
        *[F.sum(F.when(year == y, F.col("volume"))).alias(f"cl_{y}") for y in years]
    )
    names = F.array(*[F.lit(m) for m in months])
    return agg.select(
        "product", "unit", "uf", F.get(names, F.col("_mo") - 1).alias("dados"), *[f"cl_{y}" for y in years]
    )


FACTS_TO_CROSSTAB_SQL = CURRENT_FACTS_SQL + """
SELECT product, unit, uf,
       ['JANEIRO','FEVEREIRO','MARÇO','ABRIL','MAIO','JUNHO','JULHO','AGOSTO','SETEMBRO','OUTUBRO','NOVEMBRO','DEZEMBRO'][month(year_month)] AS dados,
""" + ",\n".join(
    f"       sum(volume) FILTER (WHERE year(year_month) = {y}) AS cl_{y}" for y in range(1995, 2023)
) + """
FROM cur WHERE year(year_month) BETWEEN 1995 AND 2022
GROUP BY product, unit, uf, month(year_month)
"""


def unit_conflicts(history: DataFrame) -> DataFrame:
    g = monthly_series(history).groupBy("product", "uf").agg(
        F.array_sort(F.collect_set("unit")).alias("units"),
        F.sum(F.when(F.col("unit").isNotNull(), F.col("rows")).otherwise(0)).alias("rows"),
    )
    return g.where(F.size("units") >= 2)


UNIT_CONFLICTS_SQL = CURRENT_FACTS_SQL + """
SELECT product, uf, list_sort(list_distinct(list(unit))) AS units, count(unit) AS rows
FROM cur GROUP BY product, uf HAVING count(DISTINCT unit) >= 2
"""


def series_coverage(history: DataFrame) -> DataFrame:
    """Span, months present and loads per series. Every key with a month has current rows,
    so one aggregation over the dated history gives all four figures."""
    dated = history.where(F.col("year_month").isNotNull())
    return dated.groupBy(*SERIES).agg(
        F.min("year_month").alias("first_month"),
        F.max("year_month").alias("last_month"),
        F.count_distinct("year_month").alias("months"),
        F.count_distinct("created_at").alias("loads"),
    )


SERIES_COVERAGE_SQL = CURRENT_FACTS_SQL + """
, loads AS (SELECT product, unit, uf, count(DISTINCT created_at) AS loads
            FROM facts_history WHERE year_month IS NOT NULL GROUP BY ALL)
SELECT c.product, c.unit, c.uf, min(year_month) AS first_month, max(year_month) AS last_month,
       count(DISTINCT year_month) AS months, any_value(l.loads) AS loads
FROM cur c JOIN loads l ON c.product IS NOT DISTINCT FROM l.product
 AND c.unit IS NOT DISTINCT FROM l.unit AND c.uf IS NOT DISTINCT FROM l.uf
GROUP BY c.product, c.unit, c.uf
"""


def seasonal_profile_by_product(history: DataFrame) -> DataFrame:
    g = monthly_series(history).groupBy("product", "unit", F.month("year_month").cast("int").alias("month")).agg(
        F.sum("volume").alias("volume")
    )
    total = F.sum("volume").over(Window.partitionBy("product", "unit"))
    return g.select("product", "unit", "month", "volume", F.when(total != 0, F.col("volume") / total).alias("share"))


SEASONAL_PROFILE_BY_PRODUCT_SQL = CURRENT_FACTS_SQL + """
, g AS (SELECT product, unit, CAST(month(year_month) AS INTEGER) AS month, sum(volume) AS volume
        FROM cur GROUP BY product, unit, month(year_month))
SELECT product, unit, month, volume,
       CASE WHEN sum(volume) OVER (PARTITION BY product, unit) <> 0
            THEN volume / sum(volume) OVER (PARTITION BY product, unit) END AS share
FROM g
"""


def volume_anomaly_flags(history: DataFrame, threshold: float = 5.0) -> DataFrame:
    """Months far from the series' typical value for that calendar month: robust z-score
    ``|x - median| / MAD`` above ``threshold``. The window spans one series and calendar
    month, at most one row per year."""
    m = monthly_series(history).withColumn("_mo", F.month("year_month"))
    w = _series_window("_mo")
    with_median = m.withColumn("median", F.median("volume").over(w))
    dev = F.abs(F.col("volume") - F.col("median"))
    with_mad = with_median.withColumn("_dev", dev).withColumn("mad", F.median("_dev").over(w))
    return with_mad.where((F.col("mad") > 0) & (F.col("_dev") > threshold * F.col("mad"))).select(
        "product", "unit", "uf", "year_month", "volume", "median", "mad", (F.col("_dev") / F.col("mad")).alias("score")
    )


VOLUME_ANOMALY_FLAGS_SQL = CURRENT_FACTS_SQL + """
, m AS (SELECT product, unit, uf, year_month, sum(volume) AS x FROM cur GROUP BY ALL),
md AS (SELECT *, median(x) OVER (PARTITION BY product, unit, uf, month(year_month)) AS med FROM m),
mad AS (SELECT *, median(abs(x - med)) OVER (PARTITION BY product, unit, uf, month(year_month)) AS mad FROM md)
SELECT product, unit, uf, year_month, x AS volume, med AS median, mad, abs(x - med) / mad AS score
FROM mad WHERE mad > 0 AND abs(x - med) > 5 * mad
"""


def duplicate_facts_report(history: DataFrame) -> DataFrame:
    return history.groupBy(*FACT_COLUMNS).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") >= 2)


DUPLICATE_FACTS_REPORT_SQL = """
SELECT year_month, uf, product, unit, volume, created_at, count(*) AS copies
FROM facts_history GROUP BY ALL HAVING count(*) >= 2
"""


def preview_facts(facts: DataFrame, n: int = 20) -> DataFrame:
    """The first ``n`` rows in a total order (all fact columns ascending, nulls first)."""
    return facts.orderBy(*[F.col(c).asc_nulls_first() for c in FACT_COLUMNS]).limit(n)


PREVIEW_FACTS_SQL = """
SELECT * FROM facts_history
ORDER BY year_month ASC NULLS FIRST, uf ASC NULLS FIRST, product ASC NULLS FIRST,
         unit ASC NULLS FIRST, volume ASC NULLS FIRST, created_at ASC NULLS FIRST
LIMIT 20
"""


def facts_release_diff(history: DataFrame) -> DataFrame:
    """Per key with two or more loads, the latest load's volume against the previous one's,
    where they differ. The window holds one row per load of a key. Rows are dealt by key once, to more tasks
    the more there are, and all steps work on what a task has."""
    dealt = history.repartition(row_tasks(history), *FACT_KEY)
    per_load = dealt.dropDuplicates().groupBy(*FACT_KEY, "created_at").agg(F.sum("volume").alias("volume"))
    w = Window.partitionBy(*FACT_KEY).orderBy(F.desc("created_at"))
    ranked = per_load.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= 2)
    pairs = ranked.groupBy(*FACT_KEY).agg(
        F.max_by("created_at", F.when(F.col("_rn") == 2, 1)).alias("previous_at"),
        F.max_by("created_at", F.when(F.col("_rn") == 1, 1)).alias("latest_at"),
        F.max_by("volume", F.when(F.col("_rn") == 2, 1)).alias("previous_volume"),
        F.max_by("volume", F.when(F.col("_rn") == 1, 1)).alias("latest_volume"),
    )
    return pairs.where(
        F.col("previous_at").isNotNull() & revised_volume(F.col("previous_volume"), F.col("latest_volume"))
    ).select(
        *FACT_KEY,
        "previous_at",
        "latest_at",
        "previous_volume",
        "latest_volume",
        (F.col("latest_volume") - F.col("previous_volume")).alias("delta"),
    )


FACTS_RELEASE_DIFF_SQL = """
WITH d AS (SELECT DISTINCT * FROM facts_history),
l AS (SELECT product, uf, unit, year_month, created_at, sum(volume) AS volume FROM d GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY product, uf, unit, year_month ORDER BY created_at DESC) AS rn FROM l),
p AS (SELECT product, uf, unit, year_month,
             max(created_at) FILTER (WHERE rn = 2) AS previous_at, max(created_at) FILTER (WHERE rn = 1) AS latest_at,
             max(volume) FILTER (WHERE rn = 2) AS previous_volume, max(volume) FILTER (WHERE rn = 1) AS latest_volume
      FROM r WHERE rn <= 2 GROUP BY ALL)
SELECT *, latest_volume - previous_volume AS delta FROM p
WHERE previous_at IS NOT NULL AND previous_volume <> latest_volume
"""


def state_product_mix(history: DataFrame) -> DataFrame:
    """Each product's share of a place's yearly volume in one unit (volumes in different
    units are never added): ``uf, unit, year, product, volume, total, share``."""
    yearly = (
        monthly_series(history)
        .where(F.col("uf").isNotNull())
        .groupBy("uf", "unit", F.year("year_month").cast("int").alias("year"), "product")
        .agg(F.sum("volume").alias("volume"))
    )
    total = F.sum("volume").over(Window.partitionBy("uf", "unit", "year"))
    return yearly.select("uf", "unit", "year", "product", "volume", total.alias("total")).withColumn(
        "share", F.when(F.col("total") != 0, F.col("volume") / F.col("total"))
    )


STATE_PRODUCT_MIX_SQL = CURRENT_FACTS_SQL + """
, y AS (SELECT uf, unit, CAST(year(year_month) AS INTEGER) AS year, product, sum(volume) AS volume
        FROM cur WHERE uf IS NOT NULL GROUP BY uf, unit, year(year_month), product)
SELECT uf, unit, year, product, volume, total, CASE WHEN total <> 0 THEN volume / total END AS share
FROM (SELECT *, sum(volume) OVER (PARTITION BY uf, unit, year) AS total FROM y)
"""


def series_revision_history(history: DataFrame) -> DataFrame:
    """Per series and load: how many months the load published, how many of them it revised
    (a different volume than the key's previous load), how many it published for the first
    time, and the total absolute revision. Built on per-(key, load) totals; the window that
    finds a key's previous load holds one row per load of that key."""
    totals = load_totals(history)
    w = Window.partitionBy(*FACT_KEY).orderBy("created_at")
    prev = totals.select("*", F.lag("volume").over(w).alias("_prev"), F.lag("created_at").over(w).alias("_prev_at"))
    revised = F.col("_prev_at").isNotNull() & revised_volume(F.col("_prev"), F.col("volume"))
    return prev.groupBy(*SERIES, "created_at").agg(
        F.count(F.lit(1)).alias("months"),
        F.count_if(revised).alias("revised"),
        F.count_if(F.col("_prev_at").isNull()).alias("first_published"),
        F.coalesce(F.sum(F.when(revised, F.abs(F.col("volume") - F.col("_prev")))), F.lit(0.0)).alias("revision"),
    )


SERIES_REVISION_HISTORY_SQL = """
WITH d AS (SELECT DISTINCT * FROM facts_history WHERE year_month IS NOT NULL),
t AS (SELECT product, uf, unit, year_month, created_at, sum(volume) AS volume FROM d GROUP BY ALL),
p AS (SELECT *, lag(volume) OVER w AS prev, lag(created_at) OVER w AS prev_at FROM t
      WINDOW w AS (PARTITION BY product, uf, unit, year_month ORDER BY created_at))
SELECT product, unit, uf, created_at, count(*) AS months,
       count(*) FILTER (WHERE prev_at IS NOT NULL AND volume <> prev) AS revised,
       count(*) FILTER (WHERE prev_at IS NULL) AS first_published,
       coalesce(sum(abs(volume - prev)) FILTER (WHERE prev_at IS NOT NULL AND volume <> prev), 0.0) AS revision
FROM p GROUP BY product, unit, uf, created_at
"""
