"""What the loads of the fact history published, missed and revised over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crossfold.layout import FACT_KEY, SERIES
from crossfold.operators.facts import latest_rows, month_ordinal, revised_volume


def _month(ordinal: F.Column) -> F.Column:
    return F.make_date((ordinal / 12).cast("int"), (ordinal % 12 + 1).cast("int"), F.lit(1))


def load_completeness(history: DataFrame) -> DataFrame:
    """Per load and series, the unbroken runs of months that the load did not publish although it
    or an earlier load had published the series from before them to after them.

    Windows hold one row per load of a series, and a row one entry per month of it."""
    rows = history.where(F.col("year_month").isNotNull())
    published = rows.groupBy(*SERIES, "created_at").agg(
        F.sort_array(F.collect_set(month_ordinal(F.col("year_month")))).alias("_months")
    )
    loads = rows.select(F.collect_set("created_at")).scalar()
    known = published.groupBy(*SERIES).agg(F.min("created_at").alias("_since")).withColumn("_loads", loads)
    expected = known.select(
        *SERIES,
        F.explode(F.filter("_loads", lambda at: at >= F.col("_since"))).alias("created_at"),
        F.array().cast("array<int>").alias("_months"),
    )
    both = published.unionByName(expected).groupBy(*SERIES, "created_at").agg(F.flatten(F.collect_list("_months")).alias("_months"))
    so_far = Window.partitionBy(*SERIES).orderBy("created_at").rowsBetween(Window.unboundedPreceding, 0)
    spans = both.select(
        *SERIES,
        "created_at",
        F.concat(
            F.array(F.min(F.array_min("_months")).over(so_far) - 1), "_months", F.array(F.max(F.array_max("_months")).over(so_far) + 1)
        ).alias("_edges"),
    )
    steps = F.transform(
        F.sequence(F.lit(1), F.size("_edges") - 1),
        lambda i: F.struct(F.get("_edges", i - 1).alias("a"), F.get("_edges", i).alias("b")),
    )
    gaps = spans.select(*SERIES, "created_at", F.explode(F.filter(steps, lambda s: s["b"] - s["a"] > 1)).alias("g"))
    return gaps.select(
        "created_at",
        *SERIES,
        _month(F.col("g.a") + 1).alias("first_month"),
        _month(F.col("g.b") - 1).alias("last_month"),
        (F.col("g.b") - F.col("g.a") - 1).cast("bigint").alias("months"),
    )


def facts_validity_history(history: DataFrame) -> DataFrame:
    """Per key, the periods in which a published volume held: ``valid_from``, ``valid_to`` (null
    for the last), ``volume`` and the number of ``loads`` that stated it. Windows hold one row per
    load of a key."""
    loads = history.groupBy(*FACT_KEY, "created_at").agg(F.sum_distinct("volume").alias("volume"))
    in_order = Window.partitionBy(*FACT_KEY).orderBy("created_at")
    before = F.lag("volume").over(in_order)
    opened = loads.withColumn("_opens", F.when(before.isNull() | revised_volume(before, F.col("volume")), 1).otherwise(0))
    numbered = opened.withColumn("_period", F.sum("_opens").over(in_order))
    periods = numbered.groupBy(*FACT_KEY, "_period").agg(
        F.min("created_at").alias("valid_from"), F.min_by("volume", "created_at").alias("volume"), F.count("*").alias("loads")
    )
    following = F.lead("valid_from").over(Window.partitionBy(*FACT_KEY).orderBy("valid_from"))
    return periods.select(*FACT_KEY, "valid_from", following.alias("valid_to"), "volume", "loads")


def unit_normalized_volume(history: DataFrame, factors: DataFrame) -> DataFrame:
    """Current volumes in cubic metres per product, place and month, by the factor that held in
    the month. Rows without a factor are counted as ``unconverted`` and not added."""
    current = latest_rows(history, keep_null_month=False)
    until = F.lead("valid_from").over(Window.partitionBy("product", "unit").orderBy("valid_from"))
    periods = factors.select("product", "unit", "valid_from", "m3_per_unit").distinct().withColumn("valid_to", until)
    f = periods.toDF("_product", "_unit", "_from", "_factor", "_to")
    held = (F.col("product") == F.col("_product")) & (F.col("unit") == F.col("_unit"))
    held = held & (F.col("year_month") >= F.col("_from")) & (F.col("_to").isNull() | (F.col("year_month") < F.col("_to")))
    return current.join(f, held, "left").groupBy("product", "uf", "year_month").agg(
        F.sum(F.col("volume") * F.col("_factor")).alias("volume_m3"),
        F.count("*").alias("rows"),
        F.count_if(F.col("_factor").isNull()).alias("unconverted"),
    )
