"""Twelve-month volume forecasts per series from the current facts.

Seasonal method with growth: a target month's forecast is the mean of the same calendar month over
the last ``seasons`` years, each carried forward by the series' yearly growth once per year of
distance. Growth is the last twelve months' volume over that of the twelve before, when both are
complete and positive, else 1. A series with no earlier value for that calendar month gets its mean
monthly volume over the last twelve months (``basis`` 0).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crossfold.layout import SERIES
from crossfold.operators.facts import month_ordinal, monthly_series


def forecast_monthly_volume(history: DataFrame, horizon: int = 12, seasons: int = 3) -> DataFrame:
    """One aggregation per series: its months, of which there are twelve a year, are kept as a map."""
    months = monthly_series(history).select(*SERIES, month_ordinal(F.col("year_month")).alias("_m"), "volume")
    series = months.groupBy(*SERIES).agg(
        F.max("_m").alias("_last"), F.map_from_entries(F.collect_list(F.struct("_m", "volume"))).alias("_volumes")
    )

    def year_before(years: int) -> F.Column:
        """The volumes of twelve months that end ``years`` years before the last one."""
        ends = F.col("_last") - 12 * years
        return F.array_compact(F.transform(F.sequence(ends - 11, ends), lambda m: F.try_element_at("_volumes", m)))

    def total(values: str) -> F.Column:
        return F.aggregate(values, F.lit(0.0), lambda a, b: a + b)

    levels = series.withColumns({"_recent": year_before(0), "_before": year_before(1)})
    complete = (F.size("_recent") == 12) & (F.size("_before") == 12) & (total("_recent") > 0) & (total("_before") > 0)
    targets = levels.select(
        *SERIES,
        "_last",
        "_volumes",
        F.when(complete, total("_recent") / total("_before")).otherwise(1.0).alias("growth"),
        (total("_recent") / F.size("_recent")).alias("_level"),
        F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("horizon"),
    ).withColumn("_t", F.col("_last") + F.col("horizon"))
    carried = F.array(
        *[F.try_element_at("_volumes", F.col("_t") - 12 * k) * F.pow("growth", F.lit(k)) for k in range(1, seasons + 1)]
    )
    return targets.withColumn("_seen", F.array_compact(carried)).select(
        *SERIES,
        F.make_date((F.col("_t") / 12).cast("int"), (F.col("_t") % 12 + 1).cast("int"), F.lit(1)).alias("year_month"),
        F.col("horizon").cast("int"),
        F.when(F.size("_seen") > 0, total("_seen") / F.size("_seen")).otherwise(F.col("_level")).alias("forecast"),
        F.size("_seen").alias("basis"),
        "growth",
    )
