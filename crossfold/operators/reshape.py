"""Small reshaping operators for wide block tables and fact tables."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crossfold.layout import BLOCK_KEY, DEFAULT_LAYOUT, FACT_COLUMNS, Layout


def prefix_year_columns(df: DataFrame, years: Iterable[str] | None = None, prefix: str = "cl_") -> DataFrame:
    """Rename year columns ``2020`` -> ``cl_2020`` (all-digit names when ``years`` is not given)."""
    names = set(years) if years is not None else {c for c in df.columns if c.isdigit()}
    return df.withColumnsRenamed({c: f"{prefix}{c}" for c in df.columns if c in names})


def select_value_columns(wide: DataFrame, ids: Sequence[str] = DEFAULT_LAYOUT.ids) -> list[str]:
    """The measure columns of a wide table: every column that is not an identifier (nor a
    block-key or row column), in table order."""
    skip = set(ids) | set(BLOCK_KEY) | {"row_idx", "dados"}
    return [c for c in wide.columns if c not in skip]


def select_year_slice(wide: DataFrame, column: str, month_col: str = "Dados") -> DataFrame:
    """One year column of a wide table exposed as ``volume`` next to the identifiers."""
    return wide.select(
        F.col(month_col).alias("month"), "uf", "product", "unit", F.col(column).alias("volume")
    )


def drop_null_volumes(df: DataFrame) -> DataFrame:
    """Drop missing measures; zero and negative values stay."""
    return df.where(F.col("volume").isNotNull())


def project_facts(df: DataFrame) -> DataFrame:
    """The six fact columns in fact order."""
    return df.select(*FACT_COLUMNS)


def union_all(frames: Iterable[DataFrame]) -> DataFrame:
    """Concatenate frames by column name, keeping duplicates. Builds one flat union."""
    frames = list(frames)
    if not frames:
        raise ValueError("nothing to union")
    return reduce(lambda a, b: a.unionByName(b), frames)


def preview(df: DataFrame, n: int = 20, order_by: Sequence[str] = ()) -> DataFrame:
    """The first ``n`` rows; with ``order_by`` in that total order (ascending, nulls first),
    otherwise in no defined order."""
    if order_by:
        df = df.orderBy(*[F.col(c).asc_nulls_first() for c in order_by])
    return df.limit(n)


def attach_block_attributes(rows: DataFrame, attrs: DataFrame) -> DataFrame:
    """Stamp block rows with per-block attributes (``unit``, ``uf``, ...) by the block key."""
    return rows.join(attrs, list(BLOCK_KEY))


def wide_to_facts(wide: DataFrame, layout: Layout = DEFAULT_LAYOUT, at=None) -> DataFrame:
    """Facts from a wide table with ``Dados``/``dados``, ``product, unit, uf`` and ``cl_<year>``
    columns, in one unpivot (every year column read in the same scan)."""
    from crossfold.functions import load_time, month_index, month_start, year_from_name

    month_col = "Dados" if "Dados" in wide.columns else "dados"
    values = [c for c in wide.columns if c.startswith(layout.prefix)]
    created = load_time(at)
    if not values:
        return wide.sparkSession.createDataFrame([], "year_month date, uf string, product string, unit string, volume double").withColumn("created_at", created)
    long = wide.select(month_col, "product", "unit", "uf", *[F.col(v).cast("double").alias(v) for v in values]).unpivot(
        [month_col, "product", "unit", "uf"], values, "name", "volume"
    )
    return drop_null_volumes(long).select(
        month_start(year_from_name(F.col("name")).try_cast("int"), month_index(F.col(month_col), layout.months)).alias("year_month"),
        "uf",
        "product",
        "unit",
        "volume",
        created.alias("created_at"),
    )
