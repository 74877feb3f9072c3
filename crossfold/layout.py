"""Sheet layout parameters and the schemas shared by every operator."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

# Portuguese month names, January to December, as printed (upper-cased) in the sheets.
MONTHS = (
    "JANEIRO",
    "FEVEREIRO",
    "MARÇO",
    "ABRIL",
    "MAIO",
    "JUNHO",
    "JULHO",
    "AGOSTO",
    "SETEMBRO",
    "OUTUBRO",
    "NOVEMBRO",
    "DEZEMBRO",
)

# Products searched for by default: diesel and liquefied petroleum gas totals.
PATTERNS = ("ÓLEO DIESEL TOTAL", "GLP TOTAL")


@dataclass(frozen=True)
class Layout:
    """Where things sit in a cross-tab block and what counts as a month or a year.

    A block starts at an *anchor* row whose label (column ``label_col``) contains one of
    ``patterns`` and spans ``height`` rows. Inside it, the first row whose label contains a
    geography marker gives the place (column ``geo_col``), the first row labelled exactly
    ``header_label`` names the columns, and rows labelled with a month hold the values.
    """

    patterns: tuple[str, ...] = PATTERNS
    months: tuple[str, ...] = MONTHS
    first_year: int = 1995
    last_year: int = 2022
    height: int = 18
    label_col: int = 1
    geo_col: int = 2
    geo_markers: tuple[str, ...] = ("FED", "REG")
    header_label: str = "Dados"
    total_label: str = "Total do Ano"
    prefix: str = "cl_"
    ids: tuple[str, ...] = ("Dados", "product", "unit", "uf")
    partition_by: tuple[str, ...] = ("product", "uf")

    @property
    def years(self) -> tuple[str, ...]:
        """Allowed year header texts, oldest first."""
        return tuple(str(y) for y in range(self.first_year, self.last_year + 1))

    @property
    def year_columns(self) -> tuple[str, ...]:
        return tuple(f"{self.prefix}{y}" for y in self.years)


DEFAULT_LAYOUT = Layout()

GRID_SCHEMA = T.StructType(
    [
        T.StructField("sheet_id", T.StringType()),
        T.StructField("row_idx", T.LongType()),
        T.StructField("cells", T.ArrayType(T.StringType(), containsNull=False)),
    ]
)

RAW_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("modificationTime", T.TimestampType()),
        T.StructField("length", T.LongType()),
        T.StructField("content", T.BinaryType()),
    ]
)

FACT_SCHEMA = T.StructType(
    [
        T.StructField("year_month", T.DateType()),
        T.StructField("uf", T.StringType()),
        T.StructField("product", T.StringType()),
        T.StructField("unit", T.StringType()),
        T.StructField("volume", T.DoubleType()),
        T.StructField("created_at", T.TimestampType()),
    ]
)

#: File streams skip files that are this much older than the newest one; late files must count.
NO_FILE_TOO_OLD = "36500d"

FACT_COLUMNS = tuple(FACT_SCHEMA.names)
FACT_KEY = ("product", "uf", "unit", "year_month")
SERIES = ("product", "unit", "uf")
BLOCK_KEY = ("sheet_id", "anchor_idx", "product")
