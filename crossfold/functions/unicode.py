"""Unicode normalization, which Spark has no built-in for.

These run as Arrow-batched pandas UDFs and are only applied to small, already
reduced sets of labels (distinct cell texts), never to whole grids."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf


@pandas_udf(T.StringType())
def _nfc(s: pd.Series) -> pd.Series:
    return s.map(lambda v: None if v is None else unicodedata.normalize("NFC", v))


@pandas_udf(T.StringType())
def _nfd(s: pd.Series) -> pd.Series:
    return s.map(lambda v: None if v is None else unicodedata.normalize("NFD", v))


def nfc(c: Column) -> Column:
    """Canonical composition."""
    return _nfc(c)


def strip_accents(c: Column) -> Column:
    """Canonical decomposition, then every combining mark removed."""
    return F.regexp_replace(_nfd(c), r"\p{M}", "")
