"""Read the project's Parquet tables from a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """``<folder>/<name>.parquet`` as a DataFrame (column pruning and filters reach the scan)."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


#: Rows that one task sorts or groups at a time.
TASK_ROWS = 250_000


def row_tasks(rows: DataFrame, each: int = TASK_ROWS) -> int:
    """Tasks for ``rows``, so that each gets about ``each`` of them however many there are. Counting a
    Parquet table reads only its footers."""
    return max(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-rows.count() // each))
