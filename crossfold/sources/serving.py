"""Serving SQL tables: a JDBC database, or a table in the session catalog."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from crossfold.layout import FACT_COLUMNS


def write_jdbc(df: DataFrame, url: str, table: str, properties: dict | None = None, num_partitions: int = 8) -> None:
    """Drop, recreate and load ``table`` over JDBC; ``num_partitions`` caps the connections."""
    df.coalesce(num_partitions).write.jdbc(url, table, mode="overwrite", properties=properties or {})


def read_jdbc(spark: SparkSession, url: str, table: str, properties: dict | None = None) -> DataFrame:
    return spark.read.jdbc(url, table, properties=properties or {})


def write_catalog_table(df: DataFrame, table: str, location: str) -> DataFrame:
    """Drop and recreate ``table`` in the session catalog over Parquet files at ``location``,
    then read it back."""
    spark = df.sparkSession
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    df.write.mode("overwrite").format("parquet").option("path", location).saveAsTable(table)
    return spark.table(table)


def replace_table_rows(merged: DataFrame, table: str, root: str) -> DataFrame:
    """Replace a catalog table's rows in one commit: the rows are written to a new version
    folder under ``root`` and the table is then pointed at it. Readers see the old version or
    the new one, never a mix, and the old version stays readable while the new one is
    written (which also allows ``merged`` to be computed from the table itself)."""
    spark = merged.sparkSession
    location = f"{root.rstrip('/')}/v-{uuid.uuid4().hex}"
    merged.write.mode("errorifexists").parquet(location)
    if spark.catalog.tableExists(table):
        spark.sql(f"ALTER TABLE {table} SET LOCATION '{location}'")
        spark.catalog.refreshTable(table)
    else:
        spark.catalog.createTable(table, path=location, source="parquet")
    return spark.table(table)


def publish_facts(
    facts: DataFrame,
    table: str,
    location: str | None = None,
    url: str | None = None,
    properties: dict | None = None,
) -> DataFrame:
    """Copy the facts into the serving table, dropping and recreating it, and read it back.
    With ``url`` the table lives in a JDBC database; otherwise in the session catalog at
    ``location``."""
    rows = facts.select(*FACT_COLUMNS)
    if url is not None:
        write_jdbc(rows, url, table, properties)
        return read_jdbc(facts.sparkSession, url, table, properties).select(*FACT_COLUMNS)
    if location is None:
        raise ValueError("a catalog serving table needs a location")
    return write_catalog_table(rows, table, location).select(*FACT_COLUMNS)
