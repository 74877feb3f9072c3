"""Turn landed files into facts as they arrive; a newer copy of a path replaces the facts of
the older copy.

Each micro-batch decodes its copies and extracts their facts with the batch operators,
tags them with the copy's path and landing time, and writes them to its own batch folder
(overwritten if the batch is replayed after a stop, so nothing is repeated). A copy that
yields no facts writes one marker row, so an invalid or empty newer copy still supersedes
the older copy's facts. Reading keeps, per path, only the newest copy's rows: superseded
facts are retracted at read time, and an occasional compaction can rewrite them away.
Undecodable copies are quarantined per batch.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crossfold.functions import month_index, month_start
from crossfold.layout import DEFAULT_LAYOUT, FACT_COLUMNS, NO_FILE_TOO_OLD, RAW_SCHEMA, Layout
from crossfold.operators.cells import classify_block_cells
from crossfold.sources.landing import decode_sheet_exports, file_status


def copy_facts(copies: DataFrame, layout: Layout = DEFAULT_LAYOUT) -> DataFrame:
    """Facts of each copy with ``path`` and ``copy_time``, plus one marker row (null fact
    columns, ``marker`` true) for every copy."""
    copy_id = F.concat(F.col("path"), F.lit("\u0001"), F.col("modificationTime").cast("string"))
    ids = copies.select("path", F.col("modificationTime").alias("copy_time"), copy_id.alias("_copy"))
    decoded = decode_sheet_exports(copies.select(copy_id.alias("path"), "modificationTime", "length", "content"))
    cells = classify_block_cells(decoded, layout).where(F.col("kind") == "number")
    facts = cells.select(
        F.col("sheet_id").alias("_copy"),
        month_start(F.col("year").cast("int"), month_index(F.col("dados"), layout.months)).alias("year_month"),
        "uf",
        "product",
        "unit",
        F.col("value").cast("double").alias("volume"),
        F.current_timestamp().alias("created_at"),
        F.lit(False).alias("marker"),
    ).join(ids, "_copy")
    markers = ids.select(
        "_copy",
        *[F.lit(None).cast(t).alias(c) for c, t in
          (("year_month", "date"), ("uf", "string"), ("product", "string"), ("unit", "string"),
           ("volume", "double"))],
        F.current_timestamp().alias("created_at"),
        F.lit(True).alias("marker"),
        "path",
        "copy_time",
    )
    return facts.unionByName(markers).drop("_copy")


def batch_writer(sink: str, quarantine: str, layout: Layout = DEFAULT_LAYOUT) -> Callable[[DataFrame, int], None]:
    def write(batch: DataFrame, batch_id: int) -> None:
        copies = batch.select("path", "modificationTime", "length", "content")
        copy_facts(copies, layout).write.mode("overwrite").parquet(f"{sink}/batch_id={batch_id}")
        status = file_status(F.col("length"), F.col("content"))
        copies.select("path", "modificationTime", "length", status.alias("status")).where(
            F.col("status") != "ok"
        ).write.mode("overwrite").parquet(f"{quarantine}/batch_id={batch_id}")

    return write


def run_landed_files_to_facts(
    spark: SparkSession,
    source: str,
    sink: str,
    checkpoint: str,
    quarantine: str,
    files_per_batch: int = 1,
    layout: Layout = DEFAULT_LAYOUT,
):
    """Process every arrival file under ``source`` (Parquet files of landed-file rows,
    ``path, modificationTime, length, content``) in file-time order, then stop."""
    arrivals = (
        spark.readStream.schema(RAW_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .option("recursiveFileLookup", "true")
        .option("maxFileAge", NO_FILE_TOO_OLD)
        .parquet(source)
    )
    query = (
        arrivals.writeStream.foreachBatch(batch_writer(sink, quarantine, layout))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return query


def read_landed_facts(spark: SparkSession, sink: str) -> DataFrame:
    """Facts of the newest copy of every path, with ``path``. The newest copy per path is an
    aggregation (combined map-side) joined back on the path, so a path with very many facts
    is never gathered into one task. Ties on the landing time keep the last batch's rows."""
    rows = spark.read.parquet(sink)
    newest = rows.groupBy("path").agg(F.max(F.struct("copy_time", "batch_id")).alias("_n"))
    current = rows.join(newest, "path").where(
        (F.col("copy_time") == F.col("_n.copy_time")) & (F.col("batch_id") == F.col("_n.batch_id"))
    )
    return current.where(~F.col("marker")).select(*FACT_COLUMNS, "path")


def compact_landed_facts(spark: SparkSession, sink: str, dst: str) -> DataFrame:
    """Write the resolved facts (newest copy per path) to ``dst`` and read them back, so
    readers can use the compact copy instead of resolving the growing sink."""
    read_landed_facts(spark, sink).write.mode("overwrite").parquet(dst)
    return spark.read.parquet(dst)
