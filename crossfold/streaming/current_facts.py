"""Keep the current facts while loads arrive as a stream, in any order.

The stream keeps the distinct volumes of each key and load in its checkpoint. Whatever a
micro-batch changes is written to the batch's own folder, which a restart overwrites, so nothing is
repeated. The current facts are the rows of each key's latest load there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crossfold.layout import FACT_COLUMNS, FACT_KEY, NO_FILE_TOO_OLD
from crossfold.operators.facts import latest_rows


def run_current_facts(
    spark: SparkSession,
    source: str,
    schema: T.StructType,
    sink: str,
    checkpoint: str,
    files_per_batch: int = 1,
    glob: str | None = None,
):
    """Process every load file available under ``source`` (Parquet, ``files_per_batch`` files
    per micro-batch) and stop; call again after new files arrive or after a stop."""
    reader = (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .option("recursiveFileLookup", "true")
        .option("maxFileAge", NO_FILE_TOO_OLD)
    )
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    volumes = reader.parquet(source).groupBy(*FACT_KEY, "created_at").agg(F.collect_set("volume").alias("volume"))

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = batch.withColumn("volume", F.explode("volume")).select(*FACT_COLUMNS)
        rows.write.mode("overwrite").parquet(f"{sink}/batch_id={batch_id}")

    query = (
        volumes.writeStream.foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .outputMode("update")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return query


def read_current_facts(spark: SparkSession, sink: str) -> DataFrame:
    """The current facts from the sink: per key, the distinct rows of its latest load."""
    return latest_rows(spark.read.parquet(sink), keep_null_month=True)


def compact_current_facts(spark: SparkSession, sink: str, dst: str) -> DataFrame:
    """Write the resolved current facts to ``dst`` and read them back, so readers can use the
    compact copy instead of resolving the growing sink."""
    read_current_facts(spark, sink).write.mode("overwrite").parquet(dst)
    return spark.read.parquet(dst)
