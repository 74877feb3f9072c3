"""Intermediate tables, exact running totals and bounded id filters shared by the jobs."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crossfold.session import run_folder


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared work folder and read back: later steps neither
    recompute it nor depend on the executors that made it."""
    spark = df.sparkSession
    path = run_folder(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def running_total(
    df: DataFrame, groups: list[str], bucket: str, order: list[str], value: str, name: str
) -> DataFrame:
    """``name``: the sum of ``value`` over the rows up to and including each row, per
    ``groups`` in the order of ``bucket``, then ``order``.

    Totals per bucket are summed first, so a group that holds a large share of all rows is
    spread over its buckets and never meets in one task. ``groups`` and ``bucket`` must not
    be null; ``df`` is read twice."""
    keys = [*groups, bucket]
    earlier = Window.partitionBy(*groups).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    before = df.groupBy(*keys).agg(F.sum(value).alias("_total")).select(
        *keys, F.coalesce(F.sum("_total").over(earlier), F.lit(0)).alias("_before")
    )
    inside = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    return (
        df.withColumn("_inside", F.sum(value).over(inside))
        .join(before, keys)
        .withColumn(name, F.col("_before") + F.col("_inside"))
        .drop("_before", "_inside")
    )


#: Bits of the filters that drop rows before a join, in words of 64. They fix what is sent to every task.
_WORDS = 1 << 18


def _filtered(rows: DataFrame, column: str, ids: DataFrame, key: str, how: str) -> DataFrame:
    def place(name: str) -> Column:
        return F.pmod(F.xxhash64(name), F.lit(64 * _WORDS))

    bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), (place(key) % 64).cast("int"))
    words = ids.groupBy(F.floor(place(key) / 64).alias("__word")).agg(F.bit_or(bit).alias("__bits"))
    held = (F.floor(place(column) / 64) == F.col("__word")) & (F.getbit("__bits", (place(column) % 64).cast("int")) == 1)
    return rows.join(F.broadcast(words), held, how)


def perhaps_in(rows: DataFrame, column: str, ids: DataFrame, key: str) -> DataFrame:
    """The ``rows`` whose ``column`` is in ``ids``, and some others: what is left to an exact join.

    What tasks get is a table of bits of fixed size, whatever the number of ids. When they fill it
    up, more of the other rows stay."""
    return _filtered(rows, column, ids, key, "left_semi")


def surely_not_in(rows: DataFrame, column: str, ids: DataFrame, key: str) -> DataFrame:
    """The ``rows`` that ``perhaps_in`` leaves out."""
    return _filtered(rows, column, ids, key, "left_anti")


def without_ids(rows: DataFrame, ids: DataFrame, key: str) -> DataFrame:
    """``rows`` whose ``key`` isn't in ``ids``. Only rows that may be are shuffled."""
    checked = perhaps_in(rows, key, ids, key).join(ids.select(key), key, "left_anti").select(rows.columns)
    return checked.unionByName(surely_not_in(rows, key, ids, key))


class HashFilter:
    """A filter of fixed size for hashes, looked up inside Python tasks: it keeps every hash it was built
    from and drops most others. It takes ``2 ** bits / 8`` bytes whatever the number of hashes."""

    def __init__(self, hashes: DataFrame, column: str, bits: int = 26):
        spark: SparkSession = hashes.sparkSession
        place = F.pmod(F.col(column), F.lit(1 << bits)) + 1
        rows = (
            hashes.groupBy(F.bitmap_bucket_number(place).alias("part"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bitmap"))
            .collect()
        )
        table = np.zeros((1 << bits) // 8, np.uint8)
        width = 4096
        for part, bitmap in rows:
            table[(part - 1) * width : part * width] = np.frombuffer(bitmap, np.uint8)
        self._bits = bits
        self._table = spark.sparkContext.broadcast(table)

    def hold(self, hashes: np.ndarray) -> np.ndarray:
        """For each of ``hashes`` (unsigned), whether the filter may hold it."""
        at = (hashes & np.uint64((1 << self._bits) - 1)).astype(np.int64)
        return (self._table.value[at >> 3] >> (at & 7).astype(np.uint8)) & 1 == 1
