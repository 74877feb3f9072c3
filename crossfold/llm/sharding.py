"""Dealing rows to shards by jump consistent hashing."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crossfold.llm.tables import running_total, stored

SLOT_BUCKETS = 4096


def jump_hash(keys: np.ndarray, shards: int) -> np.ndarray:
    """The shard, 0 to ``shards - 1``, of each 64-bit key. With one shard more, a key either
    stays where it is or moves to the new shard, and about one in ``shards + 1`` moves."""
    state = keys.astype(np.uint64).copy()
    shard = np.zeros(len(state), np.int64)
    live = np.arange(len(state))
    jump = np.zeros(len(state), np.int64)
    while len(live):
        shard[live] = jump[live]
        state[live] = state[live] * np.uint64(2862933555777941757) + np.uint64(1)
        draw = (state[live] >> np.uint64(33)).astype(np.float64) + 1.0
        jump[live] = np.floor((shard[live] + 1) * (2.0**31 / draw)).astype(np.int64)
        live = live[jump[live] < shards]
    return shard


def shard_of(key: Column, shards: int) -> Column:
    """The shard of ``key``, which depends on its value and the number of shards alone; a null
    key has one too."""
    if shards < 1:
        raise ValueError("shards must be at least 1")

    @F.pandas_udf("int")
    def jump(hashed: pd.Series) -> pd.Series:
        return pd.Series(jump_hash(hashed.to_numpy(np.int64), shards), dtype="int32")

    return jump(F.xxhash64(key))


def assign_shards(rows: DataFrame, key: str, shards: int) -> DataFrame:
    """``rows`` with ``shard``, ``grown_shard`` (the shard if there were one more) and ``slot``,
    the row's place in its shard, without gaps from 0.

    Null keys share one shard, and rows with equal keys get a slot each. Columns of those names
    in ``rows`` are replaced. Slots come from counts per slice of a shard, so a shard is never
    sorted as a whole."""
    placed = stored(
        rows.drop("shard", "grown_shard", "slot").withColumns(
            {
                "shard": shard_of(F.col(key), shards),
                "grown_shard": shard_of(F.col(key), shards + 1),
                "_slice": F.pmod(F.xxhash64(F.lit("slot"), key), F.lit(SLOT_BUCKETS)),
                "_one": F.lit(1),
            }
        ),
        "shards",
    )
    counted = running_total(placed, ["shard"], "_slice", [key], "_one", "_slot")
    return counted.withColumn("slot", F.col("_slot") - 1).drop("_slice", "_one", "_slot")
