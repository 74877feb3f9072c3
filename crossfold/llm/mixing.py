"""Mixing sources to target weights by weighted fair queueing, in DataFrame operations alone."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crossfold.llm.tables import running_total, stored

WORD = "[^\\x20\\x09-\\x0D]+"
SLICES = 4096


def word_count(text: Column) -> Column:
    """The number of words of a text: runs without spaces and control characters 0x09 to 0x0D.
    A null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float, repeats: int) -> DataFrame:
    """``source, source_size, target`` for ``sizes`` (source, size): what each source gives to a
    mix of ``share`` times all sizes.

    Sources take the ``weights`` in turn, by code point with null last, and share the mix by
    weight. No target exceeds ``repeats`` times its source's size; what is over goes to the
    others by weight. The windows see one row per source, never one per document."""
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    ranked = sources.withColumn(
        "_weight",
        F.element_at(
            F.array(*[F.lit(float(w)) for w in weights]),
            ((F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights) + 1).cast("int"),
        ),
    ).withColumn("_most", F.col("source_size") * float(repeats))
    everything = Window.partitionBy()
    earlier = (
        Window.orderBy(F.col("_most") / F.col("_weight"), F.col("source").asc_nulls_last())
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    # Sources fill up in the order of size by weight. `_level` is the words per weight that are
    # left for a source and those after it once all before it are full.
    level = (F.sum("source_size").over(everything) * share - F.coalesce(F.sum("_most").over(earlier), F.lit(0.0))) / (
        F.sum("_weight").over(everything) - F.coalesce(F.sum("_weight").over(earlier), F.lit(0.0))
    )
    full = F.col("_level") * F.col("_weight") >= F.col("_most")
    return (
        ranked.withColumn("_level", level)
        .withColumn("_final", F.max(F.when(~full, F.col("_level"))).over(everything))
        .select("source", "source_size", F.when(full, F.col("_most")).otherwise(F.col("_final") * F.col("_weight")).alias("target"))
    )


def mix_sources(
    documents: DataFrame,
    key: str = "doc_id",
    weights: tuple[float, ...] = (3.0, 1.0, 2.0),
    share: float = 1.5,
    repeats: int = 2,
    seed: str = "mix",
) -> DataFrame:
    """How often a mix takes each document: ``key, source, size, source_size, target, copies``.

    Every source's documents are shuffled by a hash and queue up ``repeats`` times. A document's
    virtual finish time is the source's words up to and including it, divided by the source's
    target. The queue of all sources is sorted by that time and cut where the mix has ``share``
    times all words, so every source ends within about one document of its target. The same
    rows and ``seed`` give the same mix.

    A null text has no words; documents without words are taken when their turn comes. A null
    source is a source of its own. ``key`` must not be null."""
    sizes = stored(
        documents.select(
            key,
            "source",
            word_count(F.col("text")).alias("size"),
            F.pmod(F.xxhash64(F.lit(seed), key), F.lit(SLICES)).alias("_slice"),
            F.xxhash64(F.lit(seed + " order"), key).alias("_order"),
        ),
        "mix-sizes",
    )
    targets = source_targets(sizes, weights, share, repeats).withColumn("_queue", F.monotonically_increasing_id())
    targets = stored(targets, "mix-targets")
    queued = sizes.join(targets, sizes["source"].eqNullSafe(targets["source"])).drop(targets["source"])
    ahead = running_total(queued, ["_queue"], "_slice", ["_order", key], "size", "_ahead")
    turns = ahead.withColumn("_turn", F.explode(F.sequence(F.lit(0), F.lit(repeats - 1)))).withColumn(
        "_finish", F.when(F.col("target") > 0, (F.col("_turn") * F.col("source_size") + F.col("_ahead")) / F.col("target")).otherwise(0.0)
    )
    # All targets are met at time 1, so slices of time are slices of the queue.
    timed = stored(turns.withColumn("_time", F.floor(F.col("_finish") * SLICES)).withColumn("_all", F.lit(0)), "mix-queue")
    cut = running_total(timed, ["_all"], "_time", ["_finish", "_order", key, "_turn"], "size", "_taken")
    budget = timed.where("_turn = 0").agg((F.sum("size") * share).alias("_budget"))
    return (
        cut.join(F.broadcast(budget))
        .groupBy(key, "source", "size", "source_size", "target")
        .agg(F.sum(F.when(F.col("_taken") <= F.col("_budget"), 1).otherwise(0)).alias("copies"))
    )
