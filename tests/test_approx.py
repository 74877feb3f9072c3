"""Approximate summaries against exact brute-force answers."""

import math
import os

import pytest
from pyspark.sql import functions as F

from crossfold.operators import approx as ax
from crossfold.operators.blocks import find_anchors
from crossfold.operators.facts import current_facts
from crossfold.sources.tables import read_table


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1", "odd"])
def test_distinct_sheets(spark, data_dir, scale):
    grid = read_table(spark, os.path.join(data_dir, scale), "sheet_grid")
    exact = {r[0]: r[1] for r in find_anchors(grid).groupBy("product").agg(F.count_distinct("sheet_id")).collect()}
    got = {r.product: r.sheets for r in ax.approx_distinct_sheets_per_product(grid).collect()}
    assert got.keys() == exact.keys()
    for p, n in exact.items():
        assert got[p] == n if n < 1000 else abs(got[p] - n) <= 0.05 * n


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1", "odd"])
def test_volume_quantiles(spark, data_dir, scale):
    history = read_table(spark, os.path.join(data_dir, scale), "facts_history")
    groups = {}
    for r in current_facts(history).select("product", "unit", "volume").collect():
        groups.setdefault((r.product, r.unit), []).append(r.volume)
    for r in ax.approx_volume_quantiles(history).collect():
        values = sorted(groups[(r.product, r.unit)])
        n = len(values)
        assert r.rows == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert v in values
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert min(abs(k - target) for k in ranks) <= max(0.01 * n, 1)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_frequent_labels(spark, data_dir, scale):
    grid = read_table(spark, os.path.join(data_dir, scale), "sheet_grid")
    distinct = grid.dropDuplicates(["sheet_id", "row_idx"])
    n = distinct.count()
    counts = {
        r[0]: r[1]
        for r in distinct.select(F.coalesce(F.get("cells", 1), F.lit("")).alias("l"))
        .where("l <> ''")
        .groupBy("l")
        .count()
        .collect()
    }
    got = {r.label: r.rows for r in ax.approx_frequent_labels(grid).collect()}
    for label, c in counts.items():
        if c >= 0.001 * n:
            assert label in got
        if c < 0.0005 * n:
            assert label not in got
    for label, c in got.items():
        assert abs(c - counts[label]) <= 0.0001 * n
