"""Steps whose tasks stay small however many rows there are."""

import datetime as dt

from crossfold.layout import FACT_SCHEMA
from crossfold.operators import facts as fx
from crossfold.operators import quality as qx
from crossfold.operators.blocks import slice_blocks
from crossfold.sources import tables
from tests.sheets import GOLDEN_ROWS, golden_grid, row


def _plan(df):
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def test_release_diff_has_more_tasks_for_more_rows(spark, monkeypatch):
    at = [dt.datetime(2020, 1, 1 + i) for i in range(3)]
    rows = [(dt.date(2020, 1, 1), f"place {i}", "GLP", "t", float(i * (k + 1)), at[k]) for i in range(20) for k in range(3)]
    monkeypatch.setattr(fx, "row_tasks", lambda history: tables.row_tasks(history, 5), raising=False)
    diff = fx.facts_release_diff(spark.createDataFrame(rows, FACT_SCHEMA))
    assert diff.rdd.getNumPartitions() == 12
    assert sorted(r.delta for r in diff.collect()) == [float(i) for i in range(1, 20)]


def test_conflicting_volumes_have_more_tasks_for_more_rows(spark, monkeypatch):
    monkeypatch.setattr(qx, "GRID_ROWS", 2, raising=False)
    other = {**GOLDEN_ROWS, 6: row("Janeiro", "9", "10.50", "21", "99")}
    grid = golden_grid(spark).union(golden_grid(spark, "second", other))
    found = qx.conflicting_source_volumes(grid)
    assert found.rdd.getNumPartitions() == len(GOLDEN_ROWS)
    got = {(r.product, r.year_month, r.sheets, r.blocks, r.volumes, r.lowest, r.highest) for r in found.collect()}
    assert got == {("ÓLEO DIESEL TOTAL", dt.date(2022, 1, 1), 2, 2, 2, 20.0, 21.0)}


def test_row_numbers_of_blocks_are_not_sent_to_every_task(spark):
    assert "Broadcast" not in _plan(slice_blocks(golden_grid(spark)))
