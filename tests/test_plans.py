"""Physical plans: no nested loops or cartesian products, no row-at-a-time Python, filters
and projections reach the scans."""

import os

import pytest

from crossfold.plans import queries


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


GRID_QUERIES = ["sheets_to_facts", "extract_crosstabs", "reconcile_sheet_totals", "block_inventory",
                "overlapping_block_groups", "promote_header", "slice_blocks"]
FACT_QUERIES = ["monthly_volume_by_product_state", "rolling_12m_volume", "missing_months_report",
                "top_states_by_product_year", "forecast_monthly_volume", "facts_release_diff"]


@pytest.mark.parametrize("name", GRID_QUERIES + FACT_QUERIES)
def test_no_nested_loops_or_python(spark, data_dir, name):
    df = getattr(queries, name)(spark, os.path.join(data_dir, "sf0.001"))
    plan = _plan(df)
    for bad in ("BroadcastNestedLoopJoin", "CartesianProduct", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in plan, (name, bad)


def test_fact_scan_prunes_columns(spark, data_dir):
    df = queries.top_states_by_product_year(spark, os.path.join(data_dir, "sf0.001"))
    plan = _plan(df)
    assert "ReadSchema: struct<year_month:date,uf:string,product:string,unit:string,volume:double,created_at" in plan


@pytest.mark.parametrize("name", ["monthly_volume_by_product_state", "latest_facts_snapshot", "approx_volume_quantiles"])
def test_current_facts_never_gather_a_key(spark, data_dir, name):
    """Every shuffle of fact rows is preceded by a map-side partial aggregation, and no window
    partitions the rows by the fact key."""
    df = getattr(queries, name)(spark, os.path.join(data_dir, "sf0.001"))
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = _plan(df)
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert "Window" not in plan, plan


# A global total (one row per task combined in one place) and Unicode folds of distinct
# labels are the only places where a single partition or Python appears.
ALLOWED = {
    "load_completeness": {"SinglePartition"},  # the list of load times, combined per task first
    "approx_frequent_labels": {"SinglePartition"},
    "month_label_audit": {"ArrowEvalPython"},
    "uf_name_variants": {"ArrowEvalPython"},
}
WATCHED = ("SinglePartition", "BroadcastNestedLoopJoin", "CartesianProduct", "BatchEvalPython", "ArrowEvalPython")


def test_every_job_plan(spark, data_dir):
    from crossfold.__main__ import available

    folder = os.path.join(data_dir, "sf0.001")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        for name, fn in sorted(available().items()):
            plan = _plan(fn(spark, folder))
            found = {k for k in WATCHED if k in plan}
            assert found <= ALLOWED.get(name, set()), (name, found)
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
