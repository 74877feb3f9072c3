"""Reports on loads, with small made-up histories."""

import datetime as dt

from crossfold.layout import FACT_SCHEMA
from crossfold.operators.loads import facts_validity_history, load_completeness, unit_normalized_volume
from crossfold.plans.workflow import merge_release, release_preview_diff
from crossfold.operators.facts import latest_rows


def _day(n):
    return dt.datetime(2024, 1, n)


def _fact(month, volume, load, uf="PARÁ", unit="t"):
    return (month and dt.date(2020, month, 1), uf, "GLP TOTAL", unit, volume, _day(load))


def test_missed_months_are_listed_per_load(spark):
    rows = [_fact(m, 1.0, 1) for m in (1, 2, 5)] + [_fact(m, 1.0, 2) for m in (2, 3, 7)] + [_fact(1, 1.0, 3, uf=None)]
    got = {(r.created_at.day, r.uf, r.first_month.month, r.last_month.month, r.months)
           for r in load_completeness(spark.createDataFrame(rows, FACT_SCHEMA)).collect()}
    assert got == {(1, "PARÁ", 3, 4, 2), (2, "PARÁ", 1, 1, 1), (2, "PARÁ", 4, 6, 3), (3, "PARÁ", 1, 7, 7)}


def test_validity_periods_follow_changes(spark):
    rows = [_fact(1, 1.0, 1), _fact(1, 1.0, 2), _fact(1, 2.0, 3), _fact(1, 2.0, 3), _fact(1, 1.0, 5), _fact(None, 4.0, 2)]
    got = facts_validity_history(spark.createDataFrame(rows, FACT_SCHEMA)).collect()
    dated = sorted((r.valid_from.day, r.valid_to and r.valid_to.day, r.volume, r.loads) for r in got if r.year_month)
    assert dated == [(1, 3, 1.0, 2), (3, 5, 2.0, 1), (5, None, 1.0, 1)]
    assert [(r.volume, r.valid_to) for r in got if not r.year_month] == [(4.0, None)]


def test_units_convert_by_the_factor_of_the_month(spark):
    factors = spark.createDataFrame(
        [("GLP TOTAL", "t", dt.date(2020, 2, 1), 2.0), ("GLP TOTAL", "t", dt.date(2020, 3, 1), 3.0)] * 2,
        "product string, unit string, valid_from date, m3_per_unit double",
    )
    rows = [_fact(m, 10.0, 1) for m in (1, 2, 3)] + [_fact(3, 5.0, 1, unit=None)]
    got = unit_normalized_volume(spark.createDataFrame(rows, FACT_SCHEMA), factors).collect()
    assert {(r.year_month.month, r.volume_m3, r.rows, r.unconverted) for r in got} == {(1, None, 1, 1), (2, 20.0, 1, 0), (3, 30.0, 2, 1)}


def test_preview_states_what_the_merge_gives(spark):
    published = spark.createDataFrame([_fact(1, 1.0, 1), _fact(None, 3.0, 1), _fact(2, 5.0, 1)], FACT_SCHEMA)
    release = spark.createDataFrame([_fact(1, 2.0, 9), _fact(1, 2.0, 9), _fact(None, 3.0, 9), _fact(4, 7.0, 9)], FACT_SCHEMA)
    preview = {r.year_month: (r.release_volume, r.change) for r in release_preview_diff(published, release).collect()}
    after = {r.year_month: r.volume for r in latest_rows(merge_release(published, release)).collect()}
    assert {k: v[0] for k, v in preview.items()} == {k: after[k] for k in preview}
    assert {k and k.month: v[1] for k, v in preview.items()} == {1: "revised", None: "unchanged", 4: "new"}
