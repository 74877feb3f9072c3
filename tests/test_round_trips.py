"""Sinks: write, read back, overwrite with fewer rows, and check nothing stale remains."""

import datetime as dt
import os

from crossfold.layout import FACT_SCHEMA
from crossfold.plans.extraction import sheets_to_facts
from crossfold.plans.workflow import extraction_route_check, merge_release, release_preview_diff, upsert_facts_release
from crossfold.sources.serving import publish_facts, replace_table_rows
from crossfold.sources.tables import read_table
from tests.compare import normalized

AT = dt.datetime(2024, 2, 1)


def _facts(spark, rows):
    return spark.createDataFrame(rows, FACT_SCHEMA)


# made-up facts with awkward place texts (accents, a slash, digits only) and null keys
ODD_PLACES = [
    (dt.date(2020, 1, 1), "SÃO PAULO", "GLP TOTAL", "t", 1.0, AT),
    (dt.date(2020, 1, 1), "SÃO PAULO", "GLP TOTAL", "t", 1.0, AT),
    (dt.date(2020, 2, 1), "A/B", "GLP TOTAL", "t", 2.0, AT),
    (dt.date(2020, 3, 1), "01", "ÓLEO DIESEL TOTAL", "m3", -3.0, AT),
    (None, None, "ÓLEO DIESEL TOTAL", None, 0.0, AT),
]


def test_serving_table_is_replaced(spark, scratch):
    served = publish_facts(_facts(spark, ODD_PLACES), "test_serving", location=f"{scratch}/serving")
    assert normalized(tuple(r) for r in served.collect()) == normalized(ODD_PLACES)
    again = publish_facts(_facts(spark, ODD_PLACES[2:3]), "test_serving", location=f"{scratch}/serving")
    assert [tuple(r) for r in again.collect()] == [ODD_PLACES[2]]


def test_release_merge(spark, scratch):
    published = _facts(spark, ODD_PLACES)
    release_at = dt.datetime(2027, 1, 1)
    release = _facts(spark, [
        (dt.date(2020, 1, 1), "SÃO PAULO", "GLP TOTAL", "t", 9.0, release_at),
        (None, None, "ÓLEO DIESEL TOTAL", None, 5.0, release_at),
        (dt.date(2021, 1, 1), "PARÁ", "GLP TOTAL", "t", 4.0, release_at),
    ])
    merged = merge_release(published, release)
    want = ODD_PLACES[2:4] + [tuple(r) for r in release.collect()]
    assert normalized(tuple(r) for r in merged.collect()) == normalized(want)
    replace_table_rows(published, "test_published", f"{scratch}/published")
    once = upsert_facts_release("test_published", release, f"{scratch}/published")
    first = normalized(tuple(r) for r in once.collect())
    twice = upsert_facts_release("test_published", release, f"{scratch}/published")
    assert normalized(tuple(r) for r in twice.collect()) == first == normalized(want)


def test_route_check_is_empty(spark, data_dir, scratch):
    grid = read_table(spark, os.path.join(data_dir, "odd"), "sheet_grid")
    assert extraction_route_check(grid, scratch).count() == 0


def test_release_preview(spark):
    published = _facts(spark, ODD_PLACES)
    at = dt.datetime(2027, 1, 1)
    release = _facts(spark, [
        (dt.date(2020, 1, 1), "SÃO PAULO", "GLP TOTAL", "t", 1.0, at),
        (dt.date(2020, 2, 1), "A/B", "GLP TOTAL", "t", 3.0, at),
        (dt.date(2021, 1, 1), "PARÁ", "GLP TOTAL", "t", 4.0, at),
    ])
    got = {(r.uf, r.change, r.current_volume, r.release_volume) for r in release_preview_diff(published, release).collect()}
    assert got == {("SÃO PAULO", "unchanged", 1.0, 1.0), ("A/B", "revised", 2.0, 3.0), ("PARÁ", "new", None, 4.0)}
