import datetime as dt

from pyspark.sql import functions as F

from crossfold.plans.extraction import extract, extract_crosstabs, sheets_to_facts
from tests.sheets import golden_grid

AT = dt.datetime(2024, 1, 1)

EXPECTED = sorted(
    [
        (dt.date(2021, 1, 1), "Tudo", "ÓLEO DIESEL TOTAL", "m3", 10.5),
        (dt.date(2021, 2, 1), "Tudo", "ÓLEO DIESEL TOTAL", "m3", 0.0),
        (dt.date(2021, 3, 1), "Tudo", "ÓLEO DIESEL TOTAL", "m3", -3.0),
        (dt.date(2021, 11, 1), "Tudo", "ÓLEO DIESEL TOTAL", "m3", 4.0),
        (dt.date(2022, 1, 1), "Tudo", "ÓLEO DIESEL TOTAL", "m3", 20.0),
        (dt.date(2022, 3, 1), "Tudo", "ÓLEO DIESEL TOTAL", "m3", 7.25),
        (dt.date(1995, 1, 1), "NORTE", "GLP TOTAL", "m3" if False else "t", 2.0),
        (dt.date(1995, 1, 1), "NORTE", "GLP TOTAL", "t", 2.0),
    ]
)


def _facts(df):
    return sorted(tuple(r)[:5] for r in df.collect())


def test_golden_sheet_gives_eight_facts(spark):
    facts = sheets_to_facts(golden_grid(spark), at=AT)
    assert _facts(facts) == EXPECTED
    assert facts.agg(F.sum("volume")).first()[0] == 42.75
    assert {r.created_at for r in facts.collect()} == {AT}


def test_repeated_rows_count_once(spark):
    assert _facts(sheets_to_facts(golden_grid(spark, copies=3), at=AT)) == EXPECTED


def test_reports_name_text_cells(spark):
    out = extract(golden_grid(spark), at=AT)
    assert out.rejected.count() == 0
    q = [(r.anchor_idx, r.row_idx, r.year, r.value) for r in out.quarantined.collect()]
    assert q == []  # 'n/d' sits under a non-year column


def test_wide_rows(spark):
    wide = extract_crosstabs(golden_grid(spark))
    rows = {(r.anchor_idx, r.row_idx): r for r in wide.collect()}
    assert sorted(rows) == [(2, 6), (2, 7), (2, 8), (2, 19), (30, 34), (30, 35)]
    r = rows[(2, 7)]
    assert (r.dados, r.cl_2021, r.cl_2022, r.unit, r.uf) == ("FEVEREIRO", 0.0, None, "m3", "Tudo")
    assert rows[(30, 34)].cl_1995 == 2.0 and rows[(30, 34)].uf == "NORTE"
    assert len(wide.columns) == 7 + 28
