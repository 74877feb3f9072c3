"""Inputs that hold nothing to extract, quoted CSV text and odd numbers."""

import csv
import datetime as dt
import io
from hypothesis import strategies as st
from pyspark.sql import functions as F

from crossfold.functions import is_number
from crossfold.layout import GRID_SCHEMA, RAW_SCHEMA
from crossfold.operators.quality import conflicting_source_volumes, uncovered_crosstabs
from crossfold.plans.extraction import extract_crosstabs, sheets_to_facts
from crossfold.plans.workflow import extraction_route_check
from crossfold.sources.landing import scan_sheet_grid


# made-up texts with stray, doubled and unclosed quotes, line breaks and NULs
pieces = st.lists(st.sampled_from(['"', '""', ",", "\n", "\r\n", "a", " ", "\0", 'x"', '5" pipe', '"q,\r\n"']), max_size=24)


def test_a_quote_that_never_closes_is_reported(spark, scratch):
    texts = ['skip\nx,5" pipe,1\ny,2', 'skip\nx,"5 pipe,1\ny,2', 'skip\n"a""b",1\n', 'skip\n"a""\n']
    rows = [(str(i), dt.datetime(2020, 1, 1), len(t), t.encode()) for i, t in enumerate(texts)]
    grid = scan_sheet_grid(spark.createDataFrame(rows, RAW_SCHEMA), skipped=scratch)
    assert {(r.sheet_id, r.row_idx): r.cells for r in grid.collect()} == {
        ("0", 0): ["x", '5" pipe', "1"], ("0", 1): ["y", "2"], ("1", 0): ["x", "5 pipe,1\ny,2"],
        ("2", 0): ['a"b', "1"], ("3", 0): ['a"\n'],
    }
    reported = spark.read.parquet(scratch).collect()
    assert {(r.path, r.status) for r in reported} == {("1", "open_quote"), ("3", "open_quote")}


def test_numbers_end_where_the_text_ends(spark):
    texts = ["12", "-1.5e3", "12\n", "12\u0085", "12 "]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    assert [r[0] for r in df.select(is_number(F.col("t"))).collect()] == [True, True, False, False, False]


# a made-up block: title, place, header and one month
def _sheet(sheet, year, value, first=0, title="GLP TOTAL (t)"):
    rows = {0: ["", title], 2: ["", "REGIÃO", "NORTE"], 4: ["", "Dados", year], 5: ["", "JANEIRO", value]}
    return [(sheet, first + i, cells) for i, cells in rows.items()]


def test_conflicts_and_uncovered_crosstabs(spark):
    rows = _sheet("a", "2020", "1") + _sheet("b", "2020", "2") + _sheet("b", "2020", "3", 40, "glp total (t)")
    grid = spark.createDataFrame(rows + rows[:2], GRID_SCHEMA)
    (conflict,) = conflicting_source_volumes(grid).collect()
    assert (conflict.sheets, conflict.blocks, conflict.volumes, conflict.lowest, conflict.highest) == (2, 2, 2, 1.0, 2.0)
    assert [tuple(r) for r in uncovered_crosstabs(grid).collect()] == [("b", 44, "glp total (t)", 1)]
