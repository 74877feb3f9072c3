"""Properties of extraction on generated sheets (Hypothesis); every sheet is made up."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from crossfold.layout import GRID_SCHEMA, MONTHS
from crossfold.plans.extraction import sheets_to_facts

AT = dt.datetime(2024, 1, 1)
LABEL_FORMS = [str.upper, str.lower, str.title]

value = st.one_of(
    st.integers(-1000, 100000).map(str),
    st.floats(-1e6, 1e6, allow_nan=False).map(lambda x: f"{x:.3f}"),
    st.sampled_from(["", "", "n/d", "-", "1.234,5"]),
)

block = st.fixed_dictionaries(
    {
        "product": st.sampled_from(["ÓLEO DIESEL TOTAL", "GLP TOTAL"]),
        "years": st.lists(st.integers(1990, 2026), min_size=1, max_size=6, unique=True),
        "months": st.lists(st.integers(0, 11), min_size=0, max_size=12, unique=True),
        "form": st.integers(0, 2),
        "values": st.lists(value, min_size=72, max_size=72),
        "gap": st.integers(0, 6),
    }
)


def _sheet(blocks):
    """Rows of one sheet and the facts they must give."""
    rows, expected, at = {}, [], 0
    for b in blocks:
        rows[at] = ["", f"{b['product']} (m3)"]
        rows[at + 2] = ["", "UN. DA FEDERAÇÃO", "(PARÁ)"]
        rows[at + 4] = ["", "Dados", *[str(y) for y in b["years"]], "TOTAL"]
        k = 0
        for i, m in enumerate(b["months"]):
            cells = []
            for y in b["years"]:
                v = b["values"][k % 72]
                k += 1
                cells.append(v)
                is_num = v not in ("", "n/d", "-", "1.234,5")
                if is_num and 1995 <= y <= 2022:
                    expected.append((dt.date(y, m + 1, 1), "PARÁ", b["product"], "m3", float(v)))
            rows[at + 5 + i] = ["", LABEL_FORMS[b["form"]](MONTHS[m]), *cells]
        at += 18 + b["gap"]
    return rows, expected


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(block, min_size=1, max_size=4), st.integers(1, 3), st.integers(1, 5))
def test_facts_are_the_numeric_in_range_cells(spark, blocks, copies, partitions):
    rows, expected = _sheet(blocks)
    data = [("s/a.xls#P", i, cells) for i, cells in rows.items()] * copies
    grid = spark.createDataFrame(data, GRID_SCHEMA).repartition(partitions)
    got = sorted(tuple(r)[:5] for r in sheets_to_facts(grid, at=AT).collect())
    assert got == sorted(expected)
