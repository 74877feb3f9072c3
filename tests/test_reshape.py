import datetime as dt

import pytest
from crossfold.operators import reshape as rs

AT = dt.datetime(2024, 1, 1)


def _wide(spark):
    return spark.createDataFrame(
        [("JANEIRO", 1.0, None, "GLP TOTAL", "t", "PARÁ"), ("MARCO", 0.0, -2.0, "GLP TOTAL", "t", None)],
        "Dados string, cl_2020 double, cl_2021 double, product string, unit string, uf string",
    )


def test_wide_reshaping(spark):
    wide = _wide(spark)
    assert rs.select_value_columns(wide, ("Dados", "product", "unit", "uf")) == ["cl_2020", "cl_2021"]
    assert rs.select_year_slice(wide, "cl_2021").columns == ["month", "uf", "product", "unit", "volume"]
    assert rs.drop_null_volumes(rs.select_year_slice(wide, "cl_2021")).count() == 1
    renamed = rs.prefix_year_columns(spark.createDataFrame([(1, 2.0)], "`2020` int, x double"))
    assert renamed.columns == ["cl_2020", "x"]
    facts = rs.wide_to_facts(wide, at=AT).collect()
    assert sorted((f.year_month, f.volume) for f in facts if f.year_month) == [(dt.date(2020, 1, 1), 1.0)]
    assert sorted(f.volume for f in facts if f.year_month is None) == [-2.0, 0.0]


def test_union_and_preview(spark):
    a = spark.createDataFrame([(1, "a")], "n int, s string")
    b = spark.createDataFrame([("b", 2), ("b", 2)], "s string, n int")
    assert rs.union_all([a, b]).count() == 3
    assert [r.n for r in rs.preview(rs.union_all([a, b]), 2, ["s", "n"]).collect()] == [1, 2]
    with pytest.raises(ValueError):
        rs.union_all([])
