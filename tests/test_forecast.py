"""Forecasts on made-up series with a known answer."""

import datetime as dt

from crossfold.layout import FACT_SCHEMA
from crossfold.operators.forecast import forecast_monthly_volume

AT = dt.datetime(2024, 1, 1)


def test_seasonal_series_is_forecast_exactly(spark):
    rows = []
    for year in range(2015, 2020):
        for m in range(1, 13):
            rows.append((dt.date(year, m, 1), "PARÁ", "GLP TOTAL", "t", 100.0 + m, AT))
            rows.append((dt.date(year, m, 1), None, "GLP TOTAL", None, float(m), AT))
    rows.append((dt.date(2019, 6, 1), "BAHIA", "GLP TOTAL", "t", 10.0, AT))
    got = forecast_monthly_volume(spark.createDataFrame(rows, FACT_SCHEMA)).collect()
    pa = {(r.year_month.month, r.horizon): r.forecast for r in got if r.uf == "PARÁ"}
    assert pa == {((m - 1) % 12 + 1, m): 100.0 + ((m - 1) % 12 + 1) for m in range(1, 13)}
    assert {r.year_month for r in got if r.uf == "PARÁ"} == {dt.date(2020, m, 1) for m in range(1, 13)}
    assert len([r for r in got if r.uf is None]) == 12
    bahia = [r for r in got if r.uf == "BAHIA"]
    assert len(bahia) == 12 and {r.forecast for r in bahia} == {10.0}
    assert all(r.growth == 1.0 for r in got)


def test_growing_series_stays_on_trend(spark):
    rows = [(dt.date(2016 + y, m, 1), "PARÁ", "GLP TOTAL", "t", 100 * 1.1**y, AT) for y in range(4) for m in range(1, 13)]
    got = forecast_monthly_volume(spark.createDataFrame(rows, FACT_SCHEMA)).collect()
    assert len(got) == 12 and all(abs(r.forecast - 100 * 1.1**4) < 1e-6 for r in got)
