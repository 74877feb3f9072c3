"""Revisions between landed copies of one path, on made-up sheet exports."""

import datetime as dt

from crossfold.layout import RAW_SCHEMA
from crossfold.plans.workflow import landing_revision_diff

# made-up sheet export with two months of one product and place
TEMPLATE = (
    "primeira linha\r\n"
    ",GLP TOTAL (t)\r\n"
    ",UN. DA FEDERAÇÃO,(PARÁ)\r\n"
    ",Dados,2020,2021\r\n"
    "{rows}"
)


def _copy(path, day, rows):
    text = TEMPLATE.format(rows="".join(f",{m},{a},{b}\r\n" for m, a, b in rows)).encode()
    return (path, dt.datetime(2024, 1, day), len(text), text)


def test_added_removed_changed(spark):
    listing = spark.createDataFrame(
        [
            _copy("p.csv", 1, [("JANEIRO", "1", "2"), ("FEVEREIRO", "3", "")]),
            _copy("p.csv", 2, [("JANEIRO", "1", "5"), ("MARÇO", "7", "")]),
            _copy("p.csv", 3, [("JANEIRO", "1", "5"), ("MARÇO", "7", "")]),
            ("p.csv", dt.datetime(2024, 1, 4), 0, b""),
            _copy("q.csv", 1, [("JANEIRO", "1", "2")]),
        ],
        RAW_SCHEMA,
    )
    got = sorted(
        (r.modificationTime.day, str(r.year_month), r.change, r.old_volume, r.new_volume)
        for r in landing_revision_diff(listing).collect()
    )
    assert got == sorted(
        [
            (2, "2020-02-01", "removed", 3.0, None),
            (2, "2020-03-01", "added", None, 7.0),
            (2, "2021-01-01", "changed", 2.0, 5.0),
            (4, "2020-01-01", "removed", 1.0, None),
            (4, "2020-03-01", "removed", 7.0, None),
            (4, "2021-01-01", "removed", 5.0, None),
        ]
    )
