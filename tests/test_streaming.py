"""Streaming jobs on small made-up inputs, with several batches and restarts."""

import datetime as dt
import os

import pytest
from pyspark.sql import types as T

from crossfold.layout import FACT_SCHEMA, RAW_SCHEMA
from crossfold.operators.facts import latest_facts_snapshot
from crossfold.streaming import current_facts as cf
from crossfold.streaming import landed_files as lf
from tests.compare import normalized


def _t(day):
    return dt.datetime(2024, 1, day)


def _arrive(spark, rows, schema, folder, mtime):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(folder)
    for name in os.listdir(folder):
        if name.endswith(".parquet"):
            os.utime(os.path.join(folder, name), (mtime, mtime))


def test_current_facts_stream_matches_snapshot_in_any_order(spark, scratch):
    k = (dt.date(2020, 1, 1), "PARÁ", "GLP TOTAL", "t")
    n = (dt.date(2020, 2, 1), None, "GLP TOTAL", None)
    loads = [
        [(*k, 1.0, _t(3)), (*n, 7.0, _t(1))],
        [(*k, 5.0, _t(1)), (*k, 2.0, _t(3)), (*k, 2.0, _t(3))],
        [(*n, 8.0, _t(2)), (*k, 9.0, _t(2))],
    ]
    source, sink, ck = f"{scratch}/in", f"{scratch}/out", f"{scratch}/ck"
    everything = []
    for i, rows in enumerate(loads):
        _arrive(spark, rows, FACT_SCHEMA, f"{source}/load-{i}", 1_700_000_000 + i)
        everything += rows
        cf.run_current_facts(spark, source, FACT_SCHEMA, sink, ck)  # one restart per arrival
    got = cf.read_current_facts(spark, sink)
    want = latest_facts_snapshot(spark.createDataFrame(everything, FACT_SCHEMA))
    assert normalized(tuple(r) for r in got.collect()) == normalized(tuple(r) for r in want.collect())
    assert len(got.collect()) == 3  # k at day 3 with volumes 1 and 2, n at day 2
    compact = cf.compact_current_facts(spark, sink, f"{scratch}/compact")
    assert normalized(tuple(r) for r in compact.collect()) == normalized(tuple(r) for r in got.collect())


# a made-up sheet export: skipped first line, title, place, header, one month
SHEET = (
    "linha ignorada\r\n"
    ",GLP TOTAL (t)\r\n"
    ",\r\n"
    ",REGIÃO,NORTE\r\n"
    ",\r\n"
    ",Dados,2020\r\n"
    ",JANEIRO,{v}\r\n"
)


def test_landed_stream_keeps_only_the_newest_copy(spark, scratch):
    source, sink = f"{scratch}/in", f"{scratch}/facts"
    ck, quarantine = f"{scratch}/ck", f"{scratch}/q"
    def copy(path, day, text):
        return (path, _t(day), len(text), text)

    # made-up sheet exports; the last copy is deliberately Latin-1, which is not valid UTF-8
    arrivals = [
        [copy("a.csv", 1, SHEET.format(v="1").encode()), copy("b.csv", 1, SHEET.format(v="5").encode())],
        [copy("a.csv", 2, SHEET.format(v="2").encode())],
        [copy("b.csv", 3, "vendas;inválido".encode("latin-1"))],
    ]
    for i, rows in enumerate(arrivals):
        _arrive(spark, rows, RAW_SCHEMA, f"{source}/arrival-{i}", 1_700_000_000 + i)
        lf.run_landed_files_to_facts(spark, source, sink, ck, quarantine)
    got = [(r.path, r.volume, r.uf) for r in lf.read_landed_facts(spark, sink).collect()]
    assert got == [("a.csv", 2.0, "NORTE")]
    assert lf.compact_landed_facts(spark, sink, f"{scratch}/compact").count() == 1
    assert [r.path for r in spark.read.parquet(quarantine).collect()] == ["b.csv"]


def _block_file(path, day, volume, arrived=None):
    # a made-up block file; without a volume it is empty
    text = f"Dados,cl_2020,product,unit,uf\nJANEIRO,{volume},GLP TOTAL,t,PARÁ\n".encode() if volume else b""
    return (path, dt.datetime(2024, 1, 1) + dt.timedelta(days=day), len(text), text, _t(arrived or 1))


def test_streams_take_files_older_than_a_week(spark, scratch):
    key = (dt.date(2020, 1, 1), "PARÁ", "GLP TOTAL", "t")
    for i, age in enumerate((0, 30)):
        _arrive(spark, [(*key, float(i), _t(i + 1))], FACT_SCHEMA, f"{scratch}/in/{i}", 1_700_000_000 - age * 86400)
        cf.run_current_facts(spark, f"{scratch}/in", FACT_SCHEMA, f"{scratch}/out", f"{scratch}/ck")
    assert [r.volume for r in cf.read_current_facts(spark, f"{scratch}/out").collect()] == [1.0]
