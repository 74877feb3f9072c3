"""Landed files against a plain-Python reading of the same bytes."""

import csv
import io
import os

import pyarrow.parquet as pq
import pytest

from crossfold.sources import landing
from crossfold.sources.tables import read_table


def _rows(folder):
    return pq.read_table(os.path.join(folder, "landed_files.parquet")).to_pylist()


def _text(content):
    text = content.decode("utf-8")
    return text[1:] if text.startswith("\ufeff") else text


def _expected_status(content):
    if len(content) == 0:
        return "empty", None
    try:
        text = _text(content)
    except UnicodeDecodeError:
        return "not_utf8", None
    n = len(list(csv.reader(io.StringIO(text, newline=""))))
    return ("ok" if n >= 2 else "no_rows"), n


def _newest(rows):
    best = {}
    for r in rows:
        key = (r["modificationTime"], r["length"], r["content"])
        if r["path"] not in best or key > best[r["path"]][0]:
            best[r["path"]] = (key, r)
    return {p: v[1] for p, v in best.items()}


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1", "odd"])
def test_validation_matches_python(spark, data_dir, scale):
    folder = os.path.join(data_dir, scale)
    got = {
        (r.path, r.modificationTime): (r.status, r.n_lines)
        for r in landing.validate_landed_files(read_table(spark, folder, "landed_files")).collect()
    }
    want = {(r["path"], r["modificationTime"]): _expected_status(r["content"]) for r in _rows(folder)}
    assert got == want


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_decoded_grid_matches_csv_module(spark, data_dir, scale):
    folder = os.path.join(data_dir, scale)
    want = set()
    for path, r in _newest(_rows(folder)).items():
        if _expected_status(r["content"])[0] != "ok":
            continue
        lines = list(csv.reader(io.StringIO(_text(r["content"]), newline="")))
        for i, cells in enumerate(lines[1:]):
            want.add((path, i, tuple(cells) if cells else ("",)))
    grid = landing.scan_sheet_grid(read_table(spark, folder, "landed_files"))
    got = {(r.sheet_id, r.row_idx, tuple(r.cells)) for r in grid.collect()}
    assert got == want


def test_stage_keeps_newest_copy(spark, data_dir, scratch):
    folder = os.path.join(data_dir, "sf0.1")
    staged = landing.stage_raw_files(read_table(spark, folder, "landed_files"), f"{scratch}/raw")
    got = {r.path: (r.modificationTime, r.length, bytes(r.content)) for r in staged.collect()}
    want = {p: (r["modificationTime"], r["length"], r["content"]) for p, r in _newest(_rows(folder)).items()}
    assert got == want
    # a second run replaces the table: nothing from the first run is left
    one = read_table(spark, folder, "landed_files").limit(1)
    again = landing.stage_raw_files(one, f"{scratch}/raw")
    assert again.count() == 1


def test_quarantine_holds_bad_copies(spark, data_dir, scratch):
    folder = os.path.join(data_dir, "sf0.1")
    listing = read_table(spark, folder, "landed_files")
    judged = landing.validate_landed_files(listing, quarantine=f"{scratch}/q")
    bad = {(r.path, r.modificationTime) for r in judged.where("status <> 'ok'").collect()}
    stored = spark.read.parquet(f"{scratch}/q")
    assert {(r.path, r.modificationTime) for r in stored.collect()} == bad
    assert bad, "the sample holds undecodable copies"
