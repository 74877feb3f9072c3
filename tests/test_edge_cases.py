"""Edge cases of block reading on hand-made sheets (all values made up for the tests)."""

import datetime as dt

import pytest

from crossfold.operators import blocks as bx
from crossfold.operators import groups, quality
from crossfold.plans.extraction import extract, sheets_to_facts
from tests.sheets import golden_grid, row

AT = dt.datetime(2024, 1, 1)


def _block(title, geo_label="UN. DA FEDERAÇÃO", place="(SUL)", header=("Dados", "2020", "2021"), months=None):
    months = months or [("Janeiro", "1", "2")]
    rows = {0: row(title)}
    if geo_label is not None:
        rows[2] = row(geo_label, place)
    if header is not None:
        rows[4] = row(*header)
    for i, m in enumerate(months):
        rows[5 + i] = row(*m)
    return rows


def _grid(spark, *blocks, gap=30, sheet="x/y.xls#Plan1"):
    rows = {}
    for k, b in enumerate(blocks):
        for i, cells in b.items():
            rows[k * gap + i] = cells
    return golden_grid(spark, sheet=sheet, rows=rows)


@pytest.mark.parametrize(
    "title,unit",
    [("GLP TOTAL (t)", "t"), ("GLP TOTAL a (b) (c)", "c"), ("GLP TOTAL a (m3) x", "m3) x"), ("GLP TOTAL", "GLP TOTAL")],
)
def test_unit_from_last_parentheses(spark, title, unit):
    got = bx.block_unit(bx.slice_blocks(_grid(spark, _block(title)))).collect()
    assert [(r.title, r.unit) for r in got] == [(title, unit)]


def test_title_with_region_marker_gives_null_place(spark):
    grid = _grid(spark, _block("GLP TOTAL POR REGIÃO (m3)"))
    geo = bx.block_geography(bx.slice_blocks(grid)).collect()
    assert [(r.geo_row, r.uf) for r in geo] == [(0, None)]
    facts = sheets_to_facts(grid, at=AT).collect()
    assert {f.uf for f in facts} == {None}


def test_missing_rows_reject_the_block(spark):
    grid = _grid(spark, _block("GLP TOTAL (t)", geo_label=None), _block("GLP TOTAL (t)", header=None),
                 _block("GLP TOTAL (t)", geo_label=None, header=None), _block("GLP TOTAL (t)"))
    out = extract(grid, at=AT)
    assert sorted((r.anchor_idx, r.reason) for r in out.rejected.collect()) == [
        (0, "no_geography"), (30, "no_header"), (60, "neither")]
    assert {f.volume for f in out.facts.collect()} == {1.0, 2.0}


def test_two_patterns_on_one_title_make_two_blocks(spark):
    grid = _grid(spark, _block("GLP TOTAL e ÓLEO DIESEL TOTAL (m3)"))
    assert sorted(f.product for f in sheets_to_facts(grid, at=AT).collect()) == [
        "GLP TOTAL", "GLP TOTAL", "ÓLEO DIESEL TOTAL", "ÓLEO DIESEL TOTAL"]


def test_close_anchors_share_rows_and_group(spark):
    grid = _grid(spark, _block("GLP TOTAL (t)"), _block("GLP TOTAL (t)"), _block("GLP TOTAL (t)"), gap=10)
    anchors = {r.anchor_idx: r for r in groups.overlapping_block_groups(grid).collect()}
    assert {a: (r.group_first, r.group_size) for a, r in anchors.items()} == {0: (0, 3), 10: (0, 3), 20: (0, 3)}
    sliced = bx.slice_blocks(grid).groupBy("anchor_idx").count().collect()
    assert {r.anchor_idx: r[1] for r in sliced}[0] == 8  # its own 4 rows and the next block's 4


def test_groups_split_at_wide_gaps(spark):
    grid = _grid(spark, _block("GLP TOTAL (t)"), _block("GLP TOTAL (t)"), gap=18)
    got = sorted((r.anchor_idx, r.group_first, r.group_size) for r in groups.overlapping_block_groups(grid).collect())
    assert got == [(0, 0, 1), (18, 18, 1)]


def test_month_label_audit_finds_near_misses(spark):
    months = [("Abril ", "1", "1"), ("Marco", "1", "1"), ("Março", "1", "1"), ("MAIO", "1", "1")]
    grid = _grid(spark, _block("GLP TOTAL (t)", months=months))
    got = {r.label: r.month for r in quality.month_label_audit(grid).collect()}
    assert got == {"Abril ": "ABRIL", "Marco": "MARÇO", "Março": "MARÇO"}


def test_place_variants_fold_together(spark):
    grid = _grid(spark, _block("GLP TOTAL (t)", place="SÃO PAULO"), _block("GLP TOTAL (t)", place="São Paulo "),
                 _block("GLP TOTAL (t)", place="SÃO PAULO"), _block("GLP TOTAL (t)", place="PARÁ"))
    got = [(r.fold, list(r.variants), r.blocks) for r in quality.uf_name_variants(grid).collect()]
    assert got == [("SÃO PAULO", sorted(["SÃO PAULO", "São Paulo ", "SÃO PAULO"]), 3)]


def test_totals_are_added_up_without_sorting_cells(spark, capsys):
    def sorts(df):
        df.explain()
        return capsys.readouterr().out.count("SortAggregate")

    grid = golden_grid(spark)
    assert sorts(quality.reconcile_sheet_totals(grid)) == sorts(bx.slice_blocks(grid))


def test_totals_are_reconciled(spark):
    b = _block("GLP TOTAL (t)", months=[("Janeiro", "1", "2"), ("Fevereiro", "1.5", "n/d")])
    b[7] = row("Total do Ano", "2.5", "9")
    got = {r.year: (r.computed, r.reported, r.matches) for r in quality.reconcile_sheet_totals(_grid(spark, b)).collect()}
    assert got == {"2020": (2.5, 2.5, True), "2021": (2.0, 9.0, False)}


def test_repeated_year_keeps_every_cell_as_a_fact(spark):
    grid = _grid(spark, _block("GLP TOTAL (t)", header=("Dados", "2020", "2020"), months=[("Janeiro", "1", "2")]))
    assert sorted(f.volume for f in sheets_to_facts(grid, at=AT).collect()) == [1.0, 2.0]


def test_groups_carry_across_chunks(spark):
    grid = _grid(spark, *[_block("GLP TOTAL (t)") for _ in range(5)], gap=10)
    extra = golden_grid(spark, sheet="x/y.xls#Plan1", rows={80: row("GLP TOTAL (t)")})
    for chunk in (7, 16, 4096):
        got = sorted(
            (r.anchor_idx, r.group_first, r.group_size)
            for r in groups.overlapping_block_groups(grid.unionByName(extra), chunk=chunk).collect()
        )
        assert got == [(0, 0, 5), (10, 0, 5), (20, 0, 5), (30, 0, 5), (40, 0, 5), (80, 80, 1)], chunk


def test_group_chunking_changes_nothing(spark, data_dir):
    import os

    from crossfold.sources.tables import read_table

    grid = read_table(spark, os.path.join(data_dir, "odd"), "sheet_grid")
    small = {tuple(r) for r in groups.overlapping_block_groups(grid, chunk=5).collect()}
    large = {tuple(r) for r in groups.overlapping_block_groups(grid).collect()}
    assert small == large
