import os

import pytest

from crossfold.operators import blocks as bx
from crossfold.operators import cells as cx
from crossfold.operators import grid as gx
from crossfold.operators import groups as grp
from crossfold.operators import quality as qx
from crossfold.plans import queries
from tests.compare import assert_same

CASES = [
    ("dedupe_grid_rows", gx.DEDUPE_GRID_ROWS_SQL),
    ("sheet_profile", gx.SHEET_PROFILE_SQL),
    ("find_anchors", bx.FIND_ANCHORS_SQL),
    ("slice_blocks", bx.SLICE_BLOCKS_SQL),
    ("filter_geo_rows", bx.FILTER_GEO_ROWS_SQL),
    ("filter_header_rows", bx.FILTER_HEADER_ROWS_SQL),
    ("filter_month_rows", bx.FILTER_MONTH_ROWS_SQL),
    ("select_year_columns", bx.SELECT_YEAR_COLUMNS_SQL),
    ("block_unit", bx.BLOCK_UNIT_SQL),
    ("block_geography", bx.BLOCK_GEOGRAPHY_SQL),
    ("promote_header", bx.PROMOTE_HEADER_SQL),
    ("reject_malformed_blocks", bx.REJECT_MALFORMED_BLOCKS_SQL),
    ("quarantine_non_numeric_cells", cx.QUARANTINE_NON_NUMERIC_CELLS_SQL),
    ("extract_crosstabs", cx.EXTRACT_CROSSTABS_SQL),
    ("unpivot_years", cx.UNPIVOT_YEARS_SQL),
    ("month_label_audit", qx.MONTH_LABEL_AUDIT_SQL),
    ("reconcile_sheet_totals", qx.RECONCILE_SHEET_TOTALS_SQL),
    ("block_inventory", qx.BLOCK_INVENTORY_SQL),
    ("uf_name_variants", qx.UF_NAME_VARIANTS_SQL),
    ("overlapping_block_groups", grp.OVERLAPPING_BLOCK_GROUPS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, data_dir, scale, name, sql):
    folder = os.path.join(data_dir, scale)
    assert_same(getattr(queries, name)(spark, folder), sql, folder)
