import os

import pytest

from crossfold.operators import facts as fx
from crossfold.operators import rollups as rx
from crossfold.sources.tables import read_table
from tests.compare import assert_same

CASES = [
    ("duplicate_facts_report", fx.DUPLICATE_FACTS_REPORT_SQL),
    ("monthly_volume_by_product_state", fx.MONTHLY_VOLUME_BY_PRODUCT_STATE_SQL),
    ("annual_volume_by_product_state", fx.ANNUAL_VOLUME_BY_PRODUCT_STATE_SQL),
    ("yoy_growth_by_product_state", fx.YOY_GROWTH_BY_PRODUCT_STATE_SQL),
    ("state_share_of_product", fx.STATE_SHARE_OF_PRODUCT_SQL),
    ("top_states_by_product_year", fx.TOP_STATES_BY_PRODUCT_YEAR_SQL),
    ("missing_months_report", fx.MISSING_MONTHS_REPORT_SQL),
    ("rolling_12m_volume", fx.ROLLING_12M_VOLUME_SQL),
    ("cumulative_ytd_volume", fx.CUMULATIVE_YTD_VOLUME_SQL),
    ("facts_to_crosstab", fx.FACTS_TO_CROSSTAB_SQL),
    ("latest_facts_snapshot", fx.LATEST_FACTS_SNAPSHOT_SQL),
    ("facts_release_diff", fx.FACTS_RELEASE_DIFF_SQL),
    ("unit_conflicts", fx.UNIT_CONFLICTS_SQL),
    ("series_coverage", fx.SERIES_COVERAGE_SQL),
    ("seasonal_profile_by_product", fx.SEASONAL_PROFILE_BY_PRODUCT_SQL),
    ("volume_anomaly_flags", fx.VOLUME_ANOMALY_FLAGS_SQL),
    ("preview_facts", fx.PREVIEW_FACTS_SQL),
    ("state_product_mix", fx.STATE_PRODUCT_MIX_SQL),
    ("series_revision_history", fx.SERIES_REVISION_HISTORY_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, data_dir, scale, name, sql):
    folder = os.path.join(data_dir, scale)
    history = read_table(spark, folder, "facts_history")
    assert_same(getattr(fx, name)(history), sql, folder)


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_rollups_match_sql(spark, data_dir, scale):
    folder = os.path.join(data_dir, scale)
    history = read_table(spark, folder, "facts_history")
    assert_same(rx.region_rollup_check(history), rx.REGION_ROLLUP_CHECK_SQL, folder)
    assert_same(rx.municipality_rollup_check(history), rx.MUNICIPALITY_ROLLUP_CHECK_SQL, folder)
