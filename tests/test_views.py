import pytest

from stayledger.plans import views
from tests.compare import assert_same

CASES = [
    ("current_stays", views.run_current_stays, views.CURRENT_STAYS_REFERENCE_SQL),
    ("stay_measures", views.run_stay_measures, views.STAY_MEASURES_SQL),
    ("reservation_current", views.run_reservation_current, views.RESERVATION_CURRENT_SQL),
    ("reservation_margin", views.run_reservation_margin, views.RESERVATION_MARGIN_SQL),
    ("otb_vs_stly", views.run_otb_vs_stly, views.OTB_VS_STLY_SQL),
    ("property_performance_monthly", views.run_property_performance_monthly, views.PROPERTY_PERFORMANCE_MONTHLY_SQL),
    ("budget_vs_actual", views.run_budget_vs_actual, views.BUDGET_VS_ACTUAL_SQL),
    ("sales_pace_ytd", views.run_sales_pace_ytd, views.SALES_PACE_YTD_SQL),
    ("guest_rollup", views.run_guest_rollup, views.GUEST_ROLLUP_SQL),
]


@pytest.mark.parametrize("name,run,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf_mid", "odd_dir"])
def test_view_matches_reference_sql(spark, request, which, name, run, sql):
    base = request.getfixturevalue(which)
    assert_same(run(spark, base), base, sql)
