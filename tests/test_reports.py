import pytest

from stayledger.plans import reports
from tests.compare import assert_same

CASES = [
    ("summary_by_year", reports.run_summary_by_year, reports.SUMMARY_BY_YEAR_SQL),
    ("by_property", reports.run_by_property, reports.BY_PROPERTY_SQL),
    ("by_channel", reports.run_by_channel, reports.BY_CHANNEL_SQL),
    ("by_guest_country", reports.run_by_guest_country, reports.BY_GUEST_COUNTRY_SQL),
    ("country_profile", reports.run_country_profile, reports.COUNTRY_PROFILE_SQL),
    ("top_cities", reports.run_top_cities, reports.TOP_CITIES_SQL),
    ("guest_value_audience", reports.run_guest_value_audience, reports.GUEST_VALUE_AUDIENCE_SQL),
    ("seasonality_matrix", reports.run_seasonality_matrix, reports.SEASONALITY_MATRIX_SQL),
    ("channel_by_country", reports.run_channel_by_country, reports.CHANNEL_BY_COUNTRY_SQL),
    ("top_properties", reports.run_top_properties, reports.TOP_PROPERTIES_SQL),
    ("repeat_guests", reports.run_repeat_guests, reports.REPEAT_GUESTS_SQL),
    ("lead_time_distribution", reports.run_lead_time_distribution, reports.LEAD_TIME_DISTRIBUTION_SQL),
    ("direct_vs_ota", reports.run_direct_vs_ota, reports.DIRECT_VS_OTA_SQL),
    ("headline_summary", reports.run_headline_summary, reports.HEADLINE_SUMMARY_SQL),
    ("headline_by_year", reports.run_headline_by_year, reports.HEADLINE_BY_YEAR_SQL),
    ("source_status_by_year", reports.run_source_status_by_year, reports.SOURCE_STATUS_BY_YEAR_SQL),
]


@pytest.mark.parametrize("name,run,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf_mid", "odd_dir"])
def test_report_matches_reference_sql(spark, request, which, name, run, sql):
    base = request.getfixturevalue(which)
    assert_same(run(spark, base), base, sql)
