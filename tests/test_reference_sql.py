"""Jobs whose result reference SQL states exactly, compared on DuckDB at sf0.01."""

from __future__ import annotations

import pytest

import os

from lodgepanel.plans import features, panel, reports
from lodgepanel.plans.reference_sql import self_contained
from tests.compare import assert_frames_match, duck

# job, reference query, key columns
CASES = {
    "ingest_reports": (panel.ingest_reports_job, "clean_panel", ["row_id"]),
    "apply_revisions": (panel.apply_revisions_job, "merged_panel", ["row_id"]),
    "quarantine_summary": (panel.quarantine_summary_job, "quarantine_summary", ["reason", "period_text"]),
    "revision_audit": (panel.revision_audit_job, "revision_audit", ["date"]),
    "revision_latency": (panel.revision_latency_job, "revision_latency", ["date"]),
    "country_totals": (reports.country_totals_job, "country_totals", ["country"]),
    "monthly_totals": (reports.monthly_totals_job, "monthly_totals", ["date"]),
    "mean_per_establishment": (reports.mean_per_establishment_job, "mean_per_establishment", ["date"]),
    "select_top_countries": (features.select_top_countries_job, "top_countries", ["measure", "rank"]),
    "top_country_series": (reports.top_country_series_job, "top_country_series", ["country", "date"]),
    "province_year_totals": (reports.province_year_totals_job, "province_year_totals", ["province", "year"]),
    "country_year_ranking": (reports.country_year_ranking_job, "country_year_ranking", ["year", "country"]),
    "year_over_year": (reports.year_over_year_job, "year_over_year", ["country", "date"]),
    "response_rates": (reports.response_rates_job, "response_rates", ["date"]),
    "nonresponse_adjusted_totals": (reports.nonresponse_adjusted_totals_job, "nonresponse_adjusted_totals", ["date", "province"]),
    "flag_implausible_lines": (reports.flag_implausible_lines_job, "implausible_lines", ["row_id"]),
    "late_report_share": (reports.late_report_share_job, "late_report_share", ["date"]),
    "calendar_columns": (features.calendar_columns_job, "calendar_columns", ["row_id"]),
    "area_month_means": (features.area_month_means_job, "area_month_means", ["level", "code", "date"]),
    "area_means_full_path": (
        features.area_means_full_path_job,
        "area_means_full_path",
        ["level", "province", "county", "municipality", "date"],
    ),
    "quarter_means": (features.quarter_means_job, "quarter_means", ["quarter"]),
    "rolling_row_means": (features.rolling_row_means_job, "rolling_row_means", ["row_id"]),
    "collapse_rolling_mean": (features.collapse_rolling_mean_job, "collapse_rolling_mean", ["unit_id", "period"]),
    "collapse_rolling_first": (features.collapse_rolling_first_job, "collapse_rolling_first", ["unit_id", "period"]),
    "row_lags": (features.row_lags_job, "row_lags", ["row_id"]),
    "calendar_rolling_means": (features.calendar_rolling_means_job, "calendar_rolling_means", ["row_id"]),
    "calendar_lags": (features.calendar_lags_job, "calendar_lags", ["row_id"]),
    "leak_free_features": (features.leak_free_features_job, "leak_free_features", ["row_id"]),
    "tourists_features": (features.tourists_features_job, "tourists_features", ["row_id"]),
    "nights_features": (features.nights_features_job, "nights_features", ["row_id"]),
}

# Folders under TEST_DATA_DIR the comparison runs on: a scale factor and the small copy
# with NULLs, repeated rows and repeated keys.
FOLDERS = ("sf0.01", "odd")


@pytest.fixture(scope="module")
def folders(sf01_dir):
    root = os.path.dirname(sf01_dir)
    return {name: os.path.join(root, name) for name in FOLDERS}


@pytest.fixture(scope="module")
def cons(folders):
    return {name: duck(path) for name, path in folders.items() if os.path.isdir(path)}


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, folders, cons, folder, name):
    if folder not in cons:
        pytest.skip(f"no {folder} folder")
    job, sql_name, key = CASES[name]
    got = job(spark, folders[folder]).toPandas()
    want = cons[folder].sql(self_contained(sql_name)).df()
    assert_frames_match(got, want, key)
