"""Queries against their reference SQL, run in DuckDB over the same tables."""

from __future__ import annotations

import pytest

from eraweave.plans import catalog_jobs, climate, daily, loads, long_term, quality
from tests.helpers import duck, sorted_records

CASES = [
    ("load_pressure_with_rejects", loads.load_pressure_with_rejects, loads.LOAD_PRESSURE_WITH_REJECTS_SQL),
    ("load_temperature_with_rejects", loads.load_temperature_with_rejects, loads.LOAD_TEMPERATURE_WITH_REJECTS_SQL),
    ("upsert_latest_pressure", daily.upsert_latest_pressure, daily.UPSERT_LATEST_PRESSURE_SQL),
    ("upsert_latest_temperature", daily.upsert_latest_temperature, daily.UPSERT_LATEST_TEMPERATURE_SQL),
    ("typed_pressure", daily.typed_pressure, daily.TYPED_PRESSURE_SQL),
    ("typed_temperature", daily.typed_temperature, daily.TYPED_TEMPERATURE_SQL),
    ("daily_mean_temperature", daily.daily_mean_temperature, daily.DAILY_MEAN_TEMPERATURE_SQL),
    ("monthly_temperature_climatology", climate.monthly_temperature_climatology, climate.MONTHLY_TEMPERATURE_CLIMATOLOGY_SQL),
    ("annual_temperature_summary", climate.annual_temperature_summary, climate.ANNUAL_TEMPERATURE_SUMMARY_SQL),
    ("frost_days_per_year", climate.frost_days_per_year, climate.FROST_DAYS_PER_YEAR_SQL),
    ("growing_degree_days", climate.growing_degree_days, climate.GROWING_DEGREE_DAYS_SQL),
    ("diurnal_range_monthly", climate.diurnal_range_monthly, climate.DIURNAL_RANGE_MONTHLY_SQL),
    ("monthly_pressure_stats", climate.monthly_pressure_stats, climate.MONTHLY_PRESSURE_STATS_SQL),
    ("manifest_reconciliation", quality.manifest_reconciliation, quality.MANIFEST_RECONCILIATION_SQL),
    ("invalid_date_rows", quality.invalid_date_rows, quality.INVALID_DATE_ROWS_SQL),
    ("era_year_mismatch", quality.era_year_mismatch, quality.ERA_YEAR_MISMATCH_SQL),
    ("missing_day_gaps", quality.missing_day_gaps, quality.MISSING_DAY_GAPS_SQL),
    ("duplicate_station_dates", quality.duplicate_station_dates, quality.DUPLICATE_STATION_DATES_SQL),
    ("station_coverage_summary", climate.station_coverage_summary, climate.STATION_COVERAGE_SUMMARY_SQL),
    ("yearly_completeness", climate.yearly_completeness, climate.YEARLY_COMPLETENESS_SQL),
    ("pressure_temperature_daily", climate.pressure_temperature_daily, climate.PRESSURE_TEMPERATURE_DAILY_SQL),
    ("day_to_day_spikes", climate.day_to_day_spikes, climate.DAY_TO_DAY_SPIKES_SQL),
    ("fill_single_day_gaps", climate.fill_single_day_gaps, climate.FILL_SINGLE_DAY_GAPS_SQL),
    ("record_setting_days", climate.record_setting_days, climate.RECORD_SETTING_DAYS_SQL),
    ("top10_warmest_days", climate.top10_warmest_days, climate.TOP10_WARMEST_DAYS_SQL),
    ("rolling_30_day_mean_temperature", climate.rolling_30_day_mean_temperature, climate.ROLLING_30_DAY_MEAN_TEMPERATURE_SQL),
    ("internal_consistency_violations", climate.internal_consistency_violations, climate.INTERNAL_CONSISTENCY_VIOLATIONS_SQL),
    ("pressure_reduction_offsets", climate.pressure_reduction_offsets, climate.PRESSURE_REDUCTION_OFFSETS_SQL),
    ("assign_file_layouts", quality.assign_file_layouts, quality.ASSIGN_FILE_LAYOUTS_SQL),
    ("unmatched_files", catalog_jobs.unmatched_files_with_quarantine, quality.UNMATCHED_FILES_SQL),
    ("declared_rows_check", quality.declared_rows_check, quality.DECLARED_ROWS_CHECK_SQL),
    ("yearly_extreme_days", climate.yearly_extreme_days, climate.YEARLY_EXTREME_DAYS_SQL),
    ("warm_spells", climate.warm_spells, climate.WARM_SPELLS_SQL),
    ("cold_spells", climate.cold_spells, climate.COLD_SPELLS_SQL),
    ("largest_pressure_drops", climate.largest_pressure_drops, climate.LARGEST_PRESSURE_DROPS_SQL),
    ("daily_temperature_anomalies", climate.daily_temperature_anomalies, climate.DAILY_TEMPERATURE_ANOMALIES_SQL),
    ("annual_mean_trend", climate.annual_mean_trend, climate.ANNUAL_MEAN_TREND_SQL),
    ("missing_value_counts", quality.missing_value_counts, quality.MISSING_VALUE_COUNTS_SQL),
    ("duplicate_dates_within_file", quality.duplicate_dates_within_file, quality.DUPLICATE_DATES_WITHIN_FILE_SQL),
    ("delivery_revisions", daily.delivery_revisions, daily.DELIVERY_REVISIONS_SQL),
    ("latest_observation_per_station", daily.latest_observation_per_station, daily.LATEST_OBSERVATION_PER_STATION_SQL),
    ("continuous_pressure_series", long_term.continuous_pressure_series, long_term.CONTINUOUS_PRESSURE_SERIES_SQL),
    ("network_temperature_index", long_term.network_temperature_index, long_term.NETWORK_TEMPERATURE_INDEX_SQL),
    ("daily_series_history", long_term.daily_series_history, long_term.DAILY_SERIES_HISTORY_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_query_equals_reference_sql(spark, sf01, name, job, sql):
    expected = duck(sf01).sql(sql).df()
    got = job(spark, sf01).toPandas()
    assert list(got.columns) == list(expected.columns), name
    keys = list(expected.columns)
    assert sorted_records(got, keys) == sorted_records(expected, keys)


@pytest.mark.parametrize(
    "name,job,sql",
    [
        ("pressure_temperature_daily", climate.pressure_temperature_daily, climate.PRESSURE_TEMPERATURE_DAILY_SQL),
        ("annual_mean_trend", climate.annual_mean_trend, climate.ANNUAL_MEAN_TREND_SQL),
    ],
    ids=["pressure_temperature_daily_sf0.1", "annual_mean_trend_sf0.1"],
)
def test_sparse_queries_at_larger_scale(spark, name, job, sql):
    # At sf0.01 these return no rows; the larger tables exercise them.
    import os

    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    expected = duck(root).sql(sql).df()
    got = job(spark, root).toPandas()
    assert len(expected) > 0
    keys = list(expected.columns)
    assert sorted_records(got, keys) == sorted_records(expected, keys)
