"""Each job against its reference SQL, evaluated by DuckDB over the same tables."""

import pytest

from frames import compare
from wattline.plans import demand, metering, sites, surveys

CASES = {
    "hourly_readings": (metering.hourly_readings, metering.HOURLY_READINGS_SQL),
    "daily_hourly_profiles": (metering.daily_hourly_profiles, metering.DAILY_HOURLY_PROFILES_SQL),
    "monthly_load_profiles": (metering.monthly_load_profiles, metering.MONTHLY_LOAD_PROFILES_SQL),
    "load_matrix_daily": (metering.load_matrix_daily, metering.LOAD_MATRIX_DAILY_SQL),
    "load_range_report": (metering.load_range_report, metering.LOAD_RANGE_REPORT_SQL),
    "daily_energy": (metering.daily_energy, metering.DAILY_ENERGY_SQL),
    "period_gap_fill": (metering.period_gap_fill, metering.PERIOD_GAP_FILL_SQL),
    "one_reading_per_slot": (metering.one_reading_per_slot, metering.ONE_READING_PER_SLOT_SQL),
    "dead_circuit_runs": (metering.dead_circuit_runs, metering.DEAD_CIRCUIT_RUNS_SQL),
    "hourly_load_filled": (metering.hourly_load_filled, metering.HOURLY_LOAD_FILLED_SQL),
    "channel_outages": (metering.channel_outages, metering.CHANNEL_OUTAGES_SQL),
    "readings_quality_report": (metering.readings_quality_report, metering.READINGS_QUALITY_REPORT_SQL),
    "late_arrival_report": (metering.late_arrival_report, metering.LATE_ARRIVAL_REPORT_SQL),
    "channel_catalog_check": (metering.channel_catalog_check, metering.CHANNEL_CATALOG_CHECK_SQL),
    "unit_mismatch_check": (metering.unit_mismatch_check, metering.UNIT_MISMATCH_CHECK_SQL),
    "coverage_by_time": (metering.coverage_by_time, metering.COVERAGE_BY_TIME_SQL),
    "coverage_by_profile": (metering.coverage_by_profile, metering.COVERAGE_BY_PROFILE_SQL),
    "coverage_summary": (metering.coverage_summary, metering.COVERAGE_SUMMARY_SQL),
    "household_index": (sites.household_index, sites.HOUSEHOLD_INDEX_SQL),
    "recorder_locations": (sites.recorder_locations, sites.RECORDER_LOCATIONS_SQL),
    "participants_by_year": (sites.participants_by_year, sites.PARTICIPANTS_BY_YEAR_SQL),
    "domestic_respondents": (sites.domestic_respondents, sites.DOMESTIC_RESPONDENTS_SQL),
    "site_year_coverage": (sites.site_year_coverage, sites.SITE_YEAR_COVERAGE_SQL),
    "outage_scope": (sites.outage_scope, sites.OUTAGE_SCOPE_SQL),
    "question_catalog": (surveys.question_catalog, surveys.QUESTION_CATALOG_SQL),
    "question_search": (surveys.question_search, surveys.QUESTION_SEARCH_SQL),
    "answers_long": (surveys.answers_long, surveys.ANSWERS_LONG_SQL),
    "text_answer_values": (surveys.text_answer_values, surveys.TEXT_ANSWER_VALUES_SQL),
    "question_response_rates": (surveys.question_response_rates, surveys.QUESTION_RESPONSE_RATES_SQL),
    "channel_power": (demand.channel_power, demand.CHANNEL_POWER_SQL),
    "daytype_demand": (demand.daytype_demand, demand.DAYTYPE_DEMAND_SQL),
    "seasonal_demand": (demand.seasonal_demand, demand.SEASONAL_DEMAND_SQL),
    "monthly_peak_hour": (demand.monthly_peak_hour, demand.MONTHLY_PEAK_HOUR_SQL),
    "top_channels_by_energy": (demand.top_channels_by_energy, demand.TOP_CHANNELS_BY_ENERGY_SQL),
    "period_totals": (demand.period_totals, demand.PERIOD_TOTALS_SQL),
    "annual_weighted_mean": (demand.annual_weighted_mean, demand.ANNUAL_WEIGHTED_MEAN_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, data_dir, name, folder):
    job, sql = CASES[name]
    path = f"{data_dir}/{folder}"
    ok, msg = compare(job(spark, path), path, sql)
    assert ok, msg
