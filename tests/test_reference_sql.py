"""Every job with a fully determined result equals its reference SQL."""

import pytest

from roadprep.plans import jobs
from roadprep.plans import reference_sql as sql
from tests.compare import assert_same

CASES = [
    (jobs.drop_missing_label, sql.DROP_MISSING_LABEL_SQL),
    (jobs.fill_strings, sql.FILL_STRINGS_SQL),
    (jobs.trim_strings, sql.TRIM_STRINGS_SQL),
    (jobs.lowercase_strings, sql.LOWERCASE_STRINGS_SQL),
    (jobs.geo_filter, sql.GEO_FILTER_SQL),
    (jobs.range_filter, sql.RANGE_FILTER_SQL),
    (jobs.non_negative_filter, sql.NON_NEGATIVE_FILTER_SQL),
    (jobs.dedup_rows, sql.DEDUP_ROWS_SQL),
    (jobs.parse_date, sql.PARSE_DATE_SQL),
    (jobs.parse_time, sql.PARSE_TIME_SQL),
    (jobs.cast_ints, sql.CAST_INTS_SQL),
    (jobs.iqr_fences, sql.FENCES_SQL),
    (jobs.iqr_fences_exact, sql.FENCES_SQL),
    (jobs.cap_outliers, sql.CAP_OUTLIERS_SQL),
    (jobs.fence_capping_report, sql.FENCE_CAPPING_REPORT_SQL),
    (jobs.union_classes, sql.UNION_CLASSES_SQL),
    (jobs.time_period, sql.TIME_PERIOD_SQL),
    (jobs.safe_ratio, sql.SAFE_RATIO_SQL),
    (jobs.ordinal_score, sql.ORDINAL_SCORE_SQL),
    (jobs.keyword_flag, sql.KEYWORD_FLAG_SQL),
    (jobs.invalid_row_quarantine, sql.INVALID_ROW_QUARANTINE_SQL),
    (jobs.duplicate_key_report, sql.DUPLICATE_KEY_REPORT_SQL),
    (jobs.severity_by_hour, sql.SEVERITY_BY_HOUR_SQL),
    (jobs.severity_by_time_period, sql.SEVERITY_BY_TIME_PERIOD_SQL),
    (jobs.high_risk_severity_rates, sql.HIGH_RISK_SEVERITY_RATES_SQL),
    (jobs.monthly_accident_counts, sql.MONTHLY_ACCIDENT_COUNTS_SQL),
    (jobs.severity_by_road_class, sql.SEVERITY_BY_ROAD_CLASS_SQL),
    (jobs.district_severity_rates, sql.DISTRICT_SEVERITY_RATES_SQL),
    (jobs.force_year_trend, sql.FORCE_YEAR_TREND_SQL),
    (jobs.severity_revisions, sql.SEVERITY_REVISIONS_SQL),
    (jobs.severity_information, sql.SEVERITY_INFORMATION_SQL),
    (jobs.accident_hotspots, sql.ACCIDENT_HOTSPOTS_SQL),
    (jobs.group_summary, sql.GROUP_SUMMARY_SQL),
    (jobs.top_groups, sql.TOP_GROUPS_SQL),
    (jobs.group_count, sql.GROUP_COUNT_SQL),
    (jobs.cast_coordinates, sql.CAST_COORDINATES_SQL),
    (jobs.hour_of_day, sql.HOUR_OF_DAY_SQL),
    (jobs.coerce_numeric, sql.COERCE_NUMERIC_SQL),
    (jobs.category_dictionary, sql.CATEGORY_DICTIONARY_SQL),
    (jobs.index_encode, sql.INDEX_ENCODE_SQL),
    (jobs.day_of_week, sql.DAY_OF_WEEK_SQL),
    (jobs.is_weekend, sql.IS_WEEKEND_SQL),
    (jobs.month_quarter, sql.MONTH_QUARTER_SQL),
    (jobs.feed_latest_version, sql.FEED_LATEST_VERSION_SQL),
    (jobs.merge_feed_into_accidents, sql.MERGE_FEED_INTO_ACCIDENTS_SQL),
    (jobs.feed_arrival_delay, sql.FEED_ARRIVAL_DELAY_SQL),
    (jobs.feed_drift, sql.FEED_DRIFT_SQL),
    (jobs.table_shape, sql.TABLE_SHAPE_SQL),
    (jobs.null_counts, sql.NULL_COUNTS_SQL),
    (jobs.total_nulls, sql.TOTAL_NULLS_SQL),
    (jobs.derived_null_check, sql.DERIVED_NULL_CHECK_SQL),
    (jobs.class_counts, sql.CLASS_COUNTS_SQL),
    (jobs.minority_count, sql.MINORITY_COUNT_SQL),
    (jobs.hour_histogram, sql.HOUR_HISTOGRAM_SQL),
    (jobs.preview, sql.PREVIEW_SQL),
]

# Means are rounded to 2 places, and the two engines may round a half differently; logarithms may differ in the last digits.
TOLERANT = {"group_summary": 0.011, "top_groups": 0.011, "severity_information": 1e-9,
            "feed_drift": 2e-6}


@pytest.mark.parametrize("job,query", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, tables, job, query):
    assert_same(job(spark, tables), tables, query, TOLERANT.get(job.__name__, 0.0))
