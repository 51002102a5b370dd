"""Edge cases of the operators on small rows built here, odd rows included."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from roadprep.operators import clean as cl
from roadprep.operators import encode, features, outliers, profile, sample, summarize, upsert
from roadprep.plans.clean import (
    clean_accidents, cleaning_audit_only, null_counts_after_clean, quarantine, valid_rows)
from roadprep.session import Workspace


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def ansi(spark, request):
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", request.param)
    yield request.param
    spark.conf.set("spark.sql.ansi.enabled", before)


def values(df, name):
    return [r[name] for r in df.collect()]


def test_null_counts_of_empty_table_are_zero(spark):
    df = spark.createDataFrame([], "`a.b` string, `a_(b)` int")
    assert profile.null_counts(df).collect()[0].asDict() == {"a.b": 0, "a_(b)": 0}
    assert profile.total_nulls(df).collect()[0]["total_nulls"] == 0


def test_odd_names_resolve(spark):
    df = spark.createDataFrame([(None, 1), ("x", None)], "`a.b` string, `a_(b)` int")
    assert profile.null_counts(df).collect()[0].asDict() == {"a.b": 1, "a_(b)": 1}
    assert values(cl.fill_strings(df), "a.b") == ["Unknown", "x"]
    assert features.drop_columns(df, ("a_(b)",)).columns == ["a.b"]


def test_only_null_labels_are_dropped(spark):
    df = spark.createDataFrame([(None,), ("",), (" ",), ("Slight",)], "accident_severity string")
    assert sorted(values(cl.drop_missing_label(df), "accident_severity")) == ["", " ", "Slight"]


def test_fill_touches_only_null_text(spark):
    df = spark.createDataFrame([(None, None), ("", 1)], "s string, n int")
    rows = cl.fill_strings(df).collect()
    assert [(r.s, r.n) for r in rows] == [("Unknown", None), ("", 1)]


def test_trim_strips_spaces_only(spark):
    df = spark.createDataFrame([(" a ",), ("\ta",), ("a ",)], "s string")
    assert values(cl.trim_strings(df), "s") == ["a", "\ta", "a "]


def test_geo_filter(spark, ansi):
    lat = ["-90", "90", None, "90.9", "NA", "Unknown", "NaN", " 51.5 "]
    df = spark.createDataFrame([(x, "0.5") for x in lat], "latitude string, longitude string")
    assert values(cl.geo_filter(df), "latitude") == ["-90", "90", None, " 51.5 "]


def test_geo_filter_needs_both_columns(spark):
    df = spark.createDataFrame([("500",)], "latitude string")
    assert cl.geo_filter(df).count() == 1


def test_range_filter(spark, ansi):
    df = spark.createDataFrame([(x,) for x in [-1.0, 0.0, 150.0, 151.0, None, float("nan")]],
                               "speed_limit double")
    assert values(cl.range_filter(df), "speed_limit") == [0.0, 150.0, None]


def test_non_negative_filter(spark):
    df = spark.createDataFrame([(1, 0), (-1, 1), (None, None), (2, -2)],
                               "number_of_vehicles int, number_of_casualties int")
    assert cl.non_negative_filter(df).count() == 2


def test_dedup_by_key_then_lowercase(spark):
    df = spark.createDataFrame([("A1", 1), ("A1", 2), ("a1", 3)], "accident_index string, v int")
    out = cl.lowercase_strings(cl.dedup_by_key(df))
    assert sorted(values(out, "accident_index")) == ["a1", "a1"]


def test_filled_null_keys_collapse(spark):
    df = spark.createDataFrame([(None, 1), (None, 2)], "accident_index string, v int")
    assert cl.dedup_by_key(cl.fill_strings(df)).count() == 1


def test_dedup_survivor_is_a_whole_input_row(spark):
    rows = [("k", "b", 2), ("k", "a", 9), ("j", None, 1)]
    df = spark.createDataFrame(rows, "accident_index string, s string, n int")
    out = {tuple(r) for r in cl.dedup_by_key(df.repartition(3)).collect()}
    assert out <= set(rows) and {r[0] for r in out} == {"k", "j"}


def test_dedup_rows_treats_nan_and_null_as_equal(spark):
    df = spark.createDataFrame([(float("nan"), None), (float("nan"), None), (1.0, "x")], "d double, s string")
    assert cl.dedup_rows(df).count() == 2


def _fences(spark, vals, exact):
    df = spark.createDataFrame([(None if v is None else float(v),) for v in vals], "x double")
    fit = outliers.iqr_fences_exact(df, ("x",)) if exact else outliers.iqr_fences(df, ("x",))
    row = fit.collect()[0]
    return df, fit, (row.lower_fence, row.upper_fence)


@pytest.mark.parametrize("exact", [True, False], ids=["exact", "approx"])
def test_fences_and_capping(spark, exact):
    df, fit, fences = _fences(spark, [1, 1, 1, 2, 2, 2, 2, 30, None], exact)
    assert fences == (-0.5, 3.5)
    capped = outliers.cap_outliers(df, fit)
    assert values(capped, "x") == [1, 1, 1, 2, 2, 2, 2, 3.5, None]
    assert values(cl.cast_ints(capped, ("x",)), "x") == [1, 1, 1, 2, 2, 2, 2, 3, None]


@pytest.mark.parametrize("exact", [True, False], ids=["exact", "approx"])
def test_lower_fence_is_reached(spark, exact):
    df, fit, fences = _fences(spark, [0, 10, 10, 10, 12, 12, 12, 12], exact)
    assert fences == (7.0, 15.0)
    assert values(outliers.cap_outliers(df, fit), "x")[0] == 7.0


def test_zero_iqr_caps_everything_to_one_value(spark):
    df, fit, fences = _fences(spark, [1] * 7 + [9], True)
    assert set(values(outliers.cap_outliers(df, fit), "x")) == {1.0}


def test_all_null_column_is_only_cast(spark):
    df = spark.createDataFrame([(None,), (None,)], "x int")
    fit = outliers.iqr_fences(df, ("x",))
    assert fit.collect()[0].q1 is None
    out = outliers.cap_outliers(df, fit)
    assert out.schema["x"].dataType.typeName() == "double" and values(out, "x") == [None, None]


def test_nan_counts_as_above_the_upper_fence(spark):
    df = spark.createDataFrame([(v,) for v in [1.0, 1.0, 2.0, 2.0, float("nan"), None]], "x double")
    fit = outliers.iqr_fences_exact(df, ("x",))
    report = outliers.fence_capping_report(df, fit).collect()[0]
    assert (report.n_below, report.n_above, report.n_null, report.n_within) == (0, 1, 1, 4)
    assert values(outliers.cap_outliers(df, fit), "x")[4] == report.upper_fence


def test_parse_date(spark, ansi):
    df = spark.createDataFrame([(x,) for x in ["01/02/2020", "2020-02-01", "31/02/2020", "1/2/2020",
                                               "2016/07/04", None]], "accident_date string")
    got = values(cl.parse_date(df), "Date_std")
    assert got == [dt.date(2020, 2, 1), dt.date(2020, 2, 1), None, None, None, None]


def test_parse_time(spark, ansi):
    df = spark.createDataFrame([(x,) for x in ["17:42", "17:42:10", "7:05", "24:00", "12.30", None]],
                               "accident_time string")
    got = values(cl.parse_time(df), "Time_std")
    assert got[:2] == [dt.datetime(1970, 1, 1, 17, 42), dt.datetime(1970, 1, 1, 17, 42, 10)]
    assert got[2:] == [None] * 4


def test_cast_ints(spark, ansi):
    df = spark.createDataFrame([(x,) for x in ["30.7", "-2.5", "NA", "NaN", " 7 ", "3e10"]], "x string")
    assert values(cl.cast_ints(df, ("x",)), "x") == [30, -2, None, None, 7, None]
    d = spark.createDataFrame([(x,) for x in [30.7, -2.5, float("nan"), 3.5]], "x double")
    assert values(cl.cast_ints(d, ("x",)), "x") == [30, -2, None, 3]


def _labelled(spark, counts):
    rows = [(f"{label}-{i}", label) for label, n in counts.items() for i in range(n)]
    return spark.createDataFrame(rows, "accident_index string, accident_severity string")


def _sizes(df):
    return {r["label"]: r["n_rows"] for r in sample.class_counts(df).collect()}


def test_balance_to_smallest_class(spark):
    df = _labelled(spark, {"slight": 5, "serious": 3, "fatal": 2})
    assert _sizes(sample.balance_classes(df)) == {"slight": 2, "serious": 2, "fatal": 2}


def test_stray_label_sets_the_minimum(spark):
    df = _labelled(spark, {"slight": 5, "serious": 3, "fatal": 2, "other": 1})
    assert _sizes(sample.balance_classes(df)) == {"slight": 1, "serious": 1, "fatal": 1}


def test_absent_class_is_not_zero(spark):
    df = _labelled(spark, {"slight": 5, "serious": 3})
    assert _sizes(sample.balance_classes(df)) == {"slight": 3, "serious": 3}
    assert sample.balance_classes(df.where(F.lit(False))).count() == 0
    assert sample.minority_count(df.where(F.lit(False))).collect()[0][0] == 0


def test_draw_is_a_submultiset_and_partition_independent(spark):
    # Many copies of one row land in one hash bucket; they must still be
    # counted one by one.
    rows = [("k1", " Slight ")] * 40 + [(f"s{i}", "slight") for i in range(30)] + \
           [(f"f{i}", "FATAL") for i in range(25)] + [(None, None)] * 3
    df = spark.createDataFrame(rows, "accident_index string, accident_severity string")
    a = sample.take_per_class(df, 50)
    b = sample.take_per_class(df.repartition(7), 50)
    got_a = sorted(map(tuple, a.collect()), key=str)
    assert got_a == sorted(map(tuple, b.collect()), key=str)
    assert _sizes(a) == {"slight": 50, "fatal": 25}
    pool = list(rows)
    for r in got_a:
        pool.remove(r)


def test_index_encode_unseen_and_null(spark):
    train = spark.createDataFrame([("b",), ("a",), (None,)], "road_type string")
    dictionary = encode.category_dictionary(train, ("road_type",))
    assert {(r["value"], r["index"]) for r in dictionary.collect()} == {("a", 0), ("b", 1)}
    new = spark.createDataFrame([("b",), ("a",), (None,), ("z",)], "road_type string")
    out = encode.index_encode(new, dictionary, ("road_type",))
    assert values(out, "road_type_idx") == [1, 0, None, None]


def test_weekday_and_weekend(spark):
    df = spark.createDataFrame([(x,) for x in ["06/01/2024", "2024-01-07", "08/01/2024", None]],
                               "accident_date string").withColumn("day_of_week", F.lit("Monday"))
    out = features.is_weekend(features.day_of_week(df))
    assert values(out, "day_of_week") == [7, 1, 2, None]
    assert values(out, "Is_Weekend") == [1, 1, 0, 0]


def test_time_period_bounds(spark):
    hours = [4, 5, 11, 12, 16, 17, 20, 21, None]
    df = spark.createDataFrame([(h,) for h in hours], "Hour_of_Day int")
    assert values(features.time_period(df), "Time_Period") == [
        "night", "morning", "morning", "afternoon", "afternoon", "evening", "evening", "night", "night"]


def test_safe_ratio(spark):
    df = spark.createDataFrame([(1, 3), (1, 8), (2, 0), (2, None), (None, 1), (-1, 8)],
                               "number_of_vehicles int, number_of_casualties int")
    assert values(features.safe_ratio(df), "Vehicles_Per_Casualty") == [0.33, 0.13, 2.0, 2.0, None, -0.13]


def test_ordinal_score(spark):
    df = spark.createDataFrame([("fatal",), (" Fatal ",), ("SERIOUS",), ("slight",), ("other",), (None,)],
                               "accident_severity string")
    assert values(features.ordinal_score(df), "Severity_Score") == [3, 3, 2, 1, 0, 0]


def test_keyword_flag(spark):
    df = spark.createDataFrame([("Raining", "Wet", "Darkness"), ("raining", "dry", "night"),
                                (None, "wet", "night")],
                               "weather_conditions string, road_surface_conditions string, light_conditions string")
    assert values(features.keyword_flag(df), "High_Risk_Conditions") == [1, 0, 0]


def test_group_summary_keeps_null_groups_and_nan(spark):
    df = spark.createDataFrame(
        [(" A ", None, 1, 30.0), ("a", None, 2, float("nan")), ("b", "x", None, None)],
        "road_type string, weather_conditions string, number_of_casualties int, speed_limit double")
    got = {(r.road_type, r.weather_conditions): r for r in summarize.group_summary(df).collect()}
    assert got[("a", None)].total_accidents == 2 and got[("a", None)].avg_casualties == 1.5
    assert math.isnan(got[("a", None)].avg_speed_limit)
    assert got[("b", "x")].avg_casualties is None
    assert summarize.group_count(summarize.group_summary(df)).collect()[0][0] == 2


def test_latest_version_and_merge(spark):
    ts = dt.datetime(2020, 1, 1)
    feed = spark.createDataFrame(
        [(1, ts, "k", "old"), (2, ts + dt.timedelta(days=1), "k", "new"), (3, ts, "k", "older-arrived-late"),
         (2, ts + dt.timedelta(days=1), "k", "new"), (4, ts, "m", "m1")],
        "feed_seq long, received_at timestamp, accident_index string, v string")
    latest = upsert.latest_per_key(feed)
    assert {(r.accident_index, r.v) for r in latest.collect()} == {("k", "new"), ("m", "m1")}
    table = spark.createDataFrame([("k", "a"), ("k", "a"), (None, "n"), ("z", "z")], "accident_index string, v string")
    merged = upsert.merge_latest(table, latest)
    got = sorted((r.accident_index or "", r.v) for r in merged.collect())
    assert got == [("", "n"), ("k", "new"), ("m", "m1"), ("z", "z")]
    again = upsert.merge_latest(merged, latest)
    assert sorted(map(tuple, again.collect()), key=str) == sorted(map(tuple, merged.collect()), key=str)


def test_quarantine_reasons_follow_rule_order(spark):
    rows = [(None, "51.0", "0.1", 30.0, 1, 1), ("Slight", None, "0.1", 30.0, 1, 1),
            ("Slight", "51.0", "NA", 30.0, 1, 1), ("Slight", "51.0", "0.1", 200.0, -1, 1),
            ("Slight", "51.0", "0.1", 30.0, -1, -1), ("Slight", "51.0", "0.1", 30.0, 1, -1),
            ("Slight", "51.0", "0.1", None, None, None)]
    df = spark.createDataFrame(rows, "accident_severity string, latitude string, longitude string, "
                                     "speed_limit double, number_of_vehicles int, number_of_casualties int")
    assert values(quarantine(df), "reason") == ["missing_label", "bad_latitude", "bad_longitude",
                                                "bad_speed_limit", "negative_vehicles",
                                                "negative_casualties"]


def test_cleaning_audit_accounts_for_every_row(spark, tables_small):
    raw = spark.read.parquet(f"{tables_small}/accident_records.parquet")
    valid = valid_rows(raw)
    keys = valid.select("accident_index").distinct().count()
    with Workspace(spark) as workspace:
        result = clean_accidents(raw, workspace=workspace)
        for audit in (result.audit.first(), cleaning_audit_only(raw).first()):
            assert audit.rows_duplicate == valid.count() - keys
            assert audit.rows_before - audit.rows_no_label - audit.rows_invalid == valid.count()
            assert audit.rows_after == keys == result.clean.count()
        nulls, narrow = result.nulls_after.first().asDict(), null_counts_after_clean(raw).first().asDict()
        assert nulls.keys() == narrow.keys() and all(abs(nulls[name] - narrow[name]) <= 1 for name in nulls)
        strings = [f.name for f in raw.schema.fields if f.dataType.typeName() == "string"]
        assert all(nulls[n] == 0 for n in strings)
        fences = {r.column_name: r for r in result.fences.collect()}
        for name in ("speed_limit", "number_of_vehicles", "number_of_casualties"):
            lo, hi = fences[name].lower_fence, fences[name].upper_fence
            bad = result.clean.where((F.col(name) < math.floor(lo) - 1) | (F.col(name) > hi))
            assert bad.count() == 0


def test_repeated_dictionary_value_has_its_smallest_index(spark):
    dictionary = spark.createDataFrame([("road_type", "a", 4), ("road_type", "a", 2), ("road_type", "b", 3)],
                                       "column_name string, value string, index int")
    df = spark.createDataFrame([("a",), ("A ",), ("b",), ("c",), (None,)], "road_type string")
    rows = encode.index_encode(df, dictionary, ("road_type",)).collect()
    assert sorted(rows, key=str) == sorted([("a", 2), ("A ", 2), ("b", 3), ("c", None), (None, None)], key=str)


def test_merging_never_brings_back_an_older_version(spark):
    noon = dt.datetime(2020, 1, 1, 12)

    def feed(*rows):
        return spark.createDataFrame(rows, "feed_seq long, received_at timestamp, accident_index string, v string")

    table = spark.createDataFrame([("k", "raw"), ("k", "raw"), (None, "n"), (None, "n")], "accident_index string, v string")
    first = upsert.merge_latest(table, feed((5, noon, "k", "new"), (6, noon, "m", "m")))
    late = upsert.merge_latest(first, feed((1, noon - dt.timedelta(days=1), "k", "old"), (4, noon, "m", "lost tie")))
    assert sorted(r.v for r in late.collect()) == ["m", "n", "n", "new"]
    newer = upsert.merge_latest(late, feed((7, noon, "m", "won tie")))
    assert sorted(r.v for r in newer.collect()) == ["n", "n", "new", "won tie"]
