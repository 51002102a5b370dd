"""Reference SQL for DuckDB: what the jobs in ``jobs`` return, stated in SQL.

Tests run these over the same Parquet tables registered as views named after
the tables and compare the results with the Spark jobs. Only jobs whose result
is fully determined by their input have an entry here. The fragments spell
out the jobs' reading rules in DuckDB terms: Spark's weekday numbering starts
at 1, trimming removes U+0020 only, text numbers must be plain decimals.
"""

from __future__ import annotations

from roadprep.sources.tables import ACCIDENT_FIELDS

_STRINGS = [n for n, t in ACCIDENT_FIELDS if t.typeName() == "string"]
_ALL = [n for n, _ in ACCIDENT_FIELDS]
_ALL_LIST = ", ".join(_ALL)

# Text with white space stripped at both ends.
STRIPPED = "regexp_replace({x}, '^\\s+|\\s+$', '', 'g')"
# A plain decimal number, as a double; anything else NULL.
DECIMAL = ("(CASE WHEN regexp_full_match(" + STRIPPED +
           ", '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
           "THEN TRY_CAST(" + STRIPPED + " AS DOUBLE) END)")
# Day-first, else ISO date; exact widths; real calendar dates only.
DATE = ("(CASE WHEN regexp_full_match({x}, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}') "
        "THEN CAST(try_strptime({x}, '%d/%m/%Y') AS DATE) "
        "WHEN regexp_full_match({x}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
        "THEN CAST(try_strptime({x}, '%Y-%m-%d') AS DATE) END)")
# Hour and minute, optional seconds, as a timestamp on 1970-01-01.
TIME = ("(CASE WHEN regexp_full_match({x}, '([01][0-9]|2[0-3]):[0-5][0-9]') "
        "THEN CAST('1970-01-01 ' || {x} || ':00' AS TIMESTAMP) "
        "WHEN regexp_full_match({x}, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]') "
        "THEN CAST('1970-01-01 ' || {x} AS TIMESTAMP) END)")
HOUR = "CAST(hour(" + TIME + ") AS INTEGER)"
LABEL = "lower(trim(accident_severity, ' '))"
# Truncating int cast; NaN and out-of-range values give NULL.
INT = "TRY_CAST(trunc(CASE WHEN isnan({x}) THEN NULL ELSE {x} END) AS INTEGER)"
DAY_PART = ("(CASE WHEN {h} BETWEEN 5 AND 11 THEN 'morning' WHEN {h} BETWEEN 12 AND 16 "
            "THEN 'afternoon' WHEN {h} BETWEEN 17 AND 20 THEN 'evening' ELSE 'night' END)")
WEEKDAY = "(dayofweek({d}) + 1)"
HIGH_RISK = ("(CASE WHEN (lower(weather_conditions) LIKE '%rain%' OR lower(weather_conditions) LIKE '%snow%' "
             "OR lower(weather_conditions) LIKE '%fog%') AND (lower(road_surface_conditions) LIKE '%wet%' "
             "OR lower(road_surface_conditions) LIKE '%snow%' OR lower(road_surface_conditions) LIKE '%ice%') "
             "AND (lower(light_conditions) LIKE '%dark%' OR lower(light_conditions) LIKE '%night%') "
             "THEN 1 ELSE 0 END)")


def _f(template: str, **kw: str) -> str:
    return template.format(**kw)


def _replace(exprs: dict[str, str]) -> str:
    return ", ".join(f"{exprs[n]} AS {n}" if n in exprs else n for n in _ALL)


DROP_MISSING_LABEL_SQL = "SELECT * FROM accident_records WHERE accident_severity IS NOT NULL"

FILL_STRINGS_SQL = ("SELECT " + _replace({n: f"coalesce({n}, 'Unknown')" for n in _STRINGS})
                    + " FROM accident_records")

TRIM_STRINGS_SQL = ("SELECT " + _replace({n: f"trim({n}, ' ')" for n in _STRINGS})
                    + " FROM accident_records")

LOWERCASE_STRINGS_SQL = ("SELECT " + _replace({n: f"lower({n})" for n in _STRINGS})
                         + " FROM accident_records")

GEO_FILTER_SQL = (
    "SELECT * FROM accident_records WHERE "
    "(latitude IS NULL OR coalesce(" + _f(DECIMAL, x="latitude") + " BETWEEN -90 AND 90, false)) AND "
    "(longitude IS NULL OR coalesce(" + _f(DECIMAL, x="longitude") + " BETWEEN -180 AND 180, false))")

RANGE_FILTER_SQL = ("SELECT * FROM accident_records WHERE speed_limit IS NULL OR "
                    "(NOT isnan(speed_limit) AND speed_limit BETWEEN 0 AND 150)")

NON_NEGATIVE_FILTER_SQL = ("SELECT * FROM accident_records WHERE "
                           "(number_of_vehicles IS NULL OR number_of_vehicles >= 0) AND "
                           "(number_of_casualties IS NULL OR number_of_casualties >= 0)")

# NaN has several bit patterns; Spark treats them as one value when grouping.
_NAN_SAFE = _replace({"speed_limit": "CASE WHEN isnan(speed_limit) THEN 'NaN'::DOUBLE ELSE speed_limit END",
                      "did_police_officer_attend_scene_of_accident":
                      "CASE WHEN isnan(did_police_officer_attend_scene_of_accident) THEN 'NaN'::DOUBLE "
                      "ELSE did_police_officer_attend_scene_of_accident END"})

DEDUP_ROWS_SQL = "SELECT DISTINCT " + _NAN_SAFE + " FROM accident_records"

PARSE_DATE_SQL = "SELECT *, " + _f(DATE, x="accident_date") + " AS Date_std FROM accident_records"

PARSE_TIME_SQL = "SELECT *, " + _f(TIME, x="accident_time") + " AS Time_std FROM accident_records"

CAST_INTS_SQL = ("SELECT " + _replace({"speed_limit": _f(INT, x="speed_limit")}) + " FROM accident_records")

_QUARTILE_INPUT = (
    "SELECT 'speed_limit' AS column_name, speed_limit AS v FROM {t} "
    "WHERE speed_limit IS NOT NULL AND NOT isnan(speed_limit) "
    "UNION ALL SELECT 'number_of_vehicles', CAST(number_of_vehicles AS DOUBLE) FROM {t} "
    "WHERE number_of_vehicles IS NOT NULL "
    "UNION ALL SELECT 'number_of_casualties', CAST(number_of_casualties AS DOUBLE) FROM {t} "
    "WHERE number_of_casualties IS NOT NULL")

FENCES_SQL = (
    "WITH v AS (" + _QUARTILE_INPUT.format(t="accident_records") + "), "
    "c AS (SELECT column_name, v, count(*) OVER (PARTITION BY column_name ORDER BY v "
    "RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum, "
    "count(*) OVER (PARTITION BY column_name) AS n FROM v), "
    "q AS (SELECT column_name, min(v) FILTER (WHERE cum >= 0.25 * n) AS q1, "
    "min(v) FILTER (WHERE cum >= 0.75 * n) AS q3 FROM c GROUP BY column_name) "
    "SELECT column_name, q1, q3, q1 - 1.5 * (q3 - q1) AS lower_fence, "
    "q3 + 1.5 * (q3 - q1) AS upper_fence FROM q")

_CAP = ("CASE WHEN {x} IS NULL THEN NULL WHEN {x} < (SELECT lower_fence FROM f WHERE column_name = '{x}') "
        "THEN (SELECT lower_fence FROM f WHERE column_name = '{x}') "
        "WHEN isnan({x}) OR {x} > (SELECT upper_fence FROM f WHERE column_name = '{x}') "
        "THEN (SELECT upper_fence FROM f WHERE column_name = '{x}') ELSE {x} END")

CAP_OUTLIERS_SQL = (
    "WITH f AS (" + FENCES_SQL + "), d AS (SELECT * REPLACE ("
    "CAST(number_of_vehicles AS DOUBLE) AS number_of_vehicles, "
    "CAST(number_of_casualties AS DOUBLE) AS number_of_casualties) FROM accident_records) "
    "SELECT " + _replace({n: _f(_CAP, x=n) for n in
                          ("speed_limit", "number_of_vehicles", "number_of_casualties")})
    + " FROM d")

FENCE_CAPPING_REPORT_SQL = (
    "WITH f AS (" + FENCES_SQL + "), "
    "v AS (SELECT 'speed_limit' AS column_name, speed_limit AS v FROM accident_records "
    "UNION ALL SELECT 'number_of_vehicles', CAST(number_of_vehicles AS DOUBLE) FROM accident_records "
    "UNION ALL SELECT 'number_of_casualties', CAST(number_of_casualties AS DOUBLE) FROM accident_records) "
    "SELECT f.column_name, f.lower_fence, f.upper_fence, "
    "count(*) FILTER (WHERE v < f.lower_fence) AS n_below, "
    "count(*) FILTER (WHERE isnan(v) OR v > f.upper_fence) AS n_above, "
    "count(*) FILTER (WHERE v IS NULL) AS n_null, "
    "count(*) FILTER (WHERE NOT isnan(v) AND v BETWEEN f.lower_fence AND f.upper_fence) AS n_within "
    "FROM v JOIN f USING (column_name) GROUP BY ALL")

UNION_CLASSES_SQL = ("SELECT * FROM accident_records WHERE " + LABEL
                     + " IN ('slight', 'serious', 'fatal')")

TIME_PERIOD_SQL = ("SELECT *, " + _f(DAY_PART, h=_f(HOUR, x="accident_time"))
                   + " AS Time_Period FROM accident_records")

SAFE_RATIO_SQL = (
    "SELECT *, CASE WHEN number_of_casualties > 0 THEN "
    "sign(number_of_vehicles) * floor((abs(number_of_vehicles) * 200 + number_of_casualties) "
    "/ (2 * number_of_casualties)) / 100.0 ELSE CAST(number_of_vehicles AS DOUBLE) END "
    "AS Vehicles_Per_Casualty FROM accident_records")

ORDINAL_SCORE_SQL = (
    "SELECT *, CASE " + LABEL + " WHEN 'fatal' THEN 3 WHEN 'serious' THEN 2 "
    "WHEN 'slight' THEN 1 ELSE 0 END AS Severity_Score FROM accident_records")

KEYWORD_FLAG_SQL = "SELECT *, " + HIGH_RISK + " AS High_Risk_Conditions FROM accident_records"

_FILLED = {n: f"trim(coalesce({n}, 'Unknown'), ' ')" for n in ("latitude", "longitude")}
INVALID_ROW_QUARANTINE_SQL = (
    "SELECT * FROM (SELECT *, CASE WHEN accident_severity IS NULL THEN 'missing_label' "
    "WHEN NOT coalesce(" + _f(DECIMAL, x=_FILLED["latitude"]) + " BETWEEN -90 AND 90, false) "
    "THEN 'bad_latitude' "
    "WHEN NOT coalesce(" + _f(DECIMAL, x=_FILLED["longitude"]) + " BETWEEN -180 AND 180, false) "
    "THEN 'bad_longitude' "
    "WHEN speed_limit IS NOT NULL AND (isnan(speed_limit) OR speed_limit NOT BETWEEN 0 AND 150) "
    "THEN 'bad_speed_limit' "
    "WHEN number_of_vehicles < 0 THEN 'negative_vehicles' "
    "WHEN number_of_casualties < 0 THEN 'negative_casualties' END AS reason "
    "FROM accident_records) WHERE reason IS NOT NULL")

DUPLICATE_KEY_REPORT_SQL = (
    "WITH d AS (SELECT " + _NAN_SAFE + " FROM accident_records), "
    "v AS (SELECT accident_index, count(*) AS m FROM d GROUP BY " + _ALL_LIST + ") "
    "SELECT accident_index, sum(m)::BIGINT AS n_rows, count(*)::BIGINT AS n_versions "
    "FROM v GROUP BY accident_index HAVING sum(m) > 1")

_LABELLED = "FROM accident_records WHERE accident_severity IS NOT NULL"

SEVERITY_BY_HOUR_SQL = (
    "SELECT " + _f(HOUR, x="accident_time") + " AS Hour_of_Day, " + LABEL + " AS label, "
    "count(*)::BIGINT AS n_rows " + _LABELLED + " GROUP BY ALL")

SEVERITY_BY_TIME_PERIOD_SQL = (
    "SELECT " + _f(DAY_PART, h=_f(HOUR, x="accident_time")) + " AS Time_Period, "
    "CASE WHEN " + _f(WEEKDAY, d=_f(DATE, x="accident_date")) + " IN (1, 7) THEN 1 ELSE 0 END "
    "AS Is_Weekend, " + LABEL + " AS label, count(*)::BIGINT AS n_rows " + _LABELLED + " GROUP BY ALL")

HIGH_RISK_SEVERITY_RATES_SQL = (
    "SELECT " + HIGH_RISK + " AS High_Risk_Conditions, count(*)::BIGINT AS n_rows, "
    "count(*) FILTER (WHERE " + LABEL + " = 'fatal')::BIGINT AS n_fatal, "
    "count(*) FILTER (WHERE " + LABEL + " = 'serious')::BIGINT AS n_serious, "
    "count(*) FILTER (WHERE " + LABEL + " = 'slight')::BIGINT AS n_slight, "
    "n_fatal / n_rows AS fatal_share, n_serious / n_rows AS serious_share "
    + _LABELLED + " GROUP BY ALL")

SEVERITY_BY_ROAD_CLASS_SQL = (
    "SELECT lower(trim(first_road_class, ' ')) AS first_road_class, count(*)::BIGINT AS n_rows, "
    "count(*) FILTER (WHERE " + LABEL + " = 'fatal')::BIGINT AS n_fatal, "
    "count(*) FILTER (WHERE " + LABEL + " = 'serious')::BIGINT AS n_serious, "
    "count(*) FILTER (WHERE " + LABEL + " = 'slight')::BIGINT AS n_slight, "
    "n_fatal / n_rows AS fatal_share, n_serious / n_rows AS serious_share "
    + _LABELLED + " GROUP BY ALL")

DISTRICT_SEVERITY_RATES_SQL = (
    "SELECT lower(trim(police_force, ' ')) AS police_force, "
    "lower(trim(local_authority_district, ' ')) AS local_authority_district, count(*)::BIGINT AS n_rows, "
    "count(*) FILTER (WHERE " + LABEL + " = 'fatal')::BIGINT AS n_fatal, "
    "count(*) FILTER (WHERE " + LABEL + " = 'serious')::BIGINT AS n_serious, "
    "count(*) FILTER (WHERE " + LABEL + " = 'slight')::BIGINT AS n_slight, "
    "n_fatal / n_rows AS fatal_share, n_serious / n_rows AS serious_share "
    + _LABELLED + " GROUP BY ALL")

MONTHLY_ACCIDENT_COUNTS_SQL = (
    "SELECT CAST(year(" + _f(DATE, x="accident_date") + ") AS INTEGER) AS year, "
    "CAST(month(" + _f(DATE, x="accident_date") + ") AS INTEGER) AS month, "
    + LABEL + " AS label, count(*)::BIGINT AS n_rows FROM accident_records GROUP BY ALL")

GROUP_SUMMARY_SQL = (
    "SELECT lower(trim(road_type, ' ')) AS road_type, "
    "lower(trim(weather_conditions, ' ')) AS weather_conditions, "
    "count(*)::BIGINT AS total_accidents, round(avg(number_of_casualties), 2) AS avg_casualties, "
    "round(avg(speed_limit), 2) AS avg_speed_limit FROM accident_records GROUP BY ALL")

TOP_GROUPS_SQL = GROUP_SUMMARY_SQL + " ORDER BY total_accidents DESC, road_type NULLS FIRST, " \
    "weather_conditions NULLS FIRST LIMIT 10"

GROUP_COUNT_SQL = ("SELECT count(*)::BIGINT AS n_groups FROM (SELECT DISTINCT lower(trim(road_type, ' ')), "
                   "lower(trim(weather_conditions, ' ')) FROM accident_records)")

CAST_COORDINATES_SQL = ("SELECT " + _replace({n: _f(DECIMAL, x=n) for n in ("latitude", "longitude")})
                        + " FROM accident_records")

HOUR_OF_DAY_SQL = "SELECT *, " + _f(HOUR, x="accident_time") + " AS Hour_of_Day FROM accident_records"

COERCE_NUMERIC_SQL = ("SELECT " + _replace({
    "speed_limit": _f(INT, x="speed_limit"),
    "latitude": _f(DECIMAL, x="latitude"), "longitude": _f(DECIMAL, x="longitude")})
    + " FROM accident_records")

_CATEGORIES = ("road_type", "weather_conditions", "road_surface_conditions",
               "light_conditions", "urban_or_rural_area")

CATEGORY_DICTIONARY_SQL = (
    "WITH v AS (" + " UNION ".join(
        f"SELECT DISTINCT '{c}' AS column_name, lower(trim({c}, ' ')) AS value FROM accident_records "
        f"WHERE {c} IS NOT NULL" for c in _CATEGORIES) + ") "
    "SELECT column_name, value, CAST(row_number() OVER (PARTITION BY column_name ORDER BY value) - 1 "
    "AS INTEGER) AS index FROM v")

INDEX_ENCODE_SQL = (
    "WITH d AS (" + CATEGORY_DICTIONARY_SQL + ") SELECT r.*, " + ", ".join(
        f"(SELECT index FROM d WHERE column_name = '{c}' AND value = lower(trim(r.{c}, ' '))) AS {c}_idx"
        for c in _CATEGORIES) + " FROM accident_records r")

DAY_OF_WEEK_SQL = ("SELECT " + _replace({"day_of_week": "CAST(" + _f(WEEKDAY, d=_f(DATE, x="accident_date"))
                                         + " AS INTEGER)"}) + " FROM accident_records")

IS_WEEKEND_SQL = ("SELECT *, CASE WHEN " + _f(WEEKDAY, d=_f(DATE, x="accident_date"))
                  + " IN (1, 7) THEN 1 ELSE 0 END AS Is_Weekend FROM accident_records")

MONTH_QUARTER_SQL = ("SELECT *, CAST(month(" + _f(DATE, x="accident_date") + ") AS INTEGER) AS Month, "
                     "CAST(quarter(" + _f(DATE, x="accident_date") + ") AS INTEGER) AS Quarter "
                     "FROM accident_records")

# Feed arrival times as naive UTC timestamps, as Spark returns them in a UTC session.
FEED_LATEST_VERSION_SQL = (
    "SELECT * REPLACE (timezone('UTC', received_at) AS received_at) FROM accident_feed "
    "QUALIFY row_number() OVER (PARTITION BY accident_index ORDER BY received_at DESC, feed_seq DESC) = 1")

_DELAY = ("date_diff('day', " + _f(DATE, x="accident_date")
          + ", CAST(timezone('UTC', received_at) AS DATE))")
FEED_ARRIVAL_DELAY_SQL = (
    "WITH m AS (SELECT * FROM accident_feed QUALIFY row_number() OVER (PARTITION BY feed_seq) = 1), "
    "d AS (SELECT CAST(" + _DELAY + " AS INTEGER) AS days FROM m) "
    "SELECT CASE WHEN days IS NULL THEN 'unknown_date' WHEN days <= -1 THEN 'before_accident' "
    "WHEN days = 0 THEN 'same_day' WHEN days <= 7 THEN 'within_week' WHEN days <= 30 THEN 'within_month' "
    "WHEN days <= 182 THEN 'within_half_year' ELSE 'later' END AS delay_band, "
    "count(*)::BIGINT AS n_messages, min(days) AS min_days, max(days) AS max_days FROM d GROUP BY 1")

MERGE_FEED_INTO_ACCIDENTS_SQL = (
    "WITH l AS (" + FEED_LATEST_VERSION_SQL + ") "
    "SELECT r.*, CAST(NULL AS TIMESTAMP) AS updated_at FROM accident_records r "
    "WHERE r.accident_index IS NULL OR r.accident_index NOT IN (SELECT accident_index FROM l) "
    "UNION ALL SELECT " + _ALL_LIST + ", received_at AS updated_at FROM l")

TABLE_SHAPE_SQL = (
    "SELECT 'accident_records' AS table_name, count(*)::BIGINT AS n_rows, 33 AS n_columns "
    "FROM accident_records UNION ALL SELECT 'accident_feed', count(*), 35 FROM accident_feed "
    "UNION ALL SELECT 'accident_csv_files', count(*), 3 FROM accident_csv_files")

NULL_COUNTS_SQL = ("SELECT " + ", ".join(f"count(*) FILTER (WHERE {n} IS NULL)::BIGINT AS {n}" for n in _ALL)
                   + " FROM accident_records")

TOTAL_NULLS_SQL = ("SELECT (" + " + ".join(f"count(*) FILTER (WHERE {n} IS NULL)" for n in _ALL)
                   + ")::BIGINT AS total_nulls FROM accident_records")

DERIVED_NULL_CHECK_SQL = (
    "SELECT count(*) FILTER (WHERE " + _f(DECIMAL, x="latitude") + " IS NULL)::BIGINT AS latitude_nulls, "
    "count(*) FILTER (WHERE " + _f(DECIMAL, x="longitude") + " IS NULL)::BIGINT AS longitude_nulls, "
    "count(*) FILTER (WHERE " + _f(HOUR, x="accident_time") + " IS NULL)::BIGINT AS hour_nulls "
    "FROM accident_records")

CLASS_COUNTS_SQL = "SELECT " + LABEL + " AS label, count(*)::BIGINT AS n_rows FROM accident_records GROUP BY 1"

MINORITY_COUNT_SQL = ("SELECT coalesce(min(n), 0)::BIGINT AS minority_count FROM (SELECT count(*) AS n "
                      "FROM accident_records WHERE accident_severity IS NOT NULL GROUP BY " + LABEL + ")")

HOUR_HISTOGRAM_SQL = ("SELECT " + _f(HOUR, x="accident_time") + " AS Hour_of_Day, count(*)::BIGINT AS n_rows "
                      "FROM accident_records GROUP BY 1")

PREVIEW_SQL = "SELECT * FROM accident_records ORDER BY accident_index NULLS LAST LIMIT 10"

FORCE_YEAR_TREND_SQL = (
    "SELECT trim(police_force, ' ') AS police_force, accident_year, count(*)::BIGINT AS n_rows, "
    "count(accident_severity)::BIGINT AS n_labelled, count(*) FILTER (WHERE " + LABEL + " = 'fatal')::BIGINT AS n_fatal, "
    "(count(*) FILTER (WHERE " + LABEL + " = 'fatal'))::DOUBLE / nullif(count(accident_severity), 0) AS fatal_share "
    "FROM accident_records GROUP BY 1, 2")

SEVERITY_REVISIONS_SQL = (
    "WITH newest AS (SELECT accident_index, " + LABEL + " AS new_label FROM accident_feed "
    "QUALIFY row_number() OVER (PARTITION BY accident_index ORDER BY received_at DESC, feed_seq DESC) = 1), "
    "stored AS (SELECT DISTINCT accident_index, " + LABEL + " AS old_label FROM accident_records) "
    "SELECT old_label, new_label, count(*)::BIGINT AS n_accidents FROM stored JOIN newest USING (accident_index) "
    "GROUP BY 1, 2")

ACCIDENT_HOTSPOTS_SQL = (
    "WITH a AS (SELECT floor(location_easting_osgr / 1000)::BIGINT AS e, floor(location_northing_osgr / 1000)::BIGINT AS n, "
    "bool_or(coalesce(" + LABEL + " = 'fatal', false)) AS fatal, bool_or(coalesce(" + LABEL + " = 'serious', false)) AS serious "
    "FROM accident_records WHERE accident_index IS NOT NULL AND location_easting_osgr IS NOT NULL "
    "AND location_northing_osgr IS NOT NULL GROUP BY accident_index, e, n), "
    "c AS (SELECT e, n, count(*) AS k, count(*) FILTER (WHERE fatal) AS f, "
    "count(*) FILTER (WHERE serious AND NOT fatal) AS s FROM a GROUP BY e, n) "
    "SELECT c.e AS cell_east, c.n AS cell_north, any_value(c.k)::BIGINT AS n_accidents, any_value(c.f)::BIGINT AS n_fatal, "
    "any_value(c.s)::BIGINT AS n_serious, sum(o.k)::BIGINT AS n_around FROM c "
    "JOIN (VALUES (-1), (0), (1)) x(i) ON true JOIN (VALUES (-1), (0), (1)) y(j) ON true "
    "JOIN c o ON o.e = c.e + i AND o.n = c.n + j GROUP BY c.e, c.n")


def _information(name: str) -> str:
    value = f"lower(trim({name}, ' '))" if name in _STRINGS else f"{name}::VARCHAR"
    return (f"SELECT '{name}' AS column_name, {value} AS v, " + LABEL + " AS s FROM accident_records "
            "WHERE accident_severity IS NOT NULL")


SEVERITY_INFORMATION_SQL = (
    "WITH r AS (" + " UNION ALL ".join(_information(n) for n in _ALL if n != "accident_severity") + "), "
    "c AS (SELECT column_name, v, s, count(*) AS k FROM r GROUP BY ALL), "
    "p AS (SELECT column_name, v, k, sum(k) OVER (PARTITION BY column_name, v) AS kv, "
    "sum(k) OVER (PARTITION BY column_name, s) AS ks, sum(k) OVER (PARTITION BY column_name) AS n FROM c), "
    "i AS (SELECT column_name, count(DISTINCT coalesce('=' || v, 'NULL')) AS n_values, "
    "sum(k / n * log2(k * n / (kv * ks))) AS information, any_value(n) AS n FROM p GROUP BY column_name) "
    "SELECT column_name, n_values::BIGINT AS n_values, information::DOUBLE AS information, (information - (n_values - 1) * "
    "((SELECT count(DISTINCT s) FROM c) - 1) / (2 * n * ln(2)))::DOUBLE AS excess FROM i")


# Rows of (column_name, value) for the columns whose drift is measured; NULL and NaN are values too.
_CELLS = """unnest([
    {'column_name': 'road_type', 'value': lower(trim(road_type, ' '))},
    {'column_name': 'weather_conditions', 'value': lower(trim(weather_conditions, ' '))},
    {'column_name': 'road_surface_conditions', 'value': lower(trim(road_surface_conditions, ' '))},
    {'column_name': 'light_conditions', 'value': lower(trim(light_conditions, ' '))},
    {'column_name': 'urban_or_rural_area', 'value': lower(trim(urban_or_rural_area, ' '))},
    {'column_name': 'accident_severity', 'value': lower(trim(accident_severity, ' '))},
    {'column_name': 'speed_limit', 'value': speed_limit::varchar},
    {'column_name': 'number_of_vehicles', 'value': number_of_vehicles::varchar},
    {'column_name': 'number_of_casualties', 'value': number_of_casualties::varchar}], recursive := true)"""

FEED_DRIFT_SQL = f"""
WITH old AS (SELECT column_name, value, count(*) / (SELECT count(*) FROM accident_records) AS p
             FROM (SELECT {_CELLS} FROM accident_records) GROUP BY ALL),
new AS (SELECT month, column_name, value, count(*) AS n
        FROM (SELECT date_trunc('month', received_at AT TIME ZONE 'UTC')::date AS month, {_CELLS}
              FROM (SELECT DISTINCT ON (feed_seq) * FROM accident_feed)) GROUP BY ALL),
months AS (SELECT month, column_name, sum(n)::bigint AS n_messages FROM new GROUP BY ALL),
shares AS (
    SELECT month, column_name, n_messages, coalesce(old.p, 0) AS p, 0 AS q, 0 AS n, value
    FROM months JOIN old USING (column_name)
    UNION ALL
    SELECT month, column_name, n_messages, 0, n / n_messages, n, value FROM months JOIN new USING (month, column_name)),
merged AS (SELECT month, column_name, n_messages, value, sum(p) AS p, sum(q) AS q, sum(n) AS n FROM shares GROUP BY ALL)
SELECT month, column_name, n_messages, sum(CASE WHEN p = 0 THEN n ELSE 0 END)::bigint AS n_unseen,
       sum(CASE WHEN p > 0 THEN p * log2(2 * p / (p + q)) ELSE 0 END
           + CASE WHEN q > 0 THEN q * log2(2 * q / (p + q)) ELSE 0 END) / 2 AS divergence
FROM merged GROUP BY ALL
"""
