"""DataFrame-to-DataFrame operators of the accident preparation job."""

from roadprep.operators.clean import (
    apply_validity_filters,
    cast_doubles,
    cast_ints,
    dedup_by_key,
    dedup_rows,
    drop_missing_label,
    fill_strings,
    first_failed_rule,
    geo_filter,
    lowercase_strings,
    non_negative_filter,
    parse_date,
    parse_time,
    range_filter,
    trim_strings,
    validity_rules,
)
from roadprep.operators.encode import category_dictionary, index_encode
from roadprep.operators.features import (
    cast_coordinates,
    coerce_numeric,
    day_of_week,
    drop_columns,
    hour_of_day,
    is_weekend,
    keyword_flag,
    month_quarter,
    ordinal_score,
    safe_ratio,
    time_period,
)
from roadprep.operators.outliers import (
    cap_outliers,
    fence_capping_report,
    iqr_fences,
    iqr_fences_exact,
)
from roadprep.operators.profile import derived_null_check, null_counts, table_shape, total_nulls
from roadprep.operators.sample import (
    balance_classes,
    class_counts,
    minority_count,
    take_per_class,
    union_classes,
)
from roadprep.operators.summarize import (
    count_by,
    duplicate_key_report,
    group_count,
    group_summary,
    severity_rates,
    top_groups,
)
from roadprep.operators.upsert import latest_per_key, merge_latest

__all__ = [name for name in dir() if not name.startswith("_")]
