"""The cleaning stage: raw accident rows to the clean table.

Order matters and is kept: the label is required first; text is filled and
trimmed before the validity rules, so a missing coordinate (now ``Unknown``)
fails them; duplicates are removed before the outlier fences are learned;
text is lowercased after deduplication, so keys differing only in case both
survive; dates, times and integer casts come last.

The deduplicated rows are staged once as a table, and so is the clean table:
the fences and the capping read the first, every later stage and report the
second, so the deduplicating shuffle runs once however many reports are taken.
"""

from __future__ import annotations

from functools import cached_property, reduce

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from roadprep.functions import col, has_columns, string_columns
from roadprep.operators.clean import (
    apply_validity_filters,
    cast_ints,
    dedup_by_key,
    dedup_rows,
    drop_missing_label,
    fill_strings,
    first_failed_rule,
    lowercase_strings,
    parse_date,
    parse_time,
    trim_strings,
    validity_rules,
)
from roadprep.operators.outliers import (
    FENCE_COLUMNS,
    FENCE_SCHEMA,
    cap_outliers,
    fence_rows,
    fences_as_dict,
    iqr_fences,
    iqr_fences_exact,
    quartile_aggregates,
)
from roadprep.operators.profile import null_count_expr, null_counts
from roadprep.preset import ACCIDENTS, AccidentPreset
from roadprep.session import Workspace, replace_output

REASON = "reason"
MISSING_LABEL = "missing_label"


class CleanResult:
    """The clean table with its learned fences; reports are built on first use.

    ``clean`` is staged as a table, so every later stage (balancing, features,
    reports) scans it instead of re-deriving each cleaned value. Closing the
    workspace removes the staged tables once nothing reads them any more.
    """

    def __init__(self, raw: DataFrame, clean: DataFrame, fences: DataFrame,
                 deduplicated: DataFrame, preset: AccidentPreset, workspace: Workspace) -> None:
        self.workspace = workspace
        self.raw = raw
        self.clean = clean
        self.fences = fences
        self.deduplicated = deduplicated
        self.preset = preset

    @cached_property
    def quarantine(self) -> DataFrame:
        return quarantine(self.raw, self.preset)

    @cached_property
    def audit(self) -> DataFrame:
        return cleaning_audit(self.raw, self.clean, self.preset)

    @cached_property
    def nulls_before(self) -> DataFrame:
        return null_counts(self.raw)

    @cached_property
    def nulls_after(self) -> DataFrame:
        return null_counts(self.clean)

    def reports(self) -> dict[str, DataFrame]:
        """The cleaning report: the audit and the NULL profiles before and after."""
        return {"cleaning_report": cleaning_report(self.raw, self.clean, self.preset)}


def filled_and_trimmed(df: DataFrame, preset: AccidentPreset = ACCIDENTS,
                       columns: list[str] | None = None) -> DataFrame:
    """Text NULLs become the fill value, then spaces are trimmed."""
    names = string_columns(df) if columns is None else columns
    return trim_strings(fill_strings(df, preset.fill_value, names), names)


def rejection_reasons(raw: DataFrame, preset: AccidentPreset = ACCIDENTS) -> DataFrame:
    """Each raw row with ``reason``: the first cleaning rule it fails, or NULL.

    The label rule is judged on the raw value; the validity rules on the
    filled and trimmed values. The returned columns keep their input values.
    """
    columns = raw.columns
    carried = raw.select(F.struct(*[col(n).alias(n) for n in columns]).alias("__orig"),
                         *[col(n) for n in columns])
    judged = filled_and_trimmed(carried, preset, string_columns(raw))
    reason = first_failed_rule(validity_rules(judged, preset))
    if preset.label in columns:
        reason = F.when(F.col("__orig")[preset.label].isNull(), F.lit(MISSING_LABEL)).otherwise(reason)
    return judged.select(*[F.col("__orig")[n].alias(n) for n in columns], reason.alias(REASON))


def quarantine(raw: DataFrame, preset: AccidentPreset = ACCIDENTS) -> DataFrame:
    """The raw rows that cleaning rejects, each with its first failed rule."""
    return rejection_reasons(raw, preset).where(F.col(REASON).isNotNull())


def _raw_audit(raw: DataFrame, preset: AccidentPreset, per_column: bool = False) -> DataFrame:
    tagged = rejection_reasons(raw, preset)
    strings = string_columns(raw)
    labelled = F.col(REASON).isNull() | (F.col(REASON) != F.lit(MISSING_LABEL))
    filled = [F.count(F.when(labelled & col(n).isNull(), 1)) for n in strings]
    return tagged.agg(
        F.count(F.lit(1)).alias("rows_before"),
        F.count(F.when(F.col(REASON) == F.lit(MISSING_LABEL), 1)).alias("rows_no_label"),
        F.count(F.when(F.col(REASON).isNotNull() & (F.col(REASON) != F.lit(MISSING_LABEL)), 1))
        .alias("rows_invalid"),
        reduce(lambda a, b: a + b, [null_count_expr(n) for n in raw.columns], F.lit(0).cast("long"))
        .alias("nulls_before"),
        reduce(lambda a, b: a + b, filled, F.lit(0).cast("long")).alias("nulls_filled"),
        *([null_count_expr(n).alias(f"before.{n}") for n in raw.columns] if per_column else []))


AUDIT_COLUMNS = ["rows_before", "rows_no_label", "rows_invalid", "rows_duplicate", "rows_after",
                 "rows_removed", "nulls_before", "nulls_filled", "nulls_after", "nulls_net"]


def _fold_audit(before: DataFrame, after: DataFrame, extra: list[str]) -> DataFrame:
    """Stack the raw-side and clean-side one-row aggregates and fold them into
    one row, without a join."""
    both = before.unionByName(after, allowMissingColumns=True)
    if "rows_duplicate" in after.columns:
        extra = [*extra, "rows_duplicate"]
    names = ["rows_before", "rows_no_label", "rows_invalid", "nulls_before", "nulls_filled",
             "rows_after", "nulls_after", *extra]
    one = both.agg(*[F.max(col(n)).alias(n) for n in names])
    if "rows_duplicate" in extra:
        duplicates, extra = F.col("rows_duplicate"), extra[:-1]
    else:
        duplicates = F.col("rows_before") - F.col("rows_no_label") - F.col("rows_invalid") - F.col("rows_after")
    return one.select(
        "rows_before", "rows_no_label", "rows_invalid",
        duplicates.alias("rows_duplicate"),
        "rows_after",
        (F.col("rows_before") - F.col("rows_after")).alias("rows_removed"),
        "nulls_before", "nulls_filled", "nulls_after",
        (F.col("nulls_before") - F.col("nulls_after")).alias("nulls_net"),
        *[col(n) for n in extra])


def _clean_audit(clean: DataFrame, per_column: bool) -> DataFrame:
    aggs = [F.count(F.lit(1)).alias("rows_after"),
            reduce(lambda a, b: a + b, [null_count_expr(n) for n in clean.columns],
                   F.lit(0).cast("long")).alias("nulls_after")]
    if per_column:
        aggs += [null_count_expr(n).alias(f"after.{n}") for n in clean.columns]
    return clean.agg(*aggs)


def cleaning_audit(raw: DataFrame, clean: DataFrame, preset: AccidentPreset = ACCIDENTS) -> DataFrame:
    """One row accounting for every row and NULL that cleaning removes or fills.

    Two global aggregates, one over the raw rows and one over the clean table,
    are stacked and folded into one row without a join.
    """
    return _fold_audit(_raw_audit(raw, preset), _clean_audit(clean, False), [])


def cleaning_report(raw: DataFrame, clean: DataFrame, preset: AccidentPreset = ACCIDENTS) -> DataFrame:
    """The audit plus the NULL count of every column before and after, in one row.

    Per-column counts are named ``before.<column>`` and ``after.<column>``.
    The same two aggregates as the audit carry them, so the whole report is
    one job.
    """
    before = _raw_audit(raw, preset, per_column=True)
    extra = [f"before.{n}" for n in raw.columns] + [f"after.{n}" for n in clean.columns]
    return _fold_audit(before, _clean_audit(clean, True), extra)


def valid_rows(raw: DataFrame, preset: AccidentPreset = ACCIDENTS) -> DataFrame:
    """Labelled rows, filled and trimmed, that pass every validity rule."""
    strings = string_columns(raw)
    df = drop_missing_label(raw, preset.label) if preset.label in raw.columns else raw
    return apply_validity_filters(filled_and_trimmed(df, preset, strings), preset)


def deduplicated_rows(raw: DataFrame, preset: AccidentPreset = ACCIDENTS) -> DataFrame:
    """Valid rows with one row per key (whole-row dedup when there is no key)."""
    valid = valid_rows(raw, preset)
    if has_columns(valid, preset.key):
        return dedup_by_key(valid, preset.key)
    return dedup_rows(valid)


def standardize(df: DataFrame, strings: list[str], preset: AccidentPreset = ACCIDENTS) -> DataFrame:
    """Lowercase the input's text columns, parse date and time, cast to int."""
    df = lowercase_strings(df, strings)
    if preset.date in df.columns:
        df = parse_date(df, preset.date)
    if preset.time in df.columns:
        df = parse_time(df, preset.time)
    return cast_ints(df, preset.int_columns)


def fit_fences(deduplicated: DataFrame, preset: AccidentPreset = ACCIDENTS,
               exact: bool = False) -> DataFrame:
    """The fence table of the capped columns present, as a small stored-ready table."""
    present = tuple(n for n in preset.capped_columns if n in deduplicated.columns)
    if exact:
        fitted = iqr_fences_exact(deduplicated, present, preset.fence_width)
    else:
        fitted = iqr_fences(deduplicated, present, preset.quantile_error, preset.fence_width)
    rows = fitted.select(*FENCE_COLUMNS).collect()
    return deduplicated.sparkSession.createDataFrame(rows, FENCE_SCHEMA)


def clean_accidents(raw: DataFrame, preset: AccidentPreset = ACCIDENTS,
                    exact_quartiles: bool = False, fences: DataFrame | None = None,
                    clean_path: str | None = None, workspace: Workspace | None = None,
                    store_clean: bool = True) -> CleanResult:
    """Raw accident rows to the clean table, with fences and reports.

    ``fences`` may be given to apply stored fences instead of learning them.
    The clean table is written to ``clean_path`` when given, else staged in
    ``workspace``, as the deduplicated rows are. Without ``store_clean`` it is worked out
    where it is read, which is cheaper for a single read of few columns.
    """
    workspace = workspace or Workspace(raw.sparkSession)
    strings = string_columns(raw)
    rows = deduplicated_rows(raw, preset)
    if fences is None and not exact_quartiles:
        # The quartiles are observed while the deduplicated rows are staged,
        # so learning the fences costs no pass of its own.
        present = tuple(n for n in preset.capped_columns if n in rows.columns)
        seen = Observation("quartiles")
        deduplicated = workspace.stage(rows.observe(seen, *quartile_aggregates(rows, present, preset.quantile_error),
                                                    F.count(F.lit(1)).alias("n")), "deduplicated")
        fence_table = raw.sparkSession.createDataFrame(
            fence_rows(present, seen.get, preset.fence_width), FENCE_SCHEMA)
    else:
        deduplicated = workspace.stage(rows, "deduplicated")
        fence_table = fences if fences is not None else fit_fences(deduplicated, preset, exact_quartiles)
    capped = cap_outliers(deduplicated, fences_as_dict(fence_table))
    standardized = standardize(capped, strings, preset)
    if clean_path is None:
        clean = workspace.stage(standardized, "clean") if store_clean else standardized
    else:
        replace_output(standardized.write, standardized, clean_path)
        clean = raw.sparkSession.read.parquet(clean_path)
    return CleanResult(raw, clean, fence_table, deduplicated, preset, workspace)


def clean_uncapped(raw: DataFrame, columns: tuple[str, ...], preset: AccidentPreset = ACCIDENTS) -> DataFrame:
    """``columns`` of the clean rows before capping: what the road and weather question is asked of.

    Only the key and these columns are scanned beyond the validity rules and
    shuffled to find one row per key.
    """
    valid = valid_rows(raw, preset).select(col(preset.key), *[col(name) for name in columns])
    return lowercase_strings(dedup_by_key(valid, preset.key).select(*[col(name) for name in columns]))


def null_masks(raw: DataFrame, preset: AccidentPreset = ACCIDENTS) -> tuple[DataFrame, list[str]]:
    """For each key of the clean table the rows it had and which clean columns are NULL; and those columns.

    Bit i of ``nulls`` stands for column i. Of several rows the smallest mask is taken, as
    which row survives is free. Capping changes no value to or from NULL, so the table itself
    is never built.
    """
    valid = valid_rows(raw, preset)
    keyed = valid.select("*", col(preset.key).alias("__key"))
    clean = standardize(keyed, string_columns(raw), preset)
    columns = [name for name in clean.columns if name != "__key"]
    bits = [F.when(col(name).isNull(), F.lit(1 << i)).otherwise(F.lit(0)).cast("long")
            for i, name in enumerate(columns)]
    masked = clean.select(F.col("__key").alias("key"), reduce(lambda a, b: a.bitwiseOR(b), bits).alias("nulls"))
    return masked.groupBy("key").agg(F.count(F.lit(1)).alias("rows"), F.min("nulls").alias("nulls")), columns


def null_counts_after_clean(raw: DataFrame, preset: AccidentPreset = ACCIDENTS) -> DataFrame:
    """NULL count of every column of the clean table, in one row."""
    masks, columns = null_masks(raw, preset)
    return masks.agg(*[F.count_if(F.getbit("nulls", F.lit(i)) == 1).alias(name) for i, name in enumerate(columns)])


def cleaning_audit_only(raw: DataFrame, preset: AccidentPreset = ACCIDENTS) -> DataFrame:
    """The cleaning audit without building the clean table."""
    masks, _ = null_masks(raw, preset)
    after = masks.agg(F.count(F.lit(1)).alias("rows_after"),
                      F.coalesce(F.sum(F.bit_count("nulls")), F.lit(0)).cast("long").alias("nulls_after"),
                      F.coalesce(F.sum(F.col("rows") - 1), F.lit(0)).alias("rows_duplicate"))
    return _fold_audit(_raw_audit(raw, preset), after, []).select(*AUDIT_COLUMNS)
