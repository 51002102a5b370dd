"""Column lookup helpers that work for any column name.

Exported tables may carry names with dots, parentheses or hyphens, such as
``Local_Authority_(District)``; every operator resolves names through
:func:`col` so those names never break analysis.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def col(name: str) -> Column:
    """Reference a column by its exact name, quoting it for the analyzer."""
    return F.col("`" + name.replace("`", "``") + "`")


def has_columns(df: DataFrame, *names: str) -> bool:
    """True when every named column exists in ``df``."""
    present = set(df.columns)
    return all(n in present for n in names)


def require_columns(df: DataFrame, *names: str) -> None:
    """Raise a clear error when a column an operator needs is absent."""
    missing = [n for n in names if n not in df.columns]
    if missing:
        raise ValueError(f"missing column(s) {missing}; available: {df.columns}")


def data_type(df: DataFrame, name: str) -> T.DataType:
    return df.schema[name].dataType


def string_columns(df: DataFrame) -> list[str]:
    """Names of the columns typed as string, in schema order."""
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]


def replace_columns(df: DataFrame, exprs: dict[str, Column]) -> DataFrame:
    """Replace or append columns in one projection, keeping column order.

    Existing names keep their position; new names are appended in the order
    given. One ``select`` keeps the analyzed plan flat however many columns
    change.
    """
    if not exprs:
        return df
    out = []
    for name in df.columns:
        out.append(exprs[name].alias(name) if name in exprs else col(name))
    for name, expr in exprs.items():
        if name not in df.columns:
            out.append(expr.alias(name))
    return df.select(*out)
