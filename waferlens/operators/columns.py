"""Transformations applied across all columns of a DataFrame."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from waferlens.functions.values import nan_to_null


def normalize_column_names(
    df: DataFrame, renames: Mapping[str, str] | None = None
) -> DataFrame:
    """Lowercase the column names, then apply ``renames``, matching its keys case-insensitively."""
    renames = {old.lower(): new for old, new in (renames or {}).items()}
    return df.toDF(*[renames.get(name.lower(), name.lower()) for name in df.columns])


def replace_nan_with_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in every floating-point column."""
    return df.withColumns(
        {
            name: nan_to_null(name)
            for name, dtype in df.dtypes
            if dtype in ("float", "double")
        }
    )


def as_text(df: DataFrame) -> DataFrame:
    """Cast every column to string. Null and NaN become null, never a literal such as ``None``."""
    return replace_nan_with_null(df).select(
        *[col(name).cast("string") for name in df.columns]
    )
