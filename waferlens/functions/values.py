"""Column predicates and conversions for string and numeric values."""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    create_map,
    floor,
    format_string,
    isnan,
    lit,
    log10,
    octet_length,
    raise_error,
    rint,
    sha2,
    try_element_at,
    when,
)


def as_column(column: Column | str) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return col(column) if isinstance(column, str) else column


def is_non_empty(column: Column | str) -> Column:
    """Check that a string is neither null nor ``''``. Whitespace counts as non-empty. Never returns null."""
    return as_column(column).isNotNull() & (octet_length(column) > 0)


def nan_to_null(column: Column | str) -> Column:
    """Replace NaN with null, since Spark sorts NaN above every number."""
    return when(~isnan(column), as_column(column))


def is_finite(column: Column | str) -> Column:
    """Check that a value is not null, NaN or infinite. Never returns null."""
    return as_column(column).isNotNull() & (F.abs(column) < math.inf)


def round_to_significant_digits(column: Column | str, digits: int) -> Column:
    """Round half to even to ``digits`` significant digits. NaN is preserved; zero, negatives and infinities become null."""
    if digits < 1:
        raise ValueError(f"digits must be at least 1, not {digits}")
    column = as_column(column).cast("double")
    decimals = digits - 1 - floor(log10(column))
    # Negative powers of ten are inexact in binary, so scale by a positive power and swap the multiply and divide instead.
    scale = F.pow(lit(10.0), F.abs(decimals))
    rounded = when(decimals >= 0, rint(column * scale) / scale).otherwise(
        rint(column / scale) * scale
    )
    return when(isnan(column), column).when(is_finite(column) & (column > 0), rounded)


def digest_columns(content: Column | str) -> list[Column]:
    """Return the size (``n_bytes``) and checksum (``body_sha256``) columns used to compare file contents."""
    return [
        octet_length(content).cast("bigint").alias("n_bytes"),
        sha2(content, 256).alias("body_sha256"),
    ]


def map_lookup(
    key: Column | str, mapping: Mapping[str, object], strict: bool = False
) -> Column:
    """Look up ``key`` in a small literal map. A null or unknown key returns null, or fails the query if ``strict``."""
    key = as_column(key)
    map_col = create_map(*[lit(item) for entry in mapping.items() for item in entry])
    value = try_element_at(map_col, key) if mapping else lit(None)
    return (
        coalesce(value, raise_error(format_string("Unknown code: '%s'", key)))
        if strict
        else value
    )
