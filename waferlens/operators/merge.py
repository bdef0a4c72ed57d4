"""Upserts, updates and deletes. Each returns the new state of a table with unique, non-null keys.

Full outer joins are avoided so that Spark can broadcast small change sets without shuffling the target.
The changes are read several times, so they should be a scan or a materialized table.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    max_by,
    min_by,
    struct,
    when,
)
from pyspark.sql.types import StructType

from waferlens.operators.columns import replace_nan_with_null
from waferlens.operators.skew import lookup_join

INSERT = "INSERT"
UPDATE = "UPDATE"

_STORED_COLUMN = "_stored"


class MergeKeyError(ValueError):
    """Raised when the changes to merge have a null or duplicate key."""


def has_null_key(keys: Sequence[str]) -> Column:
    """Return a condition that is true when any key column is null."""
    return reduce(or_, [col(key).isNull() for key in keys])


def require_unique_keys(changes: DataFrame, keys: Sequence[str]) -> None:
    """Raise `MergeKeyError` unless every key is non-null and unique."""
    key_counts_df = changes.groupBy(*keys).agg(count("*").alias("occurrences"))
    invalid_key = (
        key_counts_df.filter(has_null_key(keys) | (col("occurrences") > 1))
        .orderBy(*keys)
        .first()
    )
    if invalid_key is not None:
        raise MergeKeyError(
            f"Cannot merge changes with a null or repeated key, such as {invalid_key.asDict()}"
        )


def collapse_changes(
    changes: DataFrame,
    keys: Sequence[str],
    sequence_col: str,
    insert_only: Collection[str] = (),
) -> DataFrame:
    """Collapse a change log to one row per key, equivalent to upserting the changes in ``sequence_col`` order.

    Insert-only columns take their value from the key's first row; other columns take their latest non-null, non-NaN
    value. Duplicate rows have no effect. This is a plain aggregation, so it also works on streaming DataFrames.
    """

    def aggregate_column(name: str) -> Column:
        if name in insert_only:
            return min_by(name, sequence_col)
        return max_by(name, when(col(name).isNotNull(), col(sequence_col)))

    value_cols = [name for name in changes.columns if name not in (*keys, sequence_col)]
    return (
        replace_nan_with_null(changes)
        .groupBy(*keys)
        .agg(*[aggregate_column(name).alias(name) for name in value_cols])
    )


def matching_rows(
    target: DataFrame, changes: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the target rows whose key appears in ``changes``, which should have few duplicates per key."""
    return target.join(changes.select(*keys), list(keys), "left_semi").select(
        *target.columns
    )


def new_rows(target: DataFrame, changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the changes (one per key) whose key is not in the target. Only the target's key columns are read."""
    existing_keys_df = matching_rows(target.select(*keys), changes, keys)
    return changes.join(existing_keys_df, list(keys), "left_anti").select(
        *changes.columns
    )


def tag_changes(
    target: DataFrame, changes: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add ``status``: ``UPDATE`` if the row's key exists in the target, else ``INSERT``. Duplicate keys are allowed."""
    existing_keys_df = matching_rows(
        target.select(*keys), changes.select(*keys).distinct(), keys
    )
    return lookup_join(
        changes, existing_keys_df.withColumn("status", lit(UPDATE)), keys
    ).fillna({"status": INSERT})


def split_changes(tagged_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the output of `tag_changes` into inserts and updates, dropping ``status``."""
    return tuple(
        tagged_df.filter(col("status") == status).drop("status")
        for status in (INSERT, UPDATE)
    )


def update(
    target: DataFrame,
    changes: DataFrame,
    keys: Sequence[str],
    keep: Collection[str] = (),
) -> DataFrame:
    """Update matching target rows from the changes (one per key) without inserting new rows.

    Null and NaN never overwrite existing values. Columns listed in ``keep`` or missing from the changes are unchanged.
    """
    return _apply_updates(target, _align_to_target_schema(changes, target), keys, keep)


def upsert(
    target: DataFrame,
    changes: DataFrame,
    keys: Sequence[str],
    insert_only: Collection[str] = (),
) -> DataFrame:
    """Apply `update` to existing keys, preserving their ``insert_only`` columns, and insert new keys.

    The changes must have one row per key; see `collapse_changes` and `require_unique_keys`.
    """
    changes = _align_to_target_schema(changes, target)
    updated_df = _apply_updates(target, changes, keys, insert_only)
    return updated_df.unionByName(
        new_rows(target, changes, keys), allowMissingColumns=True
    )


def get_upserted_rows(
    target: DataFrame,
    changes: DataFrame,
    keys: Sequence[str],
    insert_only: Collection[str] = (),
) -> DataFrame:
    """Return the result of `upsert` for the changed keys only. The target is scanned once."""
    changes, existing_row = _align_to_target_schema(changes, target), col(
        _STORED_COLUMN
    )
    existing_df = matching_rows(target, changes, keys).select(
        *keys, struct(*target.columns).alias(_STORED_COLUMN)
    )

    def merge_column(name: str) -> Column:
        if name not in changes.columns:
            return existing_row[name]
        if name in insert_only:
            return when(existing_row.isNull(), col(name)).otherwise(existing_row[name])
        return coalesce(name, existing_row[name])

    return changes.join(existing_df, list(keys), "left").select(
        *[merge_column(name).alias(name) for name in target.columns]
    )


def update_where(
    target: DataFrame, condition: Column, values: Mapping[str, object]
) -> DataFrame:
    """Set columns to constants, nulls or expressions over the original row where ``condition`` is true."""
    dtypes = dict(target.dtypes)
    return target.withColumns(
        {
            name: when(condition, lit(value).cast(dtypes[name])).otherwise(col(name))
            for name, value in values.items()
        }
    )


def delete_keys(
    target: DataFrame, deletes_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Delete the rows whose key is in ``deletes_df``. Null, duplicate and unmatched keys have no additional effect."""
    return target.join(
        deletes_df.select(*keys).distinct(), list(keys), "left_anti"
    ).select(*target.columns)


def delete_where(target: DataFrame, condition: Column) -> DataFrame:
    """Delete the rows where ``condition`` is true. As in SQL, rows where it is null are kept."""
    return target.filter(~condition | condition.isNull())


def _apply_updates(
    df: DataFrame, changes: DataFrame, keys: Sequence[str], keep: Collection[str]
) -> DataFrame:
    aliases = {
        name: f"_new_{name}" for name in changes.columns if name not in (*keys, *keep)
    }
    joined_df = df.join(
        changes.select(*keys, *aliases).withColumnsRenamed(aliases), list(keys), "left"
    )
    return joined_df.withColumns(
        {name: coalesce(alias, name) for name, alias in aliases.items()}
    ).select(*df.columns)


def _align_to_target_schema(changes: DataFrame, target: DataFrame) -> DataFrame:
    """Replace NaN with null in the changes and match each column's name casing and type to the target schema."""
    target_fields = {field.name.lower(): field for field in target.schema}
    unknown_cols = [
        name for name in changes.columns if name.lower() not in target_fields
    ]
    if unknown_cols:
        raise ValueError(f"The target has no columns {unknown_cols}")
    return replace_nan_with_null(changes).to(
        StructType(
            [target_fields[name.lower()] for name in changes.columns]
        ).toNullable()
    )
