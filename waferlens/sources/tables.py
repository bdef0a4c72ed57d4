"""Parquet tables: the standard inputs, and the versioned and append-only tables that jobs write.

Files are never overwritten or deleted. Every write goes to a new subdirectory, which becomes visible to readers only
once it is committed. A job can therefore read the table it is rewriting, and a failed job leaves the table unchanged.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import asdict, dataclass
from typing import Protocol

import pyarrow as pa
from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    collect_list,
    count,
    expr,
    log2,
    pmod,
    sort_array,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from waferlens import schemas
from waferlens.operators import merge
from waferlens.session import resolve_hadoop_path, estimate_size_bytes_or_zero

# The two partition columns in a table's directory names.
VERSION_COL = "table_version"
BUCKET_COL = "key_bucket"

_SUCCESS_MARKER_KEY = "mapreduce.fileoutputcommitter.marksuccessfuljobs"
_LAYOUT_FILE = "_layout.json"
_BUCKET_BYTES = 1 << 30


class KeyedTable(Protocol):
    """Interface for a merge target, backed by either Parquet or a database."""

    def read(self) -> DataFrame: ...

    def matching(self, keys: DataFrame) -> DataFrame: ...

    def upsert(
        self, changes_df: DataFrame, insert_only: Collection[str] = ()
    ) -> None: ...

    def put(self, df: DataFrame) -> None: ...


class OverwriteTable(Protocol):
    """Interface for a table that is overwritten on each run."""

    def replace(self, df: DataFrame) -> None: ...


class Log(Protocol):
    """Interface for a table that jobs only append to."""

    def read(self) -> DataFrame: ...

    def is_written(self) -> bool: ...

    def append(self, df: DataFrame) -> None: ...


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the standard table ``<data_dir>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(schemas.SCHEMAS_BY_TABLE[name]).parquet(
        f"{data_dir}/{name}.parquet"
    )


def create_small_df(
    spark: SparkSession, rows: Sequence[Mapping], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from a few local rows, with one Arrow batch per row since a row may hold a large tensor."""
    arrow_schema = to_arrow_schema(to_nullable_schema(schema))
    arrow_tables = [pa.Table.from_pylist([row], arrow_schema) for row in rows] or [
        arrow_schema.empty_table()
    ]
    return spark.createDataFrame(
        pa.concat_tables(arrow_tables), to_nullable_schema(schema)
    )


def to_nullable_schema(schema: StructType | str) -> StructType:
    """Return the schema with every column nullable, since any file may contain nulls."""
    return (
        StructType.fromDDL(schema) if isinstance(schema, str) else schema.toNullable()
    )


def writer_with_success_marker(df: DataFrame) -> DataFrameWriter:
    """Return a writer that creates a ``_SUCCESS`` marker even on clusters where it is disabled."""
    return df.write.option(_SUCCESS_MARKER_KEY, "true")


def writer_without_success_marker(df: DataFrame) -> DataFrameWriter:
    """Return a writer that omits the ``_SUCCESS`` marker, so only `Versions.finish` commits the version."""
    return df.write.option(_SUCCESS_MARKER_KEY, "false")


def default_bucket_count(df: DataFrame) -> int:
    """Return the bucket count: one per core or one per gigabyte, whichever is greater."""
    return max(
        estimate_size_bytes_or_zero(df) // _BUCKET_BYTES,
        df.sparkSession.sparkContext.defaultParallelism,
    )


class Versions:
    """Manages the numbered version directories under a location, one per write."""

    def __init__(self, spark: SparkSession, location: str):
        self._spark = spark
        self._location = location.rstrip("/")

    def complete(self) -> list[str]:
        """Return the committed version directories, oldest first."""
        return (
            _list_committed_folders(self._spark, self._location, "*")
            if self._numbers()
            else []
        )

    def next(self) -> str:
        """Return a new version path that sorts after all existing ones, committed or not."""
        return f"{self._location}/{VERSION_COL}={max(self._numbers(), default=-1) + 1:010d}"

    def finish(self, version_dir: str, layout: Mapping | None = None) -> None:
        """Commit a version by writing its layout metadata, if any, followed by the ``_SUCCESS`` marker."""
        files = {_LAYOUT_FILE: json.dumps(layout)} if layout else {}
        for name, text in (files | {"_SUCCESS": ""}).items():
            file_system, path = resolve_hadoop_path(
                self._spark, f"{version_dir}/{name}"
            )
            stream = file_system.create(path)
            stream.write(text.encode())
            stream.close()

    def layout(self, version_dir: str) -> dict | None:
        """Return the layout metadata written by `finish`, or None if there is none."""
        file_system, path = resolve_hadoop_path(
            self._spark, f"{version_dir}/{_LAYOUT_FILE}"
        )
        if not file_system.exists(path):
            return None
        stream = file_system.open(path)
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    def _numbers(self) -> list[int]:
        names = [
            path.rsplit("/", 1)[1]
            for path in _glob(self._spark, self._location, "[!_.]*")
        ]
        unexpected_names = [
            name for name in names if not re.fullmatch(rf"{VERSION_COL}=\d+", name)
        ]
        if unexpected_names:
            raise ValueError(
                f"{self._location} holds {unexpected_names[0]}, so it is not a folder of versions"
            )
        return [_parse_partition_value(name) for name in names]


@dataclass(frozen=True)
class Partitioning:
    """Hash-partitions a keyed table into ``buckets`` on ``by``, a SQL expression over the key columns.

    The expression should group rows that change together, so that a merge touches few buckets. Allow about one bucket
    per gigabyte.
    """

    by: str
    buckets: int

    @classmethod
    def usual(cls, keys: Sequence[str], buckets: int) -> Partitioning:
        """Return the default: by lot for head tables, otherwise by the first key (e.g. a measurement's test group)."""
        is_serial = keys[0] in (schemas.SERIAL, *schemas.RESULT_KEY)
        return cls(
            f"substring(`{keys[0]}`, 2, 5)" if is_serial else f"`{keys[0]}`", buckets
        )

    def balanced(self, df: DataFrame, keys: Sequence[str]) -> Partitioning:
        """Return this partitioning with skewed lots or groups salted.

        A group that would fill more than two buckets of ``df`` is split into parts of about one bucket each. Otherwise
        a change to one drive in the main test group would rewrite that whole group. The salt is a hash of the first
        two key columns, so a drive's rows stay co-located. There are fewer skewed groups than buckets, and only their
        hashes are collected.
        """
        group_hash_sql = f"xxhash64(string({self.by}))"
        row_count = max(df.count(), 1)
        buckets_filled = count("*") * float(self.buckets) / row_count
        skewed_df = (
            df.groupBy(expr(group_hash_sql).alias("group"))
            .agg(buckets_filled.alias("filled"))
            .where("filled > 2")
        )
        hashes_by_size = (
            skewed_df.groupBy(ceil(log2("filled")))
            .agg(sort_array(collect_list("group")))
            .collect()
        )
        if not hashes_by_size:
            return self
        cases = [
            f"WHEN {group_hash_sql} IN ({', '.join(map(str, hashes))}) THEN {2**log2_size}"
            for log2_size, hashes in sorted(hashes_by_size)
        ]
        salt_keys_sql = ", ".join(f"string(`{key}`)" for key in keys[:2])
        salt_sql = f"pmod(xxhash64({salt_keys_sql}), CASE {' '.join(cases)} END)"
        return Partitioning(
            f"concat_ws('/', string({self.by}), string({salt_sql}))", self.buckets
        )

    def bucket(self) -> Column:
        """Return the column expression for a row's bucket ID."""
        return pmod(F.hash(expr(self.by).cast("string")), self.buckets).alias(
            BUCKET_COL
        )


class ParquetTable:
    """A versioned, single-writer table that supports overwrites and merges.

    ``initial`` supplies the contents until the first write, which bootstraps it from an existing table. If no
    ``schema`` is given, the existing schema is used.

    A table with ``keys`` is plain Parquet, partitioned by key bucket. A merge reads and rewrites only the partitions
    containing its keys, and readers take each partition from the latest version that has it. ``partitioning`` applies
    on every full overwrite. If it is omitted, an existing table keeps its partitioning and a new table gets the
    default: one bucket per core or per gigabyte of ``initial``, whichever is greater. At one gigabyte or more, skewed
    groups are also salted with `Partitioning.balanced`.

    Changes are evaluated twice, to find their partitions and then to merge them, so they must be deterministic.
    Materialize changes from a live source first, for example with `session.Scratch.materialize`.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: StructType | str | None = None,
        keys: Sequence[str] = (),
        initial: DataFrame | None = None,
        partitioning: Partitioning | None = None,
    ):
        self.keys = list(keys)
        self._spark = spark
        self._location = location.rstrip("/")
        self._versions = Versions(spark, location)
        self._initial = initial
        self._partitioning = partitioning
        self._schema = to_nullable_schema(schema or self._found_schema())

    def read(self) -> DataFrame:
        """Return a snapshot of the table. Later writes do not affect the DataFrame."""
        return self._scan().drop(BUCKET_COL)

    def matching(self, keys: DataFrame) -> DataFrame:
        """Return the rows matching ``keys``, reading only their partitions. A row may appear up to a few times."""
        return merge.matching_rows(self._partitions_of(keys), keys, self.keys)

    def is_written(self) -> bool:
        """Return whether any write has been committed."""
        return bool(self._versions.complete())

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table's contents with ``df``."""
        if self.keys:
            partitioning = (
                self._partitioning
                or self._stored_partitioning()
                or self._usual_partitioning()
            )
            self._write_partitions(df, partitioning, replaced=self._partition_folders())
        else:
            writer_with_success_marker(df.to(self._schema)).parquet(
                self._versions.next()
            )

    def upsert(self, changes_df: DataFrame, insert_only: Collection[str] = ()) -> None:
        """Apply `merge.upsert`. Null and duplicate keys are rejected before anything is written."""
        merge.require_unique_keys(changes_df, self.keys)
        self._rewrite(
            merge.upsert(
                self._partitions_of(changes_df), changes_df, self.keys, insert_only
            )
        )

    def update(self, changes_df: DataFrame, keep: Collection[str] = ()) -> None:
        """Apply `merge.update`. Null and duplicate keys are rejected before anything is written."""
        merge.require_unique_keys(changes_df, self.keys)
        self._rewrite(
            merge.update(self._partitions_of(changes_df), changes_df, self.keys, keep)
        )

    def delete(self, keys: DataFrame) -> None:
        """Apply `merge.delete_keys`."""
        self._rewrite(
            merge.delete_keys(self._partitions_of(keys), keys, self.keys), removed=keys
        )

    def update_where(self, condition: Column, values: Mapping[str, object]) -> None:
        """Apply `merge.update_where` to the partitions with matching rows. Key columns cannot be updated."""
        if not self.keys or {name.lower() for name in values} & {
            key.lower() for key in self.keys
        }:
            raise ValueError(
                "An update needs to know the table's keys, and must leave them as they are"
            )
        self._change_where(
            condition, lambda df: merge.update_where(df, condition, values)
        )

    def delete_where(self, condition: Column) -> None:
        """Apply `merge.delete_where` to the partitions with matching rows."""
        self._change_where(condition, lambda df: merge.delete_where(df, condition))

    def put(self, df: DataFrame, removed: DataFrame | None = None) -> None:
        """Insert or replace whole rows, nulls included, and delete the keys in ``removed``. Keys must be unique."""
        df = df.to(self._schema)
        keys = (
            df.select(*self.keys)
            if removed is None
            else df.select(*self.keys).union(self._typed_keys(removed))
        )
        unchanged_df = self._partitions_of(keys).join(keys, self.keys, "left_anti")
        self._rewrite(unchanged_df.unionByName(df), removed)

    def superseded(self) -> list[str]:
        """List the versions and partitions that new readers no longer need, for the site's retention job to expire."""
        versions = self._versions.complete()
        active_partitions = set(self._partition_folders().values())
        active_versions = {path.rpartition("/")[0] for path in active_partitions} | set(
            versions[-1:]
        )
        partitions = [
            path
            for version in sorted(active_versions)
            for path in _glob(self._spark, version, f"{BUCKET_COL}=*")
        ]
        return [
            path
            for path in (*versions, *partitions)
            if path not in active_versions | active_partitions
        ]

    def _found_schema(self) -> StructType:
        versions = self._versions.complete()
        if versions:
            layout = self._versions.layout(versions[-1])
            return (
                StructType.fromJson(layout["schema"])
                if layout
                else self._spark.read.parquet(versions[-1]).schema
            )
        if self._initial is None:
            raise FileNotFoundError(
                f"There is no table at {self._location}, and no schema was given for a new one"
            )
        return self._initial.schema

    def _usual_partitioning(self) -> Partitioning:
        if self._initial is None:
            return Partitioning.usual(
                self.keys, self._spark.sparkContext.defaultParallelism
            )
        default = Partitioning.usual(self.keys, default_bucket_count(self._initial))
        return (
            default
            if estimate_size_bytes_or_zero(self._initial) < _BUCKET_BYTES
            else default.balanced(self._initial, self.keys)
        )

    def _stored_partitioning(self) -> Partitioning | None:
        versions = self._versions.complete()
        layout = self._versions.layout(versions[-1]) if versions else None
        return Partitioning(layout["by"], layout["buckets"]) if layout else None

    def _partition_folders(self) -> dict[int, str]:
        """Map each bucket to its latest committed partition directory."""
        committed_versions = set(self._versions.complete())
        paths = _glob(self._spark, self._location, f"*/{BUCKET_COL}=*")
        return {
            _parse_partition_value(path): path
            for path in paths
            if path.rpartition("/")[0] in committed_versions
        }

    def _scan(self) -> DataFrame:
        """Read the current rows, including the bucket column if the table is partitioned."""
        if self._stored_partitioning():
            schema = (
                StructType([*self._schema])
                .add(VERSION_COL, "string")
                .add(BUCKET_COL, "integer")
            )
            reader = self._spark.read.schema(schema).option("basePath", self._location)
            return reader.parquet(*self._partition_folders().values()).drop(VERSION_COL)
        if versions := self._versions.complete():
            return self._spark.read.schema(self._schema).parquet(versions[-1])
        return (
            create_small_df(self._spark, [], self._schema)
            if self._initial is None
            else self._initial.to(self._schema)
        )

    def _typed_keys(self, df: DataFrame) -> DataFrame:
        return df.select(
            *[col(key).cast(self._schema[key].dataType).alias(key) for key in self.keys]
        )

    def _buckets_of(self, keys: DataFrame, partitioning: Partitioning) -> DataFrame:
        # Dynamic partition pruning requires a filter on the other side of the join, even one that is always true.
        return (
            self._typed_keys(keys)
            .groupBy(partitioning.bucket())
            .count()
            .where("count > 0")
            .select(BUCKET_COL)
        )

    def _partitions_of(self, keys: DataFrame) -> DataFrame:
        """Return all rows in the partitions that ``keys`` map to. Dynamic partition pruning skips the other files."""
        partitioning = self._stored_partitioning()
        if not partitioning:
            return self._scan()
        return (
            self._scan()
            .join(
                broadcast(self._buckets_of(keys, partitioning)), BUCKET_COL, "left_semi"
            )
            .drop(BUCKET_COL)
        )

    def _rewrite(self, updated_df: DataFrame, removed: DataFrame | None = None) -> None:
        """Write the updated contents of the partitions returned by `_partitions_of`."""
        partitioning = self._stored_partitioning()
        if not partitioning:
            self.replace(updated_df)
            return
        buckets_with_deletes = (
            []
            if removed is None
            else [
                bucket
                for (bucket,) in self._buckets_of(removed, partitioning).collect()
            ]
        )
        self._write_partitions(updated_df, partitioning, replaced=buckets_with_deletes)

    def _change_where(
        self, condition: Column, transform: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Apply ``transform`` to the partitions with rows matching ``condition``.

        Finding them reads only the condition's columns, and Parquet statistics may allow skipping even those.
        """
        partitioning = self._stored_partitioning()
        df = self._scan()
        if not partitioning:
            self.replace(transform(df))
        elif matched_buckets := [
            bucket
            for (bucket,) in df.where(condition).select(BUCKET_COL).distinct().collect()
        ]:
            self._write_partitions(
                transform(
                    df.where(col(BUCKET_COL).isin(matched_buckets)).drop(BUCKET_COL)
                ),
                partitioning,
                matched_buckets,
            )

    def _write_partitions(
        self, df: DataFrame, partitioning: Partitioning, replaced: Collection[int]
    ) -> None:
        """Write a new version. A ``replaced`` bucket with no rows left gets an empty directory to mask older data."""
        version_dir = self._versions.next()
        # Unlike repartition, the rebalance hint splits a skewed bucket across several tasks and files.
        rebalanced_df = (
            df.to(self._schema)
            .select("*", partitioning.bucket())
            .hint("rebalance", BUCKET_COL)
        )
        writer_without_success_marker(rebalanced_df).partitionBy(BUCKET_COL).parquet(
            version_dir
        )
        for bucket in set(replaced) - set(
            map(
                _parse_partition_value,
                _glob(self._spark, version_dir, f"{BUCKET_COL}=*"),
            )
        ):
            file_system, path = resolve_hadoop_path(
                self._spark, f"{version_dir}/{BUCKET_COL}={bucket}"
            )
            file_system.mkdirs(path)
        self._versions.finish(
            version_dir, asdict(partitioning) | {"schema": self._schema.jsonValue()}
        )


class ParquetLog:
    """An append-only table that supports concurrent writers, such as the error log."""

    def __init__(self, spark: SparkSession, location: str, schema: StructType | str):
        self._spark = spark
        self._location = location.rstrip("/")
        self._schema = to_nullable_schema(schema)

    def read(self) -> DataFrame:
        """Return the rows of all committed appends."""
        paths = _list_committed_folders(self._spark, self._location, "*")
        if not paths:
            return create_small_df(self._spark, [], self._schema)
        return self._spark.read.schema(self._schema).parquet(*paths)

    def is_written(self) -> bool:
        """Return whether any append has been committed."""
        return bool(_list_committed_folders(self._spark, self._location, "*"))

    def append(self, df: DataFrame, once_as: str | None = None) -> None:
        """Append ``df``. ``once_as`` is an idempotency key: later appends with the same key are skipped."""
        if once_as and _list_committed_folders(
            self._spark, self._location, f"{once_as}.*"
        ):
            return
        writer_with_success_marker(df.to(self._schema)).parquet(
            f"{self._location}/{once_as or 'rows'}.{uuid.uuid4().hex}"
        )


def _parse_partition_value(partition_folder: str) -> int:
    return int(partition_folder.rpartition("=")[2])


def _list_committed_folders(
    spark: SparkSession, location: str, pattern: str
) -> list[str]:
    return [
        marker.removesuffix("/_SUCCESS")
        for marker in _glob(spark, location, f"{pattern}/_SUCCESS")
    ]


def _glob(spark: SparkSession, location: str, pattern: str) -> list[str]:
    escaped_location = re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", location)
    file_system, path = resolve_hadoop_path(spark, f"{escaped_location}/{pattern}")
    return sorted(
        status.getPath().toString() for status in file_system.globStatus(path) or []
    )
