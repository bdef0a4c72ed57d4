"""Read, write and list individual files on the executors.

A folder is a path mounted on every node, or a URI supported by Arrow's file systems (HDFS, S3, GCS, Azure).
"""

from __future__ import annotations

import os
import uuid
from collections import deque
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from functools import partial, reduce
from itertools import batched

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, lit, make_valid_utf8, octet_length

from waferlens.functions.serials import image_file_name
from waferlens.operators.skew import repartition_by_key
from waferlens.schemas import IMAGE_FILES, LOG_FILES, SERIAL
from waferlens.session import Scratch, resolve_hadoop_path, ship_package

_MAX_NAME_BYTES = 255
_MAX_BUFFERED_FILES = 256
_IO_THREADS = 4
_ENTRIES_PER_BATCH = 10_000
# Paths stay binary until the final output, since file names may not be valid UTF-8. Folder paths end in a slash.
_ENTRY_SCHEMA = "path binary, size_bytes bigint, is_dir boolean"
_Entry = tuple[bytes, int | None, bool]


def is_file_name(name: Column) -> Column:
    """Return whether ``name`` is a single valid path component, which rules out path traversal."""
    valid_length = octet_length(name).between(1, _MAX_NAME_BYTES)
    return (
        name.isNotNull()
        & valid_length
        & ~name.isin(".", "..")
        & ~name.contains("/")
        & ~name.contains("\0")
    )


def write_files(
    files_df: DataFrame, folder: str, subfolder: Column | None = None
) -> None:
    """Write each row's ``content`` to a file named ``file_name``, inside ``subfolder`` if given.

    Rows with an invalid file or subfolder name are skipped.
    """
    uri = _resolve_uri(files_df.sparkSession, folder)
    hadoop_fs, path = resolve_hadoop_path(files_df.sparkSession, folder)
    hadoop_fs.mkdirs(path)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrow_fs, root = fs.FileSystem.from_uri(uri)
        for batch in batches:
            paths = [f"{root}/{path}" for path in batch.column("path").to_pylist()]
            for parent in {path.rpartition("/")[0] for path in paths} - {root}:
                arrow_fs.create_dir(parent)
            for path, content in zip(paths, batch.column("content")):
                # Use a temporary file so that a failed or duplicate task never leaves a partial file at the final path.
                temp_path = f"{root}/.{uuid.uuid4().hex}"
                with arrow_fs.open_output_stream(temp_path, compression=None) as stream:
                    stream.write(content.as_py() or b"")
                arrow_fs.move(temp_path, path)
            yield batch.select(["path"])

    path_parts = (
        [col("file_name")] if subfolder is None else [subfolder, col("file_name")]
    )
    valid_df = reduce(DataFrame.where, map(is_file_name, path_parts), files_df)
    output_df = valid_df.select(concat_ws("/", *path_parts).alias("path"), "content")
    output_df.mapInArrow(write_partition, "path string").write.format("noop").mode(
        "append"
    ).save()


def read_manifest_images(manifest_df: DataFrame, folder: str) -> DataFrame:
    """Read ``file_name`` and ``content`` for each existing ``<serial>.png`` in the manifest, including empty files.

    Files are opened by name, so the folder is never listed and may contain any number of files.
    """
    return read_files(
        manifest_df.select(image_file_name(SERIAL).alias("file_name")), folder
    )


def read_files(file_names_df: DataFrame, folder: str) -> DataFrame:
    """Read ``file_name`` and ``content`` for each distinct ``file_name`` that exists in the folder."""
    uri = _resolve_uri(file_names_df.sparkSession, folder)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        read_file = _make_file_reader(uri)
        with ThreadPoolExecutor(_IO_THREADS) as pool:
            for batch in batches:
                for offset in range(0, len(batch), _MAX_BUFFERED_FILES):
                    chunk = batch.slice(offset, _MAX_BUFFERED_FILES)
                    contents = pa.array(
                        pool.map(read_file, chunk.column("file_name").to_pylist()),
                        pa.binary(),
                    )
                    yield chunk.append_column("content", contents).drop_null()

    valid_names_df = (
        file_names_df.select("file_name")
        .filter(is_file_name(col("file_name")))
        .distinct()
    )
    return repartition_by_key(valid_names_df, "file_name").mapInArrow(
        read_partition, IMAGE_FILES
    )


def list_folder(spark: SparkSession, folder: str) -> DataFrame:
    """List each ``file_name`` directly in a folder, including the empty and hidden files that Spark's sources skip."""
    entries_df = _root(spark).mapInArrow(
        partial(_walk, uri=_resolve_uri(spark, folder), visits=1), _ENTRY_SCHEMA
    )
    return entries_df.filter("NOT is_dir").select(
        make_valid_utf8(col("path").cast("string")).alias("file_name")
    )


def list_tree(
    spark: SparkSession, folder: str, scratch: Scratch, visits: int = 32
) -> DataFrame:
    """Recursively list the relative ``path`` and ``size_bytes`` of every file, including hidden and empty files.

    The executors traverse the tree in rounds, and nothing is collected to the driver. The root's subfolders are
    distributed across tasks. Each task lists up to ``visits`` folders per assigned folder and returns the unvisited
    ones to be repartitioned for the next round. This balances skewed trees: a large subtree is split across tasks, and
    a single huge folder is streamed by one task while all tasks fetch its file sizes. Symlinks to folders are not
    followed. The result is materialized in ``scratch``.
    """
    uri, round_num = _resolve_uri(spark, folder), 0

    def fetch_sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        root = f"{fs.FileSystem.from_uri(uri)[1]}/".encode()
        paths = (path for batch in batches for path in batch.column("path").to_pylist())
        return _to_record_batches(
            (path, _get_file_size(root + path), False) for path in paths
        )

    with Scratch(spark) as staging_dir:
        pending_df = _root(spark)
        while not round_num or not pending_df.isEmpty():
            walk, location = partial(
                _walk, uri=uri, visits=visits if round_num else 1
            ), staging_dir.path(f"round={round_num}")
            (
                repartition_by_key(pending_df, "path") if round_num else pending_df
            ).mapInArrow(walk, _ENTRY_SCHEMA).write.parquet(location)
            pending_df, round_num = (
                spark.read.schema(_ENTRY_SCHEMA).parquet(location).filter("is_dir"),
                round_num + 1,
            )
        files_df = (
            spark.read.schema(_ENTRY_SCHEMA)
            .parquet(staging_dir.path(""))
            .filter("NOT is_dir")
            .drop("round")
        )
        fetched_sizes_df = repartition_by_key(
            files_df.filter("size_bytes IS NULL"), "path"
        ).mapInArrow(fetch_sizes, _ENTRY_SCHEMA)
        # Files deleted since they were listed have a null size and are dropped.
        listing_df = files_df.union(fetched_sizes_df).filter("size_bytes IS NOT NULL")
        return scratch.materialize(
            listing_df.selectExpr("make_valid_utf8(string(path)) AS path", "size_bytes")
        )


def read_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read ``file_name`` and ``content`` for every file directly in a folder."""
    return read_files(list_folder(spark, folder), folder)


def stat_paths(paths_df: DataFrame, file_system: str = "file:///") -> DataFrame:
    """Return ``path, size_bytes, is_dir`` for each distinct ``path`` that exists.

    Use this instead of a full listing when the file system is too large to walk. Folders and empty files are included.
    """
    uri = _resolve_uri(paths_df.sparkSession, file_system)

    def stat_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrow_fs, _ = fs.FileSystem.from_uri(uri)
        for batch in batches:
            entries = arrow_fs.get_file_info(batch.column("path").to_pylist())
            listing = batch.append_column(
                "size_bytes", pa.array([entry.size for entry in entries], pa.int64())
            )
            listing = listing.append_column(
                "is_dir", pa.array([not entry.is_file for entry in entries], pa.bool_())
            )
            yield listing.filter(
                pa.array(
                    [entry.type != fs.FileType.NotFound for entry in entries],
                    pa.bool_(),
                )
            )

    return repartition_by_key(
        paths_df.select("path").dropna().distinct(), "path"
    ).mapInArrow(stat_partition, LOG_FILES)


def _resolve_uri(spark: SparkSession, folder: str) -> str:
    """Resolve the folder as Spark would and return a URI that Arrow's file systems accept."""
    ship_package(spark)
    return (
        resolve_hadoop_path(spark, folder)[1]
        .toUri()
        .toASCIIString()
        .replace("s3a://", "s3://", 1)
    )


def _root(spark: SparkSession) -> DataFrame:
    return spark.range(1, numPartitions=1).select(lit(b"").alias("path"))


def _walk(
    batches: Iterator[pa.RecordBatch], uri: str, visits: int
) -> Iterator[pa.RecordBatch]:
    """Walk up to ``visits`` folders breadth-first from each ``path``, yielding files and any unvisited folders."""
    arrow_fs, root = fs.FileSystem.from_uri(uri)

    def walk_subtree(start_path: bytes) -> Iterator[_Entry]:
        queue = deque([start_path])
        remaining_visits = visits - 1
        while queue:
            folder = queue.popleft()
            for name, size, is_dir in _list_entries(
                arrow_fs, f"{root}/".encode() + folder
            ):
                if is_dir and remaining_visits:
                    queue.append(folder + name + b"/")
                    remaining_visits -= 1
                else:
                    yield folder + name + b"/" * is_dir, size, is_dir

    return _to_record_batches(
        entry
        for batch in batches
        for path in batch.column("path").to_pylist()
        for entry in walk_subtree(path)
    )


def _list_entries(arrow_fs: fs.FileSystem, folder: bytes) -> Iterator[_Entry]:
    """List a folder. Mounted folders are streamed without sizes; object stores return names and sizes in one call."""
    if isinstance(arrow_fs, fs.LocalFileSystem):
        with os.scandir(folder) as entries:
            for entry in entries:
                if (is_dir := entry.is_dir(follow_symlinks=False)) or entry.is_file():
                    yield entry.name, None, is_dir
    else:
        for entry in arrow_fs.get_file_info(
            fs.FileSelector(folder.decode().removesuffix("/"))
        ):
            yield entry.base_name.encode(), entry.size, not entry.is_file


def _to_record_batches(entries: Iterable[_Entry]) -> Iterator[pa.RecordBatch]:
    for chunk in batched(entries, _ENTRIES_PER_BATCH):
        columns = map(pa.array, zip(*chunk), (pa.binary(), pa.int64(), pa.bool_()))
        yield pa.record_batch(list(columns), ["path", "size_bytes", "is_dir"])


def _get_file_size(path: bytes) -> int | None:
    try:
        return os.path.getsize(path)
    except FileNotFoundError:
        return None


def _make_file_reader(uri: str) -> Callable[[str], bytes | None]:
    arrow_fs, root = fs.FileSystem.from_uri(uri)

    def read_file(name: str) -> bytes | None:
        if not arrow_fs.get_file_info(f"{root}/{name}").is_file:
            return None
        with arrow_fs.open_input_stream(f"{root}/{name}", compression=None) as stream:
            return stream.read()

    return read_file
