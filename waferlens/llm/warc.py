"""Write WARC archives, make whole-file gzip archives seekable, and read records through their indexes.

An archive gzipped as a single stream is not splittable: one task must read it from the start. ``normalise_archives``
does this once, writing each record as its own gzip member and storing its offset in a sidecar index. Any number of
tasks can then read an archive in parallel, and filtering the index skips records without decompressing them.

Tasks stream one record at a time. They write to a hidden temporary file and rename it on completion, so a failed
attempt leaves no partial archive visible. Folders may be on any file system supported by both Hadoop and PyArrow.
"""

from __future__ import annotations

import gzip
import io
import json
import re
import uuid
import zlib
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    floor,
    lit,
    monotonically_increasing_id,
    sha2,
    unhex,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from waferlens.llm import warc_records
from waferlens.llm.batches import CHUNK_BYTES, sanitize_text
from waferlens.session import (
    Scratch,
    resolve_hadoop_path,
    ship_package,
    get_shuffle_partitions,
)
from waferlens.sources.folders import list_folder

ARCHIVE_SUFFIX = ".warc.gz"
INDEX_SUFFIX = ".index.jsonl"
INDEX_SCHEMA = "archive string, offset bigint, length bigint, record_type string, record_id string, url string"
REPORT_SCHEMA = (
    "source string, archive string, n_records bigint, n_bytes bigint, error string"
)
RECORD_SCHEMA = f"{INDEX_SCHEMA}, page_id bigint, refers_to_record string, payload binary, payload_digest string"

_FAST_COMPRESSION_LEVEL = 1
_GZIP_WBITS = 31
_SPLIT_BYTES = 8 << 20
_BUFFER_BYTES = 1 << 20


def write_archives(pages: DataFrame, folder: str, captured_at: datetime) -> int:
    """Write one WARC record per row (``page_id``, ``url``, ``html``) to a new folder and return the record count.

    Each partition becomes one archive, gzipped as a single stream. The payload is the UTF-8 html, or empty for null.
    Payloads are deduplicated: the page with the largest id is written as a response record and the others as revisit
    records. Null ids sort lowest, and rows tied for the largest id, such as duplicate rows, are all responses.

    A null url is written as ``about:blank``. Other columns are ignored. Empty input gives an empty folder.
    ``captured_at`` must be in UTC.
    """
    spark = pages.sparkSession
    ship_package(spark)
    target_uri = _create_folder(spark, folder)
    warc_date = f"{captured_at:%Y-%m-%dT%H:%M:%SZ}"

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            [value.as_py() for value in row]
            for batch in batches
            for row in zip(*batch.columns)
        )
        if (first_row := next(rows, None)) is None:
            return
        name = f"pages-{TaskContext.get().partitionId():06d}{ARCHIVE_SUFFIX}"
        n_written = 0
        with (
            _open_atomic_output(target_uri, name) as sink,
            gzip.GzipFile("", "wb", _FAST_COMPRESSION_LEVEL, sink, mtime=0) as stream,
        ):
            for row in chain([first_row], rows):
                stream.write(warc_records.build_page_record(*row, warc_date))
                n_written += 1
        yield pa.record_batch({"n": [n_written]})

    payloads_df = pages.select(
        "page_id",
        sanitize_text("url").alias("url"),
        coalesce("html", lit("")).cast("binary").alias("payload"),
    ).withColumn("digest", unhex(sha2("payload", 256)))
    with Scratch(spark) as scratch:
        canonical_df = payloads_df.groupBy("digest").agg(
            F.max("page_id").alias("holder"), count("*").alias("copies")
        )
        # Materialize so Spark knows the size: it broadcasts the table if it fits, and otherwise splits skewed digests.
        duplicates_df = scratch.materialize(
            canonical_df.where("copies > 1").drop("copies")
        )
        revisits = when(~col("holder").eqNullSafe(col("page_id")), col("holder")).alias(
            "revisits"
        )
        records_df = payloads_df.join(duplicates_df, "digest", "left").select(
            "page_id", "url", "payload", revisits
        )
        return (
            records_df.mapInArrow(write_partition, "n bigint")
            .agg(F.sum("n"))
            .first()[0]
            or 0
        )


def normalise_archives(
    spark: SparkSession, source_folder: str, folder: str, level: int = 6
) -> DataFrame:
    """Rewrite each ``*.warc.gz`` file into a new folder, with one gzip member per record and a sidecar index.

    Each archive is decompressed once by a single task, regardless of its member boundaries. Record bytes are
    unchanged. Returns one ``REPORT_SCHEMA`` row per archive. For a corrupt archive, the complete records before the
    corruption are kept and ``error`` describes the failure. An empty file gives an empty archive.
    """
    ship_package(spark)
    source_uri = _to_pyarrow_uri(spark, source_folder)
    target_uri = _create_folder(spark, folder)
    archives_df = list_folder(spark, source_folder).where(
        col("file_name").endswith(ARCHIVE_SUFFIX)
    )
    arrow_schema = to_arrow_schema(StructType.fromDDL(REPORT_SCHEMA))

    def normalise_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            reports = [
                _normalise(source_uri, name, target_uri, level)
                for name in batch["file_name"].to_pylist()
            ]
            yield pa.RecordBatch.from_pylist(reports, arrow_schema)

    with Scratch(spark) as scratch:
        tasks_df = scratch.materialize(
            archives_df.withColumn("task", monotonically_increasing_id().cast("int"))
        )
        partitioned_df = tasks_df.repartitionById(max(tasks_df.count(), 1), "task")
        return Scratch(spark).materialize(
            partitioned_df.mapInArrow(normalise_partition, REPORT_SCHEMA)
        )


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read the index of a normalised folder, returning one ``INDEX_SCHEMA`` row per record."""
    return spark.read.json(
        folder, INDEX_SCHEMA, mode="FAILFAST", pathGlobFilter=f"*{INDEX_SUFFIX}"
    )


def read_records(index_df: DataFrame, folder: str) -> DataFrame:
    """Read one ``RECORD_SCHEMA`` row for each row of a folder's index, which the caller may have filtered.

    ``payload`` and ``payload_digest`` reflect the bytes stored in the record itself. A revisit record has an empty
    payload, and its ``refers_to_record`` identifies the record that stores the content.
    """
    spark = index_df.sparkSession
    ship_package(spark)
    source_uri = _to_pyarrow_uri(spark, folder)
    arrow_schema = to_arrow_schema(StructType.fromDDL(RECORD_SCHEMA))

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for row in _fetch_records(
            source_uri, (entry for batch in batches for entry in batch.to_pylist())
        ):
            rows.append(row)
            buffered_bytes += row["length"] + len(row["payload"])
            if buffered_bytes >= CHUNK_BYTES:
                yield pa.RecordBatch.from_pylist(rows, arrow_schema)
                rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    entries_df = index_df.select(StructType.fromDDL(INDEX_SCHEMA).names)
    splits_df = entries_df.repartition(
        get_shuffle_partitions(spark), "archive", floor(col("offset") / _SPLIT_BYTES)
    )
    return splits_df.sortWithinPartitions("archive", "offset").mapInArrow(
        read_partition, RECORD_SCHEMA
    )


def _normalise(source_uri: str, source_name: str, target_uri: str, level: int) -> dict:
    file_system, path = fs.FileSystem.from_uri(source_uri)
    # The prefix stops Spark from skipping the index as a hidden file when the archive name starts with "_" or ".".
    name = f"seekable-{source_name}"
    report = {
        "source": source_name,
        "archive": name,
        "n_records": 0,
        "n_bytes": 0,
        "error": None,
    }
    with (
        file_system.open_input_stream(
            f"{path}/{source_name}", compression=None
        ) as source_file,
        _open_atomic_output(target_uri, name + INDEX_SUFFIX) as index_file,
        _open_atomic_output(target_uri, name) as archive_file,
    ):
        stream = gzip.GzipFile(mode="rb", fileobj=source_file)
        try:
            while record := warc_records.read_record(stream):
                member = zlib.compress(record.to_bytes(), level, _GZIP_WBITS)
                entry = {
                    "archive": name,
                    "offset": report["n_bytes"],
                    "length": len(member),
                    "record_type": record.field("WARC-Type"),
                    "record_id": record.field("WARC-Record-ID"),
                    "url": record.field("WARC-Target-URI"),
                }
                archive_file.write(member)
                index_file.write(json.dumps(entry).encode() + b"\n")
                report["n_records"] += 1
                report["n_bytes"] += len(member)
        except (
            warc_records.MalformedRecordError,
            gzip.BadGzipFile,
            EOFError,
            zlib.error,
        ) as exc:
            report["error"] = f"{type(exc).__name__}: {exc}"
    return report


def _fetch_records(folder: str, entries: Iterator[dict]) -> Iterator[dict]:
    file_system, path = fs.FileSystem.from_uri(folder)
    for name, archive_entries in groupby(entries, itemgetter("archive")):
        with io.BufferedReader(
            file_system.open_input_file(f"{path}/{name}"), _BUFFER_BYTES
        ) as archive_file:
            for entry in archive_entries:
                archive_file.seek(entry["offset"])
                decompressed = zlib.decompress(
                    archive_file.read(entry["length"]), _GZIP_WBITS
                )
                record = warc_records.read_record(io.BytesIO(decompressed))
                page_id, payload = (
                    record.field(warc_records.PAGE_ID_FIELD) or "",
                    record.payload(),
                )
                yield entry | {
                    "page_id": (
                        int(page_id) if page_id.removeprefix("-").isdecimal() else None
                    ),
                    "refers_to_record": record.field("WARC-Refers-To"),
                    "payload": payload,
                    "payload_digest": warc_records.payload_digest(payload),
                }


def _to_pyarrow_uri(spark: SparkSession, folder: str) -> str:
    """Convert a folder path to a PyArrow URI, mapping Hadoop's ``s3a`` scheme to ``s3``."""
    return re.sub(
        r"^s3a:", "s3:", resolve_hadoop_path(spark, folder)[1].toUri().toASCIIString()
    )


def _create_folder(spark: SparkSession, folder: str) -> str:
    file_system, path = resolve_hadoop_path(spark, folder)
    if file_system.exists(path):
        raise FileExistsError(
            f"Archives are written to a new folder, but {folder} exists"
        )
    file_system.mkdirs(path)
    return _to_pyarrow_uri(spark, folder)


@contextmanager
def _open_atomic_output(folder: str, name: str) -> Iterator[pa.NativeFile]:
    file_system, path = fs.FileSystem.from_uri(folder)
    temp_path = f"{path}/.{uuid.uuid4().hex}.unfinished"
    with file_system.open_output_stream(
        temp_path, compression=None, buffer_size=_BUFFER_BYTES
    ) as sink:
        yield sink
    file_system.move(temp_path, f"{path}/{name}")
