"""Image tables laid out so that image bytes are written once and never shuffled again."""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when
from pyspark.sql.types import StructType

from waferlens.functions.formats import PNG, picture_format
from waferlens.functions.serials import image_file_name
from waferlens.functions.status import BAD_IMAGE, OK, is_ok
from waferlens.operators.merge import update_where
from waferlens.operators.picking import BUCKETS
from waferlens.operators.pictures import verified
from waferlens.schemas import IMAGE_URL, SERIAL
from waferlens.session import (
    Scratch,
    estimate_size_bytes_or_zero,
    get_shuffle_partitions,
)
from waferlens.sources import folders
from waferlens.sources.image_source import decode_in_jvm
from waferlens.sources.tables import (
    VERSION_COL,
    Versions,
    writer_without_success_marker,
)

_BUCKET_BYTES = 256 << 20
_UNDECIDED_STATUS = "undecided"


class BucketedImageStore:
    """An append-only image table bucketed by ``key``: a file name, or the URL of a mirrored download.

    Images are shuffled once, on insert. `operators.picking` can then join them to a key list of any size by shuffling
    only the list. The first batch determines the schema, the key and the number of ``buckets``, which defaults to one
    per 256 MB and at least the number of shuffle partitions. The layout metadata is stored with the data, so any
    session can register the table in its own catalog.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        key: str = "file_name",
        buckets: int | None = None,
    ):
        self._spark = spark
        self._versions = Versions(spark, location)
        self._key = key
        self._buckets = buckets

    def is_written(self) -> bool:
        """Return whether any batch has been committed."""
        return bool(self._versions.complete())

    def add(self, df: DataFrame) -> None:
        """Insert one row per non-null key that is not already stored, which makes the write idempotent."""
        versions = self._versions.complete()
        layout = (
            self._versions.layout(versions[-1]) if versions else self._first_layout(df)
        )
        key, buckets = layout["key"], layout["buckets"]
        new_df = (
            df.to(StructType.fromJson(layout["schema"]))
            .dropna(subset=key)
            .repartition(buckets, key)
        )
        new_df = new_df.dropDuplicates([key])
        if versions:
            new_df = new_df.join(
                self.read().select(key).hint("shuffle_hash"), key, "left_anti"
            )
        version_dir = self._versions.next()
        table_name = f"waferlens_{uuid.uuid4().hex}"
        writer_without_success_marker(new_df).bucketBy(buckets, key).saveAsTable(
            table_name, format="parquet", path=version_dir
        )
        # The table is external, so dropping it removes only the catalog entry.
        self._spark.sql(f"DROP TABLE {table_name}")
        self._versions.finish(version_dir, layout)

    def add_folder(self, folder: str) -> None:
        """Ingest a folder's files with `add`, skipping already stored files without opening them."""
        file_names_df = folders.list_folder(self._spark, folder)
        if self.is_written():
            file_names_df = file_names_df.join(
                self.read().select("file_name"), "file_name", "left_anti"
            )
        self.add(folders.read_files(file_names_df, folder))

    def read(self) -> DataFrame:
        """Return a snapshot of all committed images. Later writes do not affect the DataFrame."""
        versions = self._versions.complete()
        if not versions:
            raise FileNotFoundError("No pictures have been added to the store")
        layout = self._versions.layout(versions[-1])
        location = versions[-1].rpartition("/")[0]
        key = layout["key"]
        buckets = layout["buckets"]
        columns_ddl = StructType.fromJson(layout["schema"]).toDDL()
        table_name = f"waferlens_{hashlib.sha256(f'{location} {layout}'.encode()).hexdigest()[:32]}"
        version_ids = [version_dir.rpartition("=")[2] for version_dir in versions]
        self._spark.sql(
            f"CREATE TABLE IF NOT EXISTS {table_name} ({columns_ddl}, {VERSION_COL} string) USING parquet PARTITIONED BY ({VERSION_COL}) "
            f"CLUSTERED BY (`{key}`) INTO {buckets} BUCKETS LOCATION :location",
            args={"location": location},
        )
        partition_specs = " ".join(
            f"PARTITION ({VERSION_COL} = '{version_id}')" for version_id in version_ids
        )
        self._spark.sql(f"ALTER TABLE {table_name} ADD IF NOT EXISTS {partition_specs}")
        committed_df = (
            self._spark.table(table_name)
            .filter(col(VERSION_COL).isin(version_ids))
            .drop(VERSION_COL)
        )
        return committed_df.withMetadata(key, {BUCKETS: buckets})

    def _first_layout(self, df: DataFrame) -> dict:
        max_buckets = int(
            self._spark.conf.get("spark.sql.sources.bucketing.maxBuckets")
        )
        buckets = self._buckets or min(
            max(
                estimate_size_bytes_or_zero(df) // _BUCKET_BYTES,
                get_shuffle_partitions(self._spark),
            ),
            max_buckets,
        )
        return {
            "key": self._key,
            "buckets": buckets,
            "schema": df.schema.toNullable().jsonValue(),
        }


class StagedImageStore:
    """Downloads from the latest staging run, partitioned by status so images and failures can be read separately."""

    _COLUMNS = f"{SERIAL} string, {IMAGE_URL} string, content binary, cause string, http_status int, detail string"

    def __init__(self, spark: SparkSession, location: str):
        self._spark = spark
        self._versions = Versions(spark, location)
        self._schema = StructType.fromDDL(self._COLUMNS).add("status", "string")

    def replace(self, outcomes_df: DataFrame) -> None:
        """Store each head's download with its status from `pictures.verified`, dropping the content of failures.

        That operator supports only PNG. Other formats are staged as undecided, validated with Spark's decoder, and
        written a second time.
        """
        version_dir = self._versions.next()
        status = when(picture_format("content") != PNG, _UNDECIDED_STATUS).otherwise(
            col("status")
        )
        self._write(outcomes_df.withColumn("status", status), version_dir)
        undecided_df = self._outcomes(version_dir).filter(
            col("status") == _UNDECIDED_STATUS
        )
        if not undecided_df.isEmpty():
            with Scratch(self._spark) as scratch:
                checked_df = decode_in_jvm(undecided_df, verified, scratch).withColumn(
                    "status", lit(BAD_IMAGE)
                )
                self._write(
                    update_where(
                        checked_df, col("decoded"), {"status": OK, "cause": None}
                    ),
                    version_dir,
                )
        self._versions.finish(version_dir)

    def read(self) -> DataFrame:
        """Return the ``file_name`` and ``content`` of the valid images."""
        valid_df = self._outcomes(self._versions.complete()[-1]).filter(is_ok())
        return valid_df.select(image_file_name(SERIAL).alias("file_name"), "content")

    def outcomes(self) -> DataFrame:
        """Return the serial, URL and ``status`` of every download, with the cause of any failure."""
        return (
            self._outcomes(self._versions.complete()[-1])
            .filter(col("status") != _UNDECIDED_STATUS)
            .drop("content")
        )

    def _write(self, outcomes_df: DataFrame, version_dir: str) -> None:
        output_df = outcomes_df.withColumn(
            "content", when(col("status").isin(OK, _UNDECIDED_STATUS), col("content"))
        )
        writer_without_success_marker(output_df.to(self._schema)).mode(
            "append"
        ).partitionBy("status").parquet(version_dir)

    def _outcomes(self, version_dir: str) -> DataFrame:
        return self._spark.read.schema(self._schema).parquet(version_dir)
