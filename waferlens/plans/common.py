"""Default parameters and shared input/output helpers for the predefined queries."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from waferlens import schemas
from waferlens.session import Scratch
from waferlens.sources.checkpoints import load_registered_head
from waferlens.sources.downloads import ArchiveDownloader
from waferlens.sources.picture_stores import BucketedImageStore
from waferlens.sources.tables import (
    ParquetLog,
    ParquetTable,
    Partitioning,
    read_table,
    default_bucket_count,
)
from waferlens.vision.models import LinearHead

RUN_TIME = datetime(2025, 3, 1)
LIVE_CHECKPOINT = "live"
HEAD_LIST = "recheck"
WAFERS = ("K7", "B2", "07")


class Workspace:
    """Access to the standard tables in ``data_dir``, with a new scratch directory for one query's output."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.scratch = Scratch(spark)
        self._data_dir = data_dir

    def read(self, name: str) -> DataFrame:
        """Read a standard table. Image tables use the `BucketedImageStore` at ``<name>.store`` if it exists."""
        store = BucketedImageStore(self.spark, f"{self._data_dir}/{name}.store")
        if name in ("image_files", "url_bodies") and store.is_written():
            return store.read()
        return read_table(self.spark, self._data_dir, name)

    def lines(self, *manifests: str) -> DataFrame:
        """Return the rows of the given manifests."""
        return manifest_lines(self.spark, self._data_dir, *manifests)

    def head(self, checkpoint: str = LIVE_CHECKPOINT) -> LinearHead:
        """Load the linear head from a registered checkpoint."""
        return load_registered_head(self.read("model_checkpoints"), checkpoint)

    def downloader(self) -> ArchiveDownloader:
        """Create a downloader backed by the ``url_bodies`` table."""
        return ArchiveDownloader(self.read("url_bodies"))

    def table(
        self, name: str, schema: StructType | str, keys: Sequence[str] = (), **options
    ) -> ParquetTable:
        """Create an output table in the scratch directory."""
        return ParquetTable(
            self.spark, self.scratch.path(name), schema, keys, **options
        )

    def working_copy(self, name: str, keys: Sequence[str], **options) -> ParquetTable:
        """Create an output table initialized from a standard table."""
        return self.table(
            name,
            schemas.SCHEMAS_BY_TABLE[name],
            keys,
            initial=self.read(name),
            **options,
        )

    def partitioned_copy(self, name: str, keys: Sequence[str]) -> ParquetTable:
        """Copy a standard table into balanced partitions, so later changes read and write only the affected ones."""
        df = self.read(name)
        partitioning = Partitioning.usual(keys, default_bucket_count(df)).balanced(
            df, keys
        )
        table = self.table(name, df.schema, keys, partitioning=partitioning)
        table.replace(df)
        return table

    def log(
        self, name: str = "error_log", schema: str = schemas.ERROR_LOG
    ) -> ParquetLog:
        """Create an output log, by default the error log."""
        return ParquetLog(self.spark, self.scratch.path(name), schema)

    def stored(self, name: str, df: DataFrame) -> DataFrame:
        """Write the DataFrame to an output table and read it back."""
        table = self.table(name, df.schema)
        table.replace(df)
        return table.read()


def manifest_lines(spark: SparkSession, data_dir: str, *manifests: str) -> DataFrame:
    """Return the rows of the given manifests."""
    return read_table(spark, data_dir, "manifests").filter(
        col("manifest").isin(*manifests)
    )


def read_source_and_results(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Read the source image records and the stored predictions."""
    return read_table(spark, data_dir, "source_images"), read_table(
        spark, data_dir, "stored_results"
    )
