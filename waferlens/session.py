"""Spark session utilities: configuration, shared scratch storage, and shipping this package to the executors."""

from __future__ import annotations

import tempfile
import uuid
import weakref
import zipfile
from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager
from pathlib import Path

from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Recording the Python call site of every column expression takes longer than planning most queries.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Micro-batches and epochs reuse more generated classes than the 100 that Spark caches by default.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # This is also the minimum file split size. The 4 MB default would put thousands of images in a single task.
    "spark.sql.files.openCostInBytes": "512k",
}

_contexts_with_package = weakref.WeakSet()


def build_session(
    app_name: str = "waferlens", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Set the master, memory and shuffle partitions via ``settings`` or ``spark-submit``."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**DEFAULT_SETTINGS, **(settings or {})})
        .getOrCreate()
    )


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply ``settings`` for the config keys that are not already set on the session."""
    unset_keys = [name for name in settings if spark.conf.get(name, None) is None]
    for name in unset_keys:
        spark.conf.set(name, settings[name])
    try:
        yield
    finally:
        for name in unset_keys:
            spark.conf.unset(name)


@contextmanager
def forced_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily override a session config value, restoring the previous state on exit."""
    previous_value = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, previous_value)


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Within the block, delete a query's shuffle files when it ends instead of waiting for garbage collection."""
    return default_settings(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for ``df``. For file sources, it is based on the file sizes."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def estimate_size_bytes_or_zero(df: DataFrame) -> int:
    """Like `estimate_size_bytes`, but return 0 if Spark has no statistics and assumes tens of petabytes or more."""
    estimate = estimate_size_bytes(df)
    return estimate if estimate < 10**16 else 0


def can_broadcast(df: DataFrame) -> bool:
    """Whether ``rows`` is within ``spark.sql.autoBroadcastJoinThreshold``."""
    return (
        estimate_size_bytes(df)
        <= df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. Only local mode falls back to a temporary directory."""
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors can read and write"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="waferlens-")
        spark.conf.set(CHECKPOINT_DIR_KEY, checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def resolve_hadoop_path(spark: SparkSession, location: str):
    """Return the Hadoop file system and the fully qualified path for ``location``."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    file_system = path.getFileSystem(spark._jsc.hadoopConfiguration())
    return file_system, file_system.makeQualified(path)


class Scratch:
    """A unique scratch directory for one job run, inside the shared folder.

    When used as a context manager, it is deleted on exit. Otherwise it is kept so that results can be read later.
    """

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folder = f"{shared_folder(spark)}/waferlens-{uuid.uuid4().hex}"

    def path(self, name: str) -> str:
        """Return the path of ``name`` inside the scratch directory."""
        return f"{self._folder}/{name}"

    def materialize(self, df: DataFrame) -> DataFrame:
        """Write ``df`` to Parquet and read it back, truncating its lineage.

        The copy survives executor loss, avoids repeating downloads or database reads, and has accurate size statistics.
        """
        location = self.path(uuid.uuid4().hex)
        df.write.parquet(location)
        return self._spark.read.schema(df.schema).parquet(location)

    def __enter__(self) -> Scratch:
        return self

    def __exit__(self, *exc_info) -> None:
        file_system, folder = resolve_hadoop_path(self._spark, self._folder)
        file_system.delete(folder, True)


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python tasks without installing it on the executors."""
    sc = spark.sparkContext
    if sc in _contexts_with_package:
        return
    package_dir = Path(__file__).parent
    # If the package is inside an archive, it was submitted with --py-files and the executors already have it.
    if package_dir.is_dir():
        # Spark serves the archive to every executor that joins, so store it with the application's own files.
        archive_path = Path(
            SparkFiles.getRootDirectory(),
            uuid.uuid4().hex,
            f"{package_dir.name}-modules.zip",
        )
        archive_path.parent.mkdir()
        with zipfile.ZipFile(archive_path, "w") as zip_file:
            for module in package_dir.rglob("*.py"):
                zip_file.writestr(
                    module.relative_to(package_dir.parent).as_posix(),
                    module.read_bytes(),
                )
        sc.addPyFile(str(archive_path))
    _contexts_with_package.add(sc)
