"""Queries on image files and their manifests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from waferlens.functions.serials import image_file_name, serial_from_file_name
from waferlens.functions.status import NO_FILE, OK
from waferlens.functions.values import digest_columns
from waferlens.jobs.failures import log_and_drop_invalid_lines
from waferlens.operators import examples, pictures
from waferlens.operators.ordering import with_sorted_position
from waferlens.operators.skew import lookup_join
from waferlens.plans.common import Workspace
from waferlens.schemas import CLASSES, LABELLED_SPLITS, SERIAL
from waferlens.sources import folders, manifests
from waferlens.sources.tables import read_table


def image_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode every image file to pixels, flagging unreadable files."""
    return pictures.decode(read_table(spark, data_dir, "image_files"))


def image_to_rgb(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert every readable image to RGB."""
    return pictures.filter_decoded(
        pictures.to_rgb(read_table(spark, data_dir, "image_files"))
    )


def image_resize(
    spark: SparkSession, data_dir: str, probe_row: int = 70, probe_column: int = 90
) -> DataFrame:
    """Compute statistics for each readable image resized to 224x224; use `pictures.resize_images` for full images."""
    files = read_table(spark, data_dir, "image_files")
    return pictures.filter_decoded(
        pictures.compute_resize_statistics(files, probe_row, probe_column)
    )


def image_random_flip(spark: SparkSession, data_dir: str, epochs: int = 2) -> DataFrame:
    """Return every readable image once per epoch, flipping a reproducible random half as in training."""
    augmented = pictures.apply_random_flips(
        read_table(spark, data_dir, "image_files"), "file_name", epochs
    )
    return pictures.filter_decoded(augmented).select(
        "file_name", "epoch", "flipped", "width", "height", "pixels"
    )


def image_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-channel statistics of each image's model input; use `pictures.build_model_inputs` for full inputs."""
    return pictures.compute_input_statistics(read_table(spark, data_dir, "image_files"))


def patch_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the feature table used to train and score a linear head."""
    workspace = Workspace(spark, data_dir)
    return workspace.stored(
        "features",
        pictures.filter_decoded(
            pictures.extract_patch_features(workspace.read("image_files"))
        ),
    )


def labelled_image_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each labelled manifest row with its image size and status, logging rows that are invalid for training."""
    workspace = Workspace(spark, data_dir)
    manifest_rows = workspace.lines(*LABELLED_SPLITS)
    files = workspace.read("image_files")
    joined = examples.labelled_examples(manifest_rows, files, pictures.describe)
    joined = workspace.scratch.materialize(
        joined.select(*manifest_rows.columns, "status", "width", "height")
    )
    log_and_drop_invalid_lines(joined, "train", workspace.log())
    return joined


def image_folder_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the images as individual files, then load each manifest row's file and return its size and digest."""
    workspace = Workspace(spark, data_dir)
    image_dir = workspace.scratch.path("pictures")
    folders.write_files(workspace.read("image_files"), image_dir)
    manifest_rows = workspace.lines(*LABELLED_SPLITS, "test")
    digests = folders.read_manifest_images(manifest_rows, image_dir).select(
        "file_name", *digest_columns("content")
    )
    joined = lookup_join(
        manifest_rows.withColumn("file_name", image_file_name(SERIAL)),
        digests,
        ["file_name"],
    )
    status = when(col("n_bytes").isNull(), NO_FILE).otherwise(OK)
    joined = workspace.scratch.materialize(joined.withColumn("status", status))
    return log_and_drop_invalid_lines(joined, "scan", workspace.log()).select(
        "line_id", SERIAL, "n_bytes", "body_sha256"
    )


IMAGE_FOLDER_SCAN_SQL = """
SELECT line_id, head_serial_num, octet_length(content) AS n_bytes, sha256(content) AS body_sha256
FROM manifests JOIN image_files ON file_name = head_serial_num || '.png'
WHERE manifest IN ('train', 'val', 'test')
  AND strlen(file_name) <= 255 AND NOT contains(file_name, '/') AND NOT contains(file_name, chr(0))
"""


def image_dir_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the image files' serial numbers to a sorted CSV manifest and return them with their 1-based positions."""
    workspace = Workspace(spark, data_dir)
    serials = (
        workspace.read("image_files")
        .select(serial_from_file_name("file_name").alias(SERIAL))
        .dropna()
    )
    manifests.SortedManifest(spark, workspace.scratch.path("manifest")).replace(serials)
    return with_sorted_position(serials, [SERIAL], start=1)


IMAGE_DIR_MANIFEST_SQL = """
SELECT file_name[:-5] AS head_serial_num, row_number() OVER (ORDER BY file_name[:-5]) AS position
FROM image_files WHERE ends_with(file_name, '.png') AND length(file_name) > 4
"""


def manifest_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip every manifest through CSV and flag rows in the labelled splits that lack a valid label."""
    workspace = Workspace(spark, data_dir)
    is_labelled = col("manifest").isin(*LABELLED_SPLITS)

    def round_trip_csv(name: str, labelled: bool) -> DataFrame:
        path = workspace.scratch.path(name)
        manifests.write_manifests(
            workspace.read("manifests").filter(is_labelled == labelled), path, labelled
        )
        return manifests.read_manifests(spark, path, labelled)

    manifest_rows = round_trip_csv("labelled", True).unionByName(
        round_trip_csv("unlabelled", False)
    )
    return manifest_rows.withColumn(
        "valid", ~is_labelled | (col("label").isNotNull() & col("label").isin(*CLASSES))
    )


MANIFEST_SCAN_SQL = """
SELECT manifest, head_serial_num, if(manifest IN ('train', 'val'), label, NULL) AS label,
       manifest NOT IN ('train', 'val') OR coalesce(label IN (0, 1), false) AS valid
FROM manifests WHERE head_serial_num <> ''
"""
