"""Incremental scoring of incoming images."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit
from pyspark.sql.streaming import StreamingQuery

from waferlens.functions.scores import prediction_columns
from waferlens.functions.serials import image_file_name, serial_from_file_name
from waferlens.functions.status import BAD_IMAGE
from waferlens.jobs.failures import build_error_rows
from waferlens.operators.scoring import score_pictures
from waferlens.schemas import SERIAL
from waferlens.session import Scratch
from waferlens.sources.folders import list_folder, read_files
from waferlens.sources.image_source import (
    with_jvm_fallback,
    run_png_pass,
    run_fallback_pass,
)
from waferlens.sources.tables import ParquetLog
from waferlens.streaming.batches import open_state_table, start_foreach_batch
from waferlens.vision.models import Classifier

IMAGE_SCORES_SCHEMA = "head_serial_num string, probability_intact double, probability_deformation double, peg_class int"


def start_image_scoring_stream(
    files_df: DataFrame,
    model: Classifier,
    score_log: ParquetLog,
    error_log: ParquetLog,
    checkpoint_dir: str,
    every: str | None = None,
    clock: Callable[[], datetime] = datetime.now,
) -> StreamingQuery:
    """Start a query that scores each incoming ``<serial>.png`` and logs unreadable images.

    Each score is appended exactly once to ``score_log``, which uses `IMAGE_SCORES_SCHEMA`.
    """
    images_df = _extract_serials(files_df)
    score_fn = partial(score_pictures, model=model)

    def write_batch(scored_df: DataFrame, batch_id: str) -> None:
        with Scratch(scored_df.sparkSession) as scratch:
            _write_scored_batch(
                run_fallback_pass(scored_df, images_df.columns, score_fn, scratch),
                batch_id,
                score_log,
                error_log,
                clock(),
            )

    return start_foreach_batch(
        run_png_pass(images_df, score_fn), write_batch, checkpoint_dir, every
    )


def score_new_files(
    spark: SparkSession,
    input_dir: str,
    model: Classifier,
    score_log: ParquetLog,
    error_log: ParquetLog,
    checkpoint_dir: str,
) -> None:
    """Score the files added to ``input_dir`` since the last call; the batch version of `start_image_scoring_stream`.

    A batch's file names are checkpointed before scoring, so an interrupted batch is completed first on the next call.
    """
    processed_log = ParquetLog(spark, f"{checkpoint_dir}/seen", "file_name string")
    batch_manifest = open_state_table(
        spark, checkpoint_dir, "claimed", "file_name string, batch string"
    )

    def filter_unprocessed(files_df: DataFrame) -> DataFrame:
        return files_df.join(processed_log.read(), "file_name", "left_anti")

    def process_pending_batch() -> None:
        if pending_row := filter_unprocessed(batch_manifest.read()).first():
            with Scratch(spark) as scratch:
                images_df = _extract_serials(
                    read_files(batch_manifest.read(), input_dir)
                )
                scored_df = with_jvm_fallback(
                    partial(score_pictures, model=model), scratch
                )(images_df)
                _write_scored_batch(
                    scored_df, pending_row.batch, score_log, error_log, datetime.now()
                )
            processed_log.append(batch_manifest.read())

    process_pending_batch()
    batch_manifest.replace(
        filter_unprocessed(list_folder(spark, input_dir)).withColumn(
            "batch", lit(uuid.uuid4().hex)
        )
    )
    process_pending_batch()


def _extract_serials(files_df: DataFrame) -> DataFrame:
    return files_df.select(
        serial_from_file_name("file_name").alias(SERIAL), "content"
    ).filter(col(SERIAL).isNotNull())


def _write_scored_batch(
    scored_df: DataFrame,
    batch_id: str,
    score_log: ParquetLog,
    error_log: ParquetLog,
    now: datetime,
) -> None:
    score_log.append(
        scored_df.filter("decoded").select(SERIAL, *prediction_columns("logits")),
        once_as=batch_id,
    )
    message = concat(lit(f"{BAD_IMAGE}: file "), image_file_name(SERIAL))
    error_log.append(
        build_error_rows(scored_df.filter("NOT decoded"), "score", message, now),
        once_as=batch_id,
    )
