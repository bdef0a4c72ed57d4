"""Score images with a model and convert the scores to result rows. Scores always stay in the same row as their keys."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date
from functools import cached_property

import numpy as np
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, max_by, struct
from pyspark.sql.types import StructType

from waferlens import schemas
from waferlens.functions.scores import prediction_columns
from waferlens.functions.values import is_non_empty
from waferlens.operators.links import Downloader, with_downloads
from waferlens.operators.ordering import DEFAULT_BATCH_SIZE
from waferlens.operators.pictures import Images, get_dimensions, map_images
from waferlens.operators.selection import with_wafer_and_lot
from waferlens.schemas import IMAGE_URL, SERIAL
from waferlens.vision.models import Classifier


def score_pictures(
    files: DataFrame, model: Classifier, batch_size: int = DEFAULT_BATCH_SIZE
) -> DataFrame:
    """Replace ``content`` with ``decoded`` and ``logits``. Invalid images yield nulls; model errors fail the job."""
    model_bc = _broadcast_model(files, model)
    return map_images(
        files,
        lambda images: [_predict_logits(model_bc.value, images, batch_size)],
        "logits array<double>",
    )


def score_and_describe(
    files: DataFrame, model: Classifier, batch_size: int = DEFAULT_BATCH_SIZE
) -> DataFrame:
    """Like `score_pictures`, but also add each image's ``width`` and ``height``."""
    model_bc = _broadcast_model(files, model)
    return map_images(
        files,
        lambda images: [
            _predict_logits(model_bc.value, images, batch_size),
            *get_dimensions(images)[:2],
        ],
        "logits array<double>, width int, height int",
    )


def score_both_ways(
    files: DataFrame, model: Classifier, batch_size: int = DEFAULT_BATCH_SIZE
) -> DataFrame:
    """Like `score_pictures`, but also add ``mirrored_logits`` for the horizontally flipped image."""
    model_bc = _broadcast_model(files, model)

    def score_orientations(images: Images) -> list:
        return [
            _predict_logits(
                model_bc.value, [image[:, ::step] for image in images], batch_size
            )
            for step in (1, -1)
        ]

    return map_images(
        files, score_orientations, "logits array<double>, mirrored_logits array<double>"
    )


def score_with_models(
    files: DataFrame,
    models: Mapping[str, Classifier],
    batch_size: int = DEFAULT_BATCH_SIZE,
) -> DataFrame:
    """Like `score_pictures` for several models, decoding only once. ``logits`` maps each model name to its logits."""
    broadcasts = {
        name: _broadcast_model(files, model) for name, model in models.items()
    }

    def score_by_model(images: Images) -> list:
        scores = {
            name: _predict_logits(bc.value, images, batch_size).tolist()
            for name, bc in broadcasts.items()
        }
        return [
            [
                [(name, logits[i]) for name, logits in scores.items()]
                for i in range(len(images))
            ]
        ]

    return map_images(files, score_by_model, "logits map<string, array<double>>")


def score_links(
    df: DataFrame, download: Downloader, model: Classifier, url_column: str = IMAGE_URL
) -> DataFrame:
    """Download and score each row's linked image, adding ``status`` and ``logits``."""
    return with_downloads(
        df, download, lambda downloads: score_pictures(downloads, model), url_column
    )


def build_result_rows(scored: DataFrame, run_date: date | Column) -> DataFrame:
    """Build rows in the results table schema from heads with a link, a capture time and ``logits``."""
    update_time = lit(run_date).cast("timestamp_ntz")
    predictions = with_wafer_and_lot(scored).select(
        "*", update_time.alias("last_update_date"), *prediction_columns("logits")
    )
    return predictions.withColumnsRenamed(
        {SERIAL: "hd_num", IMAGE_URL: "input_links"}
    ).to(StructType.fromDDL(schemas.RESULTS))


def get_latest_scores(logged_scores: DataFrame) -> DataFrame:
    """Return the latest ``logits`` for each head, as determined by run, epoch and row position."""
    latest_logits = max_by("logits", struct("run_id", "epoch", "row_pos"))
    return (
        logged_scores.filter(is_non_empty(SERIAL))
        .groupBy(SERIAL)
        .agg(latest_logits.alias("logits"))
    )


class _SerializedModel:
    """Model wrapper for broadcasting. Uses cloudpickle, as the default pickling fails on classes defined in scripts."""

    def __init__(self, model: Classifier):
        self._packed = cloudpickle.dumps(model)

    @cached_property
    def _model(self) -> Classifier:
        return cloudpickle.loads(self._packed)

    def logits(self, images: Images) -> np.ndarray:
        return self._model.logits(images)


def _broadcast_model(files: DataFrame, model: Classifier) -> Broadcast[Classifier]:
    """Broadcast the model so each worker loads it once and reuses it across tasks. The architecture bounds its size."""
    return files.sparkSession.sparkContext.broadcast(_SerializedModel(model))


def _predict_logits(model: Classifier, images: Images, batch_size: int) -> np.ndarray:
    batch_logits = [
        model.logits(images[start : start + batch_size])
        for start in range(0, len(images), batch_size)
    ]
    logits = np.concatenate(batch_logits, dtype=np.float64)
    if logits.shape != (len(images), 2) or not np.isfinite(logits).all():
        raise ValueError("The model must give two finite logits for each picture")
    return logits
