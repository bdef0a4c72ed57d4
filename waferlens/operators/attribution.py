"""Patch-level feature attribution for image predictions."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, array_position, transform

from waferlens.operators.pictures import Images, map_images
from waferlens.schemas import DEFORMED, INTACT
from waferlens.vision.models import LinearHead
from waferlens.vision.transforms import FEATURE_SHAPE, GRID_SIZE


def compute_patch_contributions(
    files_df: DataFrame, head: LinearHead, background: np.ndarray
) -> DataFrame:
    """Compute each image's ``margin`` (deformed minus intact logit) and the ``contributions`` of its 14x14 patches.

    Contributions are Shapley values relative to the ``background`` features. They are exact for a linear model
    (Lundberg and Lee, 2017) and sum to the image's margin minus the background's margin.
    """
    margin_weights = (
        head.tensors["weight"][DEFORMED] - head.tensors["weight"][INTACT]
    ).reshape(FEATURE_SHAPE)

    def explain_batch(images: Images) -> list[np.ndarray]:
        features = head.prepare(images)
        logits = head.predict(features)
        contributions = margin_weights * (features - background.reshape(FEATURE_SHAPE))
        return [logits[:, DEFORMED] - logits[:, INTACT], contributions.sum(axis=1)]

    return map_images(
        files_df, explain_batch, "margin double, contributions array<double>"
    )


def get_top_patch_columns() -> list[Column]:
    """Return the zero-based ``patch_row`` and ``patch_column`` of the largest absolute contribution."""
    magnitudes = transform("contributions", F.abs)
    patch_index = array_position(magnitudes, array_max(magnitudes)).cast("int") - 1
    return [
        (patch_index / GRID_SIZE).cast("int").alias("patch_row"),
        (patch_index % GRID_SIZE).alias("patch_column"),
    ]
