"""Model checkpoints, stored as small tables with one row per tensor. Their size depends only on the architecture."""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass
from pathlib import Path
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from waferlens.sources.tables import ParquetTable, create_small_df
from waferlens.vision.adam import STATE_VECTORS, AdamState
from waferlens.vision.models import Classifier, LinearHead, Network, OnnxClassifier

EPOCH_METRICS_SCHEMA = (
    "run_id string, epoch int, learning_rate double, train_loss double, train_acc double, val_loss double, "
    "val_acc double"
)
CHECKPOINT_SCHEMA = (
    f"{EPOCH_METRICS_SCHEMA}, architecture string, settings string, steps bigint, tensor string, dtype string, shape array<int>, "
    "weights array<double>, first_moment array<double>, second_moment array<double>"
)

_ARCHITECTURES = {LinearHead.__name__: LinearHead}


class EpochFigures(NamedTuple):
    """Training and validation metrics for one epoch of a run. Metrics are ``None`` for an empty split."""

    run_id: str
    epoch: int
    learning_rate: float
    train_loss: float | None
    train_acc: float | None
    val_loss: float | None
    val_acc: float | None


@dataclass(frozen=True)
class Checkpoint:
    """A snapshot of a network and its optimiser state at the end of an epoch."""

    figures: EpochFigures
    network: Network
    optimiser: AdamState


def checkpoints_to_df(
    spark: SparkSession, checkpoints: Sequence[Checkpoint]
) -> DataFrame:
    """Serialize checkpoints to a DataFrame with `CHECKPOINT_SCHEMA`."""
    rows = []
    for checkpoint in checkpoints:
        network, optimiser = checkpoint.network, checkpoint.optimiser
        metadata = checkpoint.figures._asdict() | {
            "architecture": type(network).__name__,
            "settings": json.dumps(network.settings()),
            "steps": optimiser.steps,
        }
        state_tensors = {
            vector_col: network.unflatten(getattr(optimiser, vector_col))
            for vector_col in STATE_VECTORS
        }
        for name, tensor in network.tensors.items():
            values = {
                vector_col: tensors[name].ravel()
                for vector_col, tensors in state_tensors.items()
            }
            rows.append(
                {
                    **metadata,
                    "tensor": name,
                    "dtype": tensor.dtype.name,
                    "shape": tensor.shape,
                    **values,
                }
            )
    return create_small_df(spark, rows, CHECKPOINT_SCHEMA)


def checkpoint_from_df(df: DataFrame) -> Checkpoint:
    """Deserialize a DataFrame that contains exactly one checkpoint."""
    network, metadata = _deserialize_network(df)
    moments = [
        network.flatten(_collect_tensors(df, vector_col)[0])
        for vector_col in STATE_VECTORS[1:]
    ]
    optimiser = AdamState(network.flatten(), *moments, metadata["steps"])
    return Checkpoint(
        EpochFigures(*[metadata[name] for name in EpochFigures._fields]),
        network,
        optimiser,
    )


def save_checkpoint(spark: SparkSession, location: str, checkpoint: Checkpoint) -> None:
    """Replace the checkpoint at ``location``. The previous one stays valid until the write completes."""
    ParquetTable(spark, location, CHECKPOINT_SCHEMA).replace(
        checkpoints_to_df(spark, [checkpoint])
    )


def has_checkpoint(spark: SparkSession, location: str) -> bool:
    """Return whether a fully written checkpoint exists at ``location``."""
    return ParquetTable(spark, location, CHECKPOINT_SCHEMA).is_written()


def load_checkpoint(spark: SparkSession, location: str) -> Checkpoint:
    """Load the latest checkpoint saved at ``location``."""
    return checkpoint_from_df(ParquetTable(spark, location, CHECKPOINT_SCHEMA).read())


def load_network(spark: SparkSession, location: str) -> Network:
    """Load only the network from the latest checkpoint, since scoring does not need the optimiser state."""
    return network_from_df(ParquetTable(spark, location, CHECKPOINT_SCHEMA).read())


def network_from_df(df: DataFrame) -> Network:
    """Deserialize only the network from a DataFrame that contains one checkpoint."""
    return _deserialize_network(df)[0]


def load_registered_heads(registry_df: DataFrame) -> dict[str, LinearHead]:
    """Collect the linear heads, keyed by name, from a ``model_checkpoints`` table, which has only one row per model."""
    return {
        row.checkpoint_name: LinearHead(
            {
                "weight": [row.weights_intact, row.weights_deformed],
                "bias": [row.bias_intact, row.bias_deformed],
            }
        )
        for row in registry_df.collect()
    }


def load_registered_head(registry_df: DataFrame, name: str) -> LinearHead:
    """Load the named linear head from a ``model_checkpoints`` table."""
    heads = load_registered_heads(registry_df.filter(col("checkpoint_name") == name))
    if not heads:
        raise LookupError(f"There is no checkpoint named {name!r}")
    return heads[name]


def load_exported_model(model_path: str) -> Classifier:
    """Load an externally trained model, such as a vision transformer, from a local ONNX file."""
    return OnnxClassifier(Path(model_path).read_bytes())


def _deserialize_network(df: DataFrame) -> tuple[Network, dict]:
    tensors, metadata = _collect_tensors(df, "weights")
    return (
        _ARCHITECTURES[metadata["architecture"]](
            tensors, **json.loads(metadata["settings"])
        ),
        metadata,
    )


def _collect_tensors(
    df: DataFrame, vector_col: str
) -> tuple[dict[str, np.ndarray], dict]:
    """Collect one state vector column as tensors keyed by name, along with the metadata common to all rows.

    Collecting one vector column at a time keeps a large model within the default ``spark.driver.maxResultSize``.
    """
    table = df.drop(
        *[column for column in STATE_VECTORS if column != vector_col]
    ).toArrow()
    metadata_rows = table.drop_columns(vector_col).to_pylist()
    if not metadata_rows:
        raise FileNotFoundError("No checkpoint has been saved there")
    tensors = {
        row["tensor"]: vector.values.to_numpy()
        .astype(row["dtype"])
        .reshape(row["shape"])
        for row, vector in zip(metadata_rows, table[vector_col])
    }
    return tensors, metadata_rows[0]
