"""PCA whitening for embeddings: centre them and scale their principal components to unit variance.

The distinct vectors are materialized once as small dense blocks. ``lanczos`` computes the components in multiple
passes over these blocks, and only vectors of the embedding dimension are collected from the executors.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import asdict, dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, posexplode, when

from waferlens.llm.batches import sum_over_batches
from waferlens.llm.lanczos import leading_singular_vectors
from waferlens.llm.vectors import to_padded_matrix, is_finite_vector, infer_element_type
from waferlens.session import Scratch, ship_package
from waferlens.sources.tables import ParquetTable, create_small_df

# Sized so that a block stays in the CPU cache for all the matrix products of one pass.
_BLOCK_ENTRIES = 1 << 16
# Standard deviations below these fractions of the total spread, or of the mean's norm, are treated as rounding error.
_NOISE_OF_SPREAD, _NOISE_OF_MEAN = 1e-12, 1e-15
_MODEL_SCHEMA = (
    "count bigint, sums array<string>, is_exact boolean, components array<double>, deviations array<double>, "
    "total_variance double, identity_error double"
)


@dataclass(frozen=True)
class WhiteningModel:
    """A whitening transform fitted on ``count`` distinct vectors. The per-dimension ``sums`` are exact for integers.

    The rows of ``components`` are unit vectors in descending order of standard deviation, each signed so that its
    largest-magnitude entry is positive. Variances are population variances (divided by ``count``). ``identity_error``
    is the maximum absolute difference between the covariance of the whitened training vectors and the identity matrix.
    """

    count: int
    sums: tuple[Decimal | float, ...]
    components: np.ndarray
    deviations: np.ndarray
    total_variance: float
    identity_error: float

    @property
    def mean(self) -> np.ndarray:
        """The mean of the training vectors."""
        return _compute_mean(self.sums, self.count)

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.deviations**2 / self.total_variance


def fit_whitening(df: DataFrame, components: int) -> WhiteningModel:
    """Fit a whitening model with the top ``components`` principal components of ``embedding``, ignoring other columns.

    Vectors are deduplicated, null and non-finite vectors are dropped, and shorter vectors are zero-padded.
    Zero-variance directions cannot be whitened, so the model may have fewer components than requested, and has none
    for fewer than two distinct vectors. Components with equal variance form an arbitrary orthogonal basis of their
    subspace.
    """
    if components < 1:
        raise ValueError("At least one component is needed")
    element_type = infer_element_type(df)
    valid_df = df.filter(is_finite_vector(col("embedding"))).select(
        col("embedding").cast(f"array<{element_type}>")
    )
    with Scratch(df.sparkSession) as scratch:
        blocks_df = scratch.materialize(
            _pack_into_blocks(valid_df.distinct(), element_type)
        )
        count = blocks_df.agg(F.sum("height")).first()[0] or 0
        dimension_sums = (
            blocks_df.select(posexplode("sums"))
            .groupBy("pos")
            .agg(F.sum("col"))
            .collect()
        )
        sums = tuple(total for _, total in sorted(dimension_sums))
        mean = _compute_mean(sums, count)
        matrices_df = blocks_df.drop("sums")

        def sum_blocks(
            map_fn: Callable[[np.ndarray], np.ndarray], length: int
        ) -> np.ndarray:
            return sum_over_batches(
                matrices_df,
                lambda batch: sum(map(map_fn, _iter_centred_blocks(batch, mean))),
                length,
            )

        (sum_squares,) = sum_blocks(lambda centred: np.vdot(centred, centred), 1)
        noise_floor = _NOISE_OF_SPREAD * np.sqrt(
            sum_squares
        ) + _NOISE_OF_MEAN * np.sqrt(count) * np.linalg.norm(mean)
        singular_values, vectors = leading_singular_vectors(
            sum_blocks, len(mean), components, sum_squares, noise_floor
        )
        if not len(singular_values):
            return WhiteningModel(count, sums, vectors, singular_values, 0.0, 0.0)

        vectors *= np.sign(
            vectors[np.arange(len(vectors)), np.abs(vectors).argmax(axis=1)]
        )[:, None]
        std_devs = singular_values / np.sqrt(count)
        gram = sum_blocks(
            lambda centred: _compute_gram_matrix(centred @ vectors.T / std_devs),
            len(singular_values) ** 2,
        )
    identity_error = np.abs(gram / count - np.eye(len(singular_values)).ravel()).max()
    return WhiteningModel(
        count,
        sums,
        vectors,
        std_devs,
        float(sum_squares / count),
        float(identity_error),
    )


def whiten(df: DataFrame, model: WhiteningModel) -> DataFrame:
    """Add or replace ``whitened``: the centred ``embedding`` projected onto the components and scaled to unit variance.

    The result is null for null or non-finite vectors. Dimensions not seen during fitting are ignored. The transform
    is row-wise with no shuffle, so duplicate rows are preserved with identical results. Empty input gives empty output.
    """
    ship_package(df.sparkSession)
    mean = model.mean
    weights = model.components / model.deviations[:, None]

    def project(vectors: pa.Array) -> pa.Array:
        # Unlike matmul, einsum sums each row in the same order regardless of which batch it is in.
        projected = np.einsum(
            "nd,kd->nk",
            to_padded_matrix(vectors, len(mean))[:, : len(mean)] - mean,
            weights,
        )
        offsets = pa.array(np.arange(len(projected) + 1) * len(weights), pa.int32())
        return pa.ListArray.from_arrays(
            offsets, projected.ravel(), mask=vectors.is_null()
        )

    valid_embedding = when(
        is_finite_vector(col("embedding")), col("embedding").cast("array<double>")
    )
    # Mark the UDF nondeterministic, or Spark inlines it into every filter on its result and evaluates it repeatedly.
    return df.withColumn(
        "whitened",
        arrow_udf(project, "array<double>").asNondeterministic()(valid_embedding),
    )


def save_whitening(spark: SparkSession, model: WhiteningModel, location: str) -> None:
    """Save the model atomically, so that later queries can be whitened with the same transform as their corpus."""
    row = asdict(model) | {
        "sums": [str(total) for total in model.sums],
        "is_exact": any(isinstance(total, Decimal) for total in model.sums),
        "components": model.components.ravel().tolist(),
        "deviations": model.deviations.tolist(),
    }
    ParquetTable(spark, location, _MODEL_SCHEMA).replace(
        create_small_df(spark, [row], _MODEL_SCHEMA)
    )


def load_whitening(spark: SparkSession, location: str) -> WhiteningModel:
    """Load the model most recently saved at ``location``."""
    row = ParquetTable(spark, location).read().first()
    sums = tuple(map(Decimal if row.is_exact else float, row.sums))
    components = np.reshape(row.components, (len(row.deviations), len(sums)))
    return WhiteningModel(
        row["count"],
        sums,
        components,
        np.array(row.deviations),
        row.total_variance,
        row.identity_error,
    )


def _compute_mean(sums: tuple[Decimal | float, ...], count: int) -> np.ndarray:
    return np.array([float(total / count) for total in sums])


def _pack_into_blocks(vectors_df: DataFrame, element_type: str) -> DataFrame:
    """Pack vectors into matrices of ``height`` rows with their column ``sums``. Integers use the smallest dtype that fits."""
    ship_package(vectors_df.sparkSession)
    is_integer = element_type == "bigint"
    sum_type = pa.list_(pa.decimal128(38) if is_integer else pa.float64())

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matrix = to_padded_matrix(batch["embedding"])
            rows_per_block = max(1, _BLOCK_ENTRIES // max(1, matrix.shape[1]))
            for block in np.split(
                matrix, range(rows_per_block, len(matrix), rows_per_block)
            ):
                sums = pa.array(
                    [block.sum(axis=0, dtype=object if is_integer else float).tolist()],
                    sum_type,
                )
                if is_integer:
                    block = block.astype(
                        np.min_scalar_type(
                            min(block.min(initial=0), ~block.max(initial=0))
                        )
                    )
                columns = {
                    "height": [len(block)],
                    "dtype": [block.dtype.str],
                    "entries": [block.tobytes()],
                }
                yield pa.record_batch(columns | {"sums": sums})

    schema = f"height bigint, dtype string, entries binary, sums array<{'decimal(38, 0)' if is_integer else 'double'}>"
    return vectors_df.mapInArrow(pack_partition, schema)


def _iter_centred_blocks(
    blocks: pa.RecordBatch, mean: np.ndarray
) -> Iterator[np.ndarray]:
    for height, dtype, entries in zip(
        blocks["height"].to_pylist(), blocks["dtype"].to_pylist(), blocks["entries"]
    ):
        block = np.frombuffer(entries.as_buffer(), dtype).reshape(height, -1)
        centred = np.zeros((height, len(mean)))
        centred[:, : block.shape[1]] = block
        centred -= mean
        yield centred


def _compute_gram_matrix(matrix: np.ndarray) -> np.ndarray:
    return (matrix.T @ matrix).ravel()
