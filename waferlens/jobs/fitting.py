"""Fit a linear head to convergence with distributed training, and cross-validate it on held-out lots."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count

from waferlens.functions import scores
from waferlens.functions.serials import lot_id
from waferlens.operators import learning
from waferlens.operators.logistic import DEFAULT_PENALTY, fit_heads
from waferlens.operators.ordering import with_sorted_position
from waferlens.operators.skew import lookup_join
from waferlens.operators.sums import small_arrow_batches
from waferlens.schemas import SERIAL
from waferlens.session import Scratch
from waferlens.sources.checkpoints import Checkpoint, EpochFigures, save_checkpoint
from waferlens.sources.tables import ParquetTable, OverwriteTable
from waferlens.vision.adam import AdamState
from waferlens.vision.models import LinearHead

RUN_ID = "fit"
DEFAULT_FOLDS = 5
HELD_OUT_SCORES_SCHEMA = (
    f"line_id bigint, {SERIAL} string, label int, fold int, logits array<double>"
)
FOLD_METRICS_SCHEMA = "fold int, examples bigint, loss double, accuracy double"


def fit(
    examples_df: DataFrame, checkpoint_path: str, penalty: float = DEFAULT_PENALTY
) -> LinearHead | None:
    """Fit a linear head on the ``train`` split and save it as a checkpoint with its training and validation metrics.

    The checkpoint can be used for scoring in the hourly job or to resume training. Returns None and saves nothing
    unless the ``train`` split contains both classes.
    """
    model = fit_heads(examples_df, {RUN_ID: col("manifest") == "train"}, penalty).get(
        RUN_ID
    )
    if model:
        train_metrics, val_metrics, _ = learning.loss_and_gradient(examples_df, model)
        metrics = EpochFigures(RUN_ID, 0, 0.0, *train_metrics, *val_metrics)
        optimiser = AdamState.starting_at(model.flatten())
        save_checkpoint(
            examples_df.sparkSession,
            checkpoint_path,
            Checkpoint(metrics, model, optimiser),
        )
    return model


def cross_validate(
    examples_df: DataFrame,
    held_out_table: ParquetTable,
    metrics_table: OverwriteTable,
    num_folds: int = DEFAULT_FOLDS,
    penalty: float = DEFAULT_PENALTY,
) -> None:
    """Run k-fold cross-validation grouped by lot, which avoids leakage between similar examples from the same lot.

    Lots are sorted by name and assigned to folds round-robin. Out-of-fold scores are written to ``held_out_table``
    (`HELD_OUT_SCORES_SCHEMA`), and per-fold means over examples to ``metrics_table`` (`FOLD_METRICS_SCHEMA`).
    A fold has null logits and means if the remaining folds do not contain both classes.
    """
    if num_folds < 2:
        raise ValueError("Cross-validation needs at least two folds")
    with Scratch(examples_df.sparkSession) as scratch, small_arrow_batches(
        examples_df.sparkSession
    ):
        with_lot_df = examples_df.withColumn("lot", lot_id(SERIAL))
        fold = col("fold")
        lots_df = with_sorted_position(
            with_lot_df.select("lot").distinct(), ["lot"], scratch=scratch
        )
        lots_df = scratch.materialize(
            lots_df.select(
                "lot", (col("position") % num_folds).cast("int").alias("fold")
            )
        )
        with_fold_df = scratch.materialize(lookup_join(with_lot_df, lots_df, ["lot"]))
        models = fit_heads(
            with_fold_df,
            {str(fold_id): fold != fold_id for fold_id in range(num_folds)},
            penalty,
        )
        scored_df = learning.score_examples(
            with_fold_df, models, carried=["fold"]
        ).filter(col("run_id") == fold.cast("string"))
        unscored_df = with_fold_df.filter(~fold.cast("string").isin(list(models))).drop(
            "features"
        )
        held_out_table.replace(
            scored_df.unionByName(unscored_df, allowMissingColumns=True)
        )
    loss, accuracy = (
        avg(metric_fn("logits", "label"))
        for metric_fn in (scores.cross_entropy, scores.is_right)
    )
    by_fold = held_out_table.read().groupBy("fold")
    metrics_table.replace(
        by_fold.agg(
            count("*").alias("examples"), loss.alias("loss"), accuracy.alias("accuracy")
        )
    )
