"""Accuracy and loss metrics over tables of labelled scores."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asinh,
    bitwise_not,
    ceil,
    col,
    count,
    count_if,
    desc,
    floor,
    lit,
    max_by,
    pmod,
    row_number,
    struct,
    try_divide,
    when,
    xxhash64,
)

from waferlens.functions import scores
from waferlens.operators.ordering import DEFAULT_BATCH_SIZE
from waferlens.operators.skew import lookup_join
from waferlens.schemas import CLASSES, DEFORMED, INTACT, SCORE_KEY, SERIAL
from waferlens.session import get_shuffle_partitions

# Accuracies that agree to this many decimals differ only because of floating-point summation order.
_ACCURACY_DECIMALS = 12


def compute_batch_metrics(
    examples_df: DataFrame,
    group_cols: Sequence[str],
    order_by: str,
    batch_size: int = DEFAULT_BATCH_SIZE,
) -> DataFrame:
    """Compute counts, accuracy and loss for each group of rows with ``logits`` and a ``label``.

    ``row_*`` are means over rows. ``batch_*`` match what a training loop reports: unweighted means over batches formed
    in ``order_by`` order, which overweight a partial last batch.

    Rows in full batches all have the same weight, so only the last few rows of each group need to be ranked.
    """
    row_metrics_df = examples_df.select(
        *group_cols,
        order_by,
        scores.is_right("logits", "label").alias("accuracy"),
        scores.cross_entropy("logits", "label").alias("loss"),
    )
    totals_df = row_metrics_df.groupBy(*group_cols).agg(
        count("*").alias("examples"),
        F.sum("accuracy").alias("total_accuracy"),
        F.sum("loss").alias("total_loss"),
    )
    last_rows_df = _get_last_rows_per_group(
        row_metrics_df, group_cols, order_by, batch_size
    )
    last_batch_size = (col("examples") - 1) % batch_size + 1
    last_batch_df = totals_df.join(last_rows_df, list(group_cols)).filter(
        col("from_end") <= last_batch_size
    )
    num_batches = ceil(col("examples") / batch_size)

    def average_over_batches(metric: str) -> Column:
        extra_weight = 1 / last_batch_size - 1 / batch_size
        return (
            col(f"total_{metric}") / batch_size + F.sum(metric) * extra_weight
        ) / num_batches

    metrics_df = last_batch_df.groupBy(*totals_df.columns).agg(
        num_batches.alias("batches"),
        (col("total_accuracy") / col("examples")).alias("row_accuracy"),
        (col("total_loss") / col("examples")).alias("row_loss"),
        average_over_batches("accuracy").alias("batch_accuracy"),
        average_over_batches("loss").alias("batch_loss"),
    )
    return metrics_df.drop("total_accuracy", "total_loss")


def predictions(scores_df: DataFrame) -> DataFrame:
    """Return the deduplicated score rows with valid logits, with columns for logits, probabilities and class."""
    valid_df = _deduplicate_valid_scores(scores_df, [SERIAL])
    return valid_df.select(
        *SCORE_KEY,
        SERIAL,
        *scores.logit_columns("logits"),
        *scores.prediction_columns("logits"),
    )


def compute_epoch_metrics(
    scores_df: DataFrame, batch_size: int = DEFAULT_BATCH_SIZE
) -> DataFrame:
    """Apply `compute_batch_metrics` per run, epoch and split to the distinct rows with a valid label and logits."""
    valid_df = _deduplicate_valid_scores(
        scores_df.filter(col("label").isin(*CLASSES)), ["label"]
    )
    return compute_batch_metrics(
        valid_df, ["run_id", "epoch", "split"], "row_pos", batch_size
    )


def select_best_and_last_epochs(
    validation_df: DataFrame, batch_size: int = DEFAULT_BATCH_SIZE
) -> DataFrame:
    """Return each run's most accurate and last ``epoch`` from one split's scores, distinguished by ``kind``.

    Ties go to the earlier epoch. A run with zero accuracy in every epoch has no best epoch.
    """
    accuracy = F.round("batch_accuracy", _ACCURACY_DECIMALS)
    best_epoch = max_by(
        "epoch", when(accuracy > 0, struct(accuracy, bitwise_not("epoch")))
    )
    runs_df = (
        compute_epoch_metrics(validation_df, batch_size)
        .groupBy("run_id")
        .agg(best_epoch.alias("best"), F.max("epoch").alias("last"))
    )
    return runs_df.unpivot("run_id", ["best", "last"], "kind", "epoch").dropna()


def get_scores_for_epochs(validation_df: DataFrame, epochs_df: DataFrame) -> DataFrame:
    """Return distinct valid scores, as deformation probabilities, for the epochs from `select_best_and_last_epochs`."""
    labelled_df = validation_df.filter(col("label").isin(*CLASSES))
    valid_df = _deduplicate_valid_scores(
        lookup_join(labelled_df, epochs_df, ["run_id", "epoch"], "inner"),
        ["kind", SERIAL, "label"],
    )
    probability = scores.probability("logits", DEFORMED).alias(
        "probability_deformation"
    )
    return valid_df.select(
        "run_id", "kind", "row_pos", "epoch", SERIAL, "label", probability
    )


def compute_threshold_curves(validation_df: DataFrame) -> DataFrame:
    """Compute the ROC curve per run and epoch, rejecting heads at or above each distinct logit ``margin``.

    Cumulative counts are computed within narrow margin ranges and then across ranges, so no task sorts a whole epoch.
    """
    valid_df = _deduplicate_valid_scores(
        validation_df.filter(col("label").isin(*CLASSES)), ["label"]
    )
    epoch_keys = ["run_id", "epoch"]
    margin = (scores.logit("logits", DEFORMED) - scores.logit("logits", INTACT)).alias(
        "margin"
    )
    thresholds_df = valid_df.groupBy(*epoch_keys, margin).agg(
        count_if(col("label") == DEFORMED).alias("caught"),
        count_if(col("label") == INTACT).alias("false_alarms"),
    )
    thresholds_df = thresholds_df.withColumns(
        {"position": lit(1), "range": floor(32 * asinh("margin"))}
    )

    count_cols = ["position", "caught", "false_alarms"]
    epoch_window = Window.partitionBy(*epoch_keys)
    ranges_df = thresholds_df.groupBy(*epoch_keys, "range").agg(
        *[F.sum(name).alias(name) for name in count_cols]
    )
    offsets = [
        (F.sum(name).over(epoch_window.orderBy(desc("range"))) - col(name)).alias(name)
        for name in count_cols
    ]
    totals = [F.sum(name).over(epoch_window).alias(name) for name in count_cols]
    range_stats_df = ranges_df.select(
        *epoch_keys,
        "range",
        struct(*offsets).alias("above"),
        struct(*totals).alias("total"),
    )
    range_window = Window.partitionBy(*epoch_keys, "range").orderBy(desc("margin"))
    cumulative_counts = {
        name: F.sum(name).over(range_window) + col(f"above.{name}")
        for name in count_cols
    }
    rate_numerators = {"catch_rate": "caught", "false_alarm_rate": "false_alarms"}
    rates = [
        try_divide(name, f"total.{name}").alias(rate)
        for rate, name in rate_numerators.items()
    ]
    curves_df = thresholds_df.join(range_stats_df, [*epoch_keys, "range"]).withColumns(
        cumulative_counts
    )
    return curves_df.select(
        *epoch_keys, "position", "margin", "caught", "false_alarms", *rates
    )


def _get_last_rows_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: str, limit: int
) -> DataFrame:
    """Return each group's last ``limit`` rows, ranked in ``from_end``, without shuffling a whole group to one task."""

    def take_last_rows(df: DataFrame, *partition_cols: Column | str) -> DataFrame:
        reverse_rank = row_number().over(
            Window.partitionBy(*partition_cols).orderBy(desc(order_by))
        )
        return df.withColumn("from_end", reverse_rank).filter(col("from_end") <= limit)

    # Up to this threshold, Spark applies the limit in each task before the shuffle. Above it, pre-filter with a salt.
    if limit > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        df = take_last_rows(
            df,
            *group_cols,
            pmod(xxhash64(order_by), get_shuffle_partitions(df.sparkSession)),
        )
    return take_last_rows(df, *group_cols)


def _deduplicate_valid_scores(
    scores_df: DataFrame, extra_cols: Sequence[str]
) -> DataFrame:
    """Drop invalid logits and duplicate rows. Logits are temporarily unpacked so that codegen can hash the rows."""
    valid_df = scores_df.filter(scores.is_valid_logits("logits"))
    distinct_df = valid_df.select(
        *SCORE_KEY, *extra_cols, *scores.logit_columns("logits")
    ).distinct()
    return distinct_df.select(
        *SCORE_KEY, *extra_cols, array("logit_intact", "logit_deformed").alias("logits")
    )
