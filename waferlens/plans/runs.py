"""Queries on the logs of previous training and scoring runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from waferlens.jobs.training import DEFAULT_LEARNING_RATE
from waferlens.operators import history, metrics
from waferlens.plans.common import Workspace
from waferlens.schemas import LABELLED_SPLITS
from waferlens.sources.tables import read_table

USABLE_SCORES_SQL = """
SELECT DISTINCT run_id, epoch, split, row_pos, head_serial_num, label,
       logits[1]::DOUBLE AS logit_intact, logits[2]::DOUBLE AS logit_deformed,
       greatest(logit_intact, logit_deformed) AS top,
       exp(logit_intact - top) + exp(logit_deformed - top) AS total,
       exp(logit_intact - top) / total AS probability_intact,
       exp(logit_deformed - top) / total AS probability_deformation,
       (logit_deformed > logit_intact)::INTEGER AS peg_class
FROM logged_scores WHERE len(logits) = 2 AND isfinite(logits[1]) AND isfinite(logits[2])
"""
LOGGED_EPOCHS_SQL = """
SELECT DISTINCT run_id, epoch, val_acc AS logged_acc,
       if(isnan(val_acc), NULL, val_acc) AS val_acc, if(isnan(val_loss), NULL, val_loss) AS val_loss
FROM training_history
"""


def prediction_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a single keyed table of logits, probabilities and predicted classes for all runs."""
    workspace = Workspace(spark, data_dir)
    return workspace.stored(
        "predictions", metrics.predictions(workspace.read("logged_scores"))
    )


PREDICTION_STORE_SQL = (
    f"SELECT * EXCLUDE (label, top, total) FROM ({USABLE_SCORES_SQL})"
)


def epoch_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy and loss per run, epoch and split, averaged over rows and over batches."""
    scores = read_table(spark, data_dir, "logged_scores")
    return metrics.compute_epoch_metrics(
        scores.filter(col("split").isin(*LABELLED_SPLITS))
    )


EPOCH_METRICS_SQL = f"""
WITH examples AS (
    SELECT run_id, epoch, split, (peg_class = label)::INTEGER AS hit,
           ln(total) + (top - if(label = 1, logit_deformed, logit_intact)) AS loss,
           (row_number() OVER (PARTITION BY run_id, epoch, split ORDER BY row_pos) - 1) // 64 AS batch
    FROM ({USABLE_SCORES_SQL}) WHERE split IN ('train', 'val') AND label IN (0, 1)),
by_batch AS (
    SELECT run_id, epoch, split, count(*) AS n, sum(hit) AS hits, sum(loss) AS losses
    FROM examples GROUP BY run_id, epoch, split, batch)
SELECT run_id, epoch, split, sum(n)::BIGINT AS examples, count(*) AS batches,
       sum(hits) / sum(n) AS row_accuracy, sum(losses) / sum(n) AS row_loss,
       avg(hits / n) AS batch_accuracy, avg(losses / n) AS batch_loss
FROM by_batch GROUP BY run_id, epoch, split
"""


def best_epoch_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return each run's validation scores for its best and last epochs."""
    workspace = Workspace(spark, data_dir)
    val_scores = workspace.read("logged_scores").filter(col("split") == "val")
    epochs = workspace.scratch.materialize(
        metrics.select_best_and_last_epochs(val_scores)
    )
    return workspace.stored(
        "validation_scores", metrics.get_scores_for_epochs(val_scores, epochs)
    )


BEST_EPOCH_SCORES_SQL = f"""
WITH validated AS (FROM ({EPOCH_METRICS_SQL}) WHERE split = 'val'),
chosen AS (
    SELECT run_id, 'last' AS kind, max(epoch) AS epoch FROM validated GROUP BY run_id
    UNION ALL
    SELECT run_id, 'best', first(epoch ORDER BY round(batch_accuracy, 12) DESC, epoch)
    FROM validated WHERE batch_accuracy > 0 GROUP BY run_id)
SELECT run_id, kind, row_pos, epoch, head_serial_num, label, probability_deformation
FROM ({USABLE_SCORES_SQL}) JOIN chosen USING (run_id, epoch)
WHERE split = 'val' AND label IN (0, 1)
"""


def best_epoch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the epochs at which each run would save a checkpoint, and the best one, which is retained."""
    return history.checkpoint_epochs(read_table(spark, data_dir, "training_history"))


BEST_EPOCH_SQL = f"""
SELECT run_id, epoch, logged_acc AS val_acc, improved,
       improved AND epoch = max(epoch) FILTER (improved) OVER (PARTITION BY run_id) AS kept
FROM (
    SELECT *, coalesce(val_acc > greatest(0, max(val_acc) OVER (
        PARTITION BY run_id ORDER BY epoch ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)), false) AS improved
    FROM ({LOGGED_EPOCHS_SQL}))
"""


def early_stop_epoch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the epoch at which consecutive increases in validation loss would trigger early stopping for each run."""
    return history.stop_epochs(read_table(spark, data_dir, "training_history"))


EARLY_STOP_EPOCH_SQL = f"""
WITH rises AS (
    SELECT *, epoch >= 3 AND val_loss > lag(val_loss) OVER (PARTITION BY run_id ORDER BY epoch) AS rise
    FROM ({LOGGED_EPOCHS_SQL})),
streaks AS (
    SELECT *, count(*) FILTER (rise) OVER (PARTITION BY run_id ORDER BY epoch ROWS 4 PRECEDING) AS streak FROM rises)
SELECT run_id, min(epoch) FILTER (streak = 5) AS stop_epoch, max(epoch) AS last_epoch FROM streaks GROUP BY run_id
"""


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each run by its best checkpoint under early stopping."""
    return history.run_summaries(read_table(spark, data_dir, "training_history"))


RUN_SUMMARY_SQL = f"""
SELECT run_id, stop_epoch, count(*) AS epochs_run,
       first(epoch ORDER BY val_acc DESC, epoch) FILTER (val_acc > 0) AS kept_epoch,
       max(val_acc) FILTER (val_acc > 0) AS kept_acc,
       first(val_loss ORDER BY val_acc DESC, epoch) FILTER (val_acc > 0) AS kept_loss
FROM ({LOGGED_EPOCHS_SQL}) JOIN ({EARLY_STOP_EPOCH_SQL}) USING (run_id)
WHERE epoch <= coalesce(stop_epoch, last_epoch)
GROUP BY run_id, stop_epoch
"""


def learning_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot each run's per-epoch accuracy and loss into long format for plotting."""
    return history.learning_curves(read_table(spark, data_dir, "training_history"))


LEARNING_CURVES_SQL = """
SELECT DISTINCT run_id, epoch, series, if(isnan(value), NULL, value) AS value
FROM training_history UNPIVOT INCLUDE NULLS (value FOR series IN (train_loss, train_acc, val_loss, val_acc))
"""


def learning_rate_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct each run's learning rate per logged epoch, halving it when the validation loss plateaus."""
    return history.rate_schedules(
        read_table(spark, data_dir, "training_history"), DEFAULT_LEARNING_RATE
    )


LEARNING_RATE_SCHEDULE_SQL = f"""
WITH RECURSIVE numbered AS (
    SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY epoch) AS place FROM ({LOGGED_EPOCHS_SQL})
), replayed AS (
    SELECT run_id, epoch, 0::BIGINT AS place, 'infinity'::DOUBLE AS best, 0 AS stalled, false AS improved,
           NULL::DOUBLE AS learning_rate, {DEFAULT_LEARNING_RATE}::DOUBLE AS next_rate
    FROM numbered WHERE place = 1
    UNION ALL
    SELECT run_id, epoch, place, if(improved, val_loss, best), if(improved, 0, (stalled + 1) % 4), improved, rate,
           if(NOT improved AND stalled = 3 AND rate / 2 > 1e-8, rate / 2, rate)
    FROM (SELECT n.*, best, stalled, next_rate AS rate, coalesce(val_loss < best * 0.999, false) AS improved
          FROM replayed r JOIN numbered n ON n.run_id = r.run_id AND n.place = r.place + 1)
)
SELECT run_id, epoch, learning_rate, improved, next_rate < learning_rate AS halved, next_rate
FROM replayed WHERE place > 0
"""


def threshold_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute validation ROC curves: true and false positives per decision threshold, with deformed as positive."""
    return metrics.compute_threshold_curves(
        read_table(spark, data_dir, "logged_scores").filter(col("split") == "val")
    )


THRESHOLD_CURVE_SQL = f"""
SELECT run_id, epoch, row_number() OVER so_far AS position, margin,
       (sum(deformed) OVER so_far)::BIGINT AS caught, (sum(intact) OVER so_far)::BIGINT AS false_alarms,
       caught / nullif(sum(deformed) OVER whole, 0) AS catch_rate,
       false_alarms / nullif(sum(intact) OVER whole, 0) AS false_alarm_rate
FROM (
    SELECT run_id, epoch, logit_deformed - logit_intact AS margin, sum(label) AS deformed, sum(1 - label) AS intact
    FROM ({USABLE_SCORES_SQL}) WHERE split = 'val' AND label IN (0, 1) GROUP BY ALL)
WINDOW whole AS (PARTITION BY run_id, epoch), so_far AS (PARTITION BY run_id, epoch ORDER BY margin DESC)
"""
