"""Fine-tune a saved network with full-batch Adam, using the exact gradient over all training examples."""

from __future__ import annotations

from pyspark.sql import DataFrame

from waferlens.jobs.training import DEFAULT_LEARNING_RATE
from waferlens.operators.learning import loss_and_gradient
from waferlens.sources.checkpoints import (
    Checkpoint,
    EpochFigures,
    has_checkpoint,
    load_checkpoint,
    save_checkpoint,
)
from waferlens.vision.adam import AdamState
from waferlens.vision.models import Network

RUN_ID = "fine-tune"


def fine_tune(
    examples_df: DataFrame,
    network: Network,
    checkpoint_path: str,
    steps: int,
    learning_rate: float = DEFAULT_LEARNING_RATE,
    save_every: int = 25,
) -> list[EpochFigures]:
    """Train ``network`` for ``steps`` steps, saving a checkpoint every ``save_every`` steps and at the end.

    Returns the metrics after each step, with the step number as ``epoch``. Step 0 evaluates the initial network.
    """
    if has_checkpoint(examples_df.sparkSession, checkpoint_path):
        raise FileExistsError(
            f"{checkpoint_path} holds a checkpoint already; resume it or use a new location"
        )
    initial_state = AdamState.starting_at(network.flatten())
    return _run_gradient_descent(
        examples_df,
        network,
        initial_state,
        checkpoint_path,
        steps,
        learning_rate,
        save_every,
    )


def resume_fine_tuning(
    examples_df: DataFrame, checkpoint_path: str, steps: int, save_every: int = 25
) -> list[EpochFigures]:
    """Resume from the checkpoint at ``checkpoint_path`` and train until the total step count reaches ``steps``."""
    checkpoint = load_checkpoint(examples_df.sparkSession, checkpoint_path)
    return _run_gradient_descent(
        examples_df,
        checkpoint.network,
        checkpoint.optimiser,
        checkpoint_path,
        steps,
        checkpoint.figures.learning_rate,
        save_every,
    )


def _run_gradient_descent(
    examples_df: DataFrame,
    network: Network,
    state: AdamState,
    checkpoint_path: str,
    steps: int,
    learning_rate: float,
    save_every: int,
) -> list[EpochFigures]:
    history = []
    for step in range(state.steps, steps + 1):
        network = network.with_weights(state.weights)
        train_metrics, val_metrics, gradient = loss_and_gradient(examples_df, network)
        history.append(
            EpochFigures(RUN_ID, step, learning_rate, *train_metrics, *val_metrics)
        )
        if step == steps or (step and step % save_every == 0):
            save_checkpoint(
                examples_df.sparkSession,
                checkpoint_path,
                Checkpoint(history[-1], network, state),
            )
        state = state.step(gradient, learning_rate)
    return history
