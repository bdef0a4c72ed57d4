"""Single-machine reference implementations of training example loading and mini-batch Adam."""

import numpy as np

from tests.support import by_hand, pictures


class ReferenceAdam:
    """A linear classification head trained locally with Adam. The bias is stored as the last weight."""

    def __init__(self, checkpoint):
        intact_weights = [*checkpoint.weights_intact, checkpoint.bias_intact]
        self.weights = np.array(
            [intact_weights, [*checkpoint.weights_deformed, checkpoint.bias_deformed]]
        )
        self.mean, self.square, self.steps = 0, 0, 0

    def probabilities(self, features):
        exp_logits = np.exp(np.c_[features, np.ones(len(features))] @ self.weights.T)
        return exp_logits / exp_logits.sum(axis=1, keepdims=True)

    def losses(self, features, labels):
        return -np.log(self.probabilities(features)[range(len(labels)), labels])

    def step(self, features, labels, learning_rate):
        errors = self.probabilities(features) - np.eye(2)[labels]
        gradient = (
            errors.T @ np.c_[features, np.ones(len(features))] / max(1, len(labels))
        )
        self.mean, self.square = (
            0.9 * self.mean + 0.1 * gradient,
            0.999 * self.square + 0.001 * gradient**2,
        )
        self.steps += 1
        denominator = np.sqrt(self.square / (1 - 0.999**self.steps)) + 1e-8
        self.weights -= learning_rate * self.mean / (1 - 0.9**self.steps) / denominator


def load_reference_examples(data_dir, manifest):
    labelled_images = by_hand.load_manifest_images(data_dir, manifest, labelled=True)
    features = np.array(
        [pictures.features(content) for _, content in labelled_images]
    ).reshape(-1, 588)
    return features, np.array([line.label for line, _ in labelled_images], int)
