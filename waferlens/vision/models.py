"""Image classification models used by the scoring and training jobs."""

from __future__ import annotations

import copy
from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping, Sequence
from typing import Protocol, Self

import numpy as np

from waferlens.vision import transforms

Tensors = Mapping[str, np.ndarray]


class Classifier(Protocol):
    """A picklable model that scores a batch of decoded images."""

    def logits(self, images: Sequence[np.ndarray]) -> np.ndarray:
        """Return one row of two logits (intact, deformed) for each ``(height, width, channels)`` image."""


class Network(ABC):
    """A trainable classifier with named parameter ``tensors`` and a forward pass that supports backpropagation."""

    tensors: Tensors
    # Maximum number of examples per forward pass in training; larger batches use gradient accumulation.
    examples_at_once: int

    @abstractmethod
    def prepare(self, images: Sequence[np.ndarray]) -> np.ndarray:
        """Preprocess images into ``(n, 3, rows, columns)`` inputs; reversing the last axis flips them horizontally."""

    @abstractmethod
    def forward(
        self, inputs: np.ndarray
    ) -> tuple[np.ndarray, Callable[[np.ndarray], Tensors]]:
        """Return the logits and a backward function that maps logit gradients to parameter gradients."""

    @abstractmethod
    def settings(self) -> dict:
        """Return the constructor arguments other than the tensors as a JSON-serialisable dict."""

    def predict(self, inputs: np.ndarray) -> np.ndarray:
        """Return the logits for preprocessed inputs."""
        return self.forward(inputs)[0]

    def logits(self, images: Sequence[np.ndarray]) -> np.ndarray:
        """Return the logits for decoded images."""
        return self.predict(self.prepare(images))

    def flatten(self, tensors: Tensors | None = None) -> np.ndarray:
        """Concatenate the network's tensors, or tensors with the same keys (e.g. gradients), into a new vector."""
        return np.concatenate(
            [(tensors or self.tensors)[name].ravel() for name in sorted(self.tensors)]
        )

    def unflatten(self, vector: np.ndarray) -> Tensors:
        """Invert `flatten`, returning the named tensors as views of ``vector``."""
        names = sorted(self.tensors)
        parts = np.split(
            vector, np.cumsum([self.tensors[name].size for name in names])[:-1]
        )
        return {
            name: part.reshape(self.tensors[name].shape)
            for name, part in zip(names, parts)
        }

    def with_weights(self, weights: np.ndarray) -> Self:
        """Return a copy of the network with the given weights, ordered as in `flatten`."""
        network = copy.copy(self)
        network.tensors = self.unflatten(
            weights.astype(next(iter(self.tensors.values())).dtype, copy=False)
        )
        return network


class LinearHead(Network):
    """A two-class linear head on patch means: ``weight`` has shape ``(2, 588)`` and ``bias`` has shape ``(2,)``.

    ``centre`` is a non-trainable offset subtracted from the features first. It could be folded into the bias, but
    images of the same part are so similar that Adam needs several times as many steps without centring.
    """

    examples_at_once = 4096

    def __init__(self, tensors: Tensors, centre: Sequence[float] | float = 0.0):
        self.tensors = {
            name: np.asarray(tensors[name], np.float64) for name in ("weight", "bias")
        }
        self.centre = np.asarray(centre, np.float64)
        if self.tensors["weight"].shape != (2, transforms.FEATURE_COUNT):
            raise ValueError(
                f"Expected {transforms.FEATURE_COUNT} weights for each of two classes"
            )

    @classmethod
    def untrained(cls, mean_features: np.ndarray) -> LinearHead:
        """Create a zero-initialised head centred on the average of ``mean_features`` and its horizontal flip."""
        mean = mean_features.reshape(transforms.FEATURE_SHAPE)
        tensors = {
            "weight": np.zeros((2, transforms.FEATURE_COUNT)),
            "bias": np.zeros(2),
        }
        return cls(tensors, (mean + mean[..., ::-1]).ravel() / 2)

    def prepare(self, images):
        return transforms.compute_patch_means(images)

    def forward(self, inputs):
        features = inputs.reshape(len(inputs), -1) - self.centre
        # Unlike matmul, einsum sums each row in the same order regardless of which batch it is in.
        logits = (
            np.einsum("nf,cf->nc", features, self.tensors["weight"])
            + self.tensors["bias"]
        )
        return logits, lambda grad_logits: {
            "weight": grad_logits.T @ features,
            "bias": grad_logits.sum(axis=0),
        }

    def settings(self):
        return {"centre": self.centre.tolist()}


class OnnxClassifier:
    """A network exported to ONNX that takes float32 inputs of shape ``(n, 3, 224, 224)``.

    ``output`` is the name of the logits output and defaults to the last output. ``providers`` selects the device.
    Requires ``onnxruntime`` on the executors.
    """

    def __init__(
        self,
        graph: bytes,
        output: str | None = None,
        providers: Sequence[str] = ("CPUExecutionProvider",),
    ):
        self._graph = graph
        self._output = output
        self._providers = list(providers)
        self._runtime = None

    def __getstate__(self) -> dict:
        return {**self.__dict__, "_runtime": None}

    def logits(self, images: Sequence[np.ndarray]) -> np.ndarray:
        """Return the logits for decoded images. The graph is loaded lazily on the worker."""
        if self._runtime is None:
            import onnxruntime

            options = onnxruntime.SessionOptions()
            # Spark already runs one task per core.
            options.intra_op_num_threads = 1
            self._runtime = onnxruntime.InferenceSession(
                self._graph, options, self._providers
            )
        inputs = {
            self._runtime.get_inputs()[0].name: transforms.preprocess_images(images)
        }
        return self._runtime.run(
            [self._output or self._runtime.get_outputs()[-1].name], inputs
        )[0]
