"""Objective functions for boosting. Margins have shape (n_outputs, n_rows)."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

_DOUBLE_DIGITS = 53
_FRACTION_DIGITS = 37


@dataclass(frozen=True)
class SquaredError:
    """Regression objective. The hessian is always 1, so row counts serve as hessian sums."""

    outputs = 1
    curvature_digits = 0

    def start(self, base_score: float) -> float:
        return base_score

    def gradient_digits(
        self,
        min_label: float,
        max_label: float,
        min_magnitude: float,
        base_score: float,
    ) -> range:
        """Return the range of bit positions needed to represent the gradients.

        It runs from the least significant bit of ``min_magnitude``, the smallest non-zero absolute
        label, to above the initial gradients, since boosting doesn't increase their root mean
        square. It also has enough precision for the base score, to handle labels of 0.
        """
        max_exponent = (
            math.frexp(max(abs(min_label), abs(max_label), abs(base_score)))[1] + 2
        )
        zero_label_exponent = math.frexp(base_score)[1] - _FRACTION_DIGITS
        return range(
            min(math.frexp(min_magnitude)[1] - _DOUBLE_DIGITS, zero_label_exponent),
            max_exponent,
        )

    def predict(self, margins: np.ndarray) -> np.ndarray:
        return margins

    def derivatives(
        self, margins: np.ndarray, label: np.ndarray, output: int
    ) -> list[np.ndarray]:
        return [margins[0] - label]

    def loss(self, margins: np.ndarray, label: np.ndarray) -> np.ndarray:
        return (margins[0] - label) ** 2


@dataclass(frozen=True)
class CrossEntropy:
    """Classification objective for zero-based class labels.

    Each boosting round fits one logistic tree (binary) or one softmax tree per class (multiclass).
    """

    n_classes: int = 2
    curvature_digits = _FRACTION_DIGITS

    @property
    def outputs(self) -> int:
        return 1 if self.n_classes == 2 else self.n_classes

    def start(self, base_score: float) -> float:
        return math.log(base_score / (1 - base_score))

    def gradient_digits(
        self,
        min_label: float,
        max_label: float,
        min_magnitude: float,
        base_score: float,
    ) -> range:
        if min_label < 0 or max_label >= self.n_classes:
            raise ValueError(
                f"class labels must lie between 0 and {self.n_classes - 1}"
            )
        return range(-_FRACTION_DIGITS, 0)

    def predict(self, margins: np.ndarray) -> np.ndarray:
        """Return one row of probabilities per class."""
        if self.outputs == 1:
            margins = np.vstack([np.zeros_like(margins), margins])
        exp_margins = np.exp(margins - margins.max(axis=0))
        return exp_margins / exp_margins.sum(axis=0)

    def derivatives(
        self, margins: np.ndarray, label: np.ndarray, output: int
    ) -> list[np.ndarray]:
        # Softmax updates all classes simultaneously, so each tree takes half a Newton step.
        target, damping = (1, 1.0) if self.outputs == 1 else (output, 2.0)
        probability = self.predict(margins)[target]
        return [
            probability - (label == target),
            damping * probability * (1 - probability),
        ]

    def loss(self, margins: np.ndarray, label: np.ndarray) -> np.ndarray:
        probability = self.predict(margins)[
            label.astype(np.intp), np.arange(len(label))
        ]
        return -np.log(np.maximum(probability, np.finfo(float).tiny))


Objective = SquaredError | CrossEntropy
SQUARED_ERROR = SquaredError()
