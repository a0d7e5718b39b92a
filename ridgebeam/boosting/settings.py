"""Hyperparameters and search grids for boosted models."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, fields
from itertools import product

Grid = Mapping[str, Sequence[float]]


@dataclass(frozen=True)
class Settings:
    """Hyperparameters that control tree growth.

    Let G and H be the sums of a node's gradients and hessians (for squared error, the sum of
    prediction minus label, and the row count), and T = sign(G) * max(|G| - reg_alpha, 0). A leaf's
    value is ``-learning_rate * T / (H + reg_lambda)``. A split must increase the sum of
    ``T**2 / (H + reg_lambda)`` by more than ``min_split_gain`` and give each child an H of at
    least ``min_child_weight``. Each tree is trained on a new random fraction ``subsample`` of the
    rows, determined only by ``seed``, the tree index and each row's key.
    """

    n_trees: int = 100
    max_depth: int = 3
    learning_rate: float = 0.1
    reg_alpha: float = 0.0
    reg_lambda: float = 1.0
    base_score: float = 0.5
    min_split_gain: float = 0.0
    min_child_weight: float = 1.0
    subsample: float = 1.0
    seed: int = 42

    def __post_init__(self) -> None:
        if self.n_trees < 1:
            raise ValueError("a model needs at least one tree")
        if not 0 < self.subsample <= 1:
            raise ValueError(
                f"subsample must be above 0 and at most 1, but is {self.subsample}"
            )
        if self.seed >= 2**31:
            raise ValueError("seed must fit a 32-bit integer")
        for name, value in vars(self).items():
            if name != "base_score" and not value >= 0:
                raise ValueError(f"{name} must not be negative, but is {value}")


# The SQL type of each setting.
SETTING_TYPES = {
    field.name: "int" if field.type == "int" else "double" for field in fields(Settings)
}


@dataclass(frozen=True)
class FitSpec:
    """Specification of one model to train, optionally excluding the rows in fold ``holdout``."""

    settings: Settings
    holdout: int = -1


def expand_grid(grid: Grid) -> list[Settings]:
    """Return the Cartesian product of the grid values, with the last parameter varying fastest."""
    if empty_params := [name for name, values in grid.items() if not len(values)]:
        raise ValueError(f"the grid has no values for {', '.join(empty_params)}")
    return [Settings(**dict(zip(grid, values))) for values in product(*grid.values())]


# A fast preset, the best known settings for home prices, and the grid used to tune them.
QUICK_SETTINGS = Settings(n_trees=20, max_depth=5, learning_rate=0.3)
TUNED_SETTINGS = Settings(
    n_trees=100, max_depth=3, learning_rate=0.1, reg_alpha=1.0, reg_lambda=1.0
)
FULL_GRID: Grid = {
    "learning_rate": (0.5, 0.1),
    "max_depth": (3, 5, 7, 10),
    "n_trees": (50, 75, 100),
    "reg_alpha": (0.1, 0.5, 1.0),
    "reg_lambda": (0.1, 0.5, 1.0),
}
LEARNING_RATE_GRID: Grid = {
    "learning_rate": (0.5, 0.1),
    "max_depth": (3,),
    "n_trees": (100,),
    "reg_alpha": (1.0,),
    "reg_lambda": (1.0,),
}
