"""Multi-limb fixed-point encoding of gradients, so that sums are exact in any order.

The unit is the least significant bit of the smallest label, and the largest label determines the
number of limbs. Larger labels or more rows therefore add limbs and never lose precision.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

# Sums are squared as doubles, so they are scaled to at most about this many integer bits. Bits
# more than twice this many positions below the largest label can't affect the result.
_SQUARABLE_BITS = 450
MAX_DIGITS = 2 * _SQUARABLE_BITS


class LimbLayout(NamedTuple):
    """The layout of a column of sums: gradient limbs, hessian (curvature) limbs, then row count.

    Less significant limbs come first. Without hessian limbs, the row count is used as the hessian.
    """

    bits: int
    gradient: int
    curvature: int

    @classmethod
    def needed(
        cls, gradient_bits: int, hessian_bits: int, block_rows: int, total_rows: int
    ) -> LimbLayout:
        """Size the limbs so that block sums are exact as doubles and table sums fit in 64 bits."""
        limb_bits = min(53 - block_rows.bit_length(), 62 - total_rows.bit_length())
        return cls(
            limb_bits, -(-gradient_bits // limb_bits), -(-hessian_bits // limb_bits)
        )

    @classmethod
    def of(cls, rules: np.ndarray) -> LimbLayout:
        return cls(*rules["limbs"][0].tolist())

    @property
    def width(self) -> int:
        return self.gradient + self.curvature + 1

    @property
    def shift(self) -> int:
        """Scale exponent: a gradient unit in :meth:`join` is ``2 ** shift`` lowest-limb units."""
        return max(self.bits * self.gradient - _SQUARABLE_BITS, 0)

    def split(self, derivatives: Sequence[np.ndarray]) -> np.ndarray:
        """Encode gradients and any hessians, in :meth:`join` units, as integer-valued limb rows."""
        encoded = np.empty((self.width - 1, len(derivatives[0])))
        scales = 2.0**self.shift, 1.0
        for limbs, values, scale in zip(
            np.split(encoded, [self.gradient]), derivatives, scales
        ):
            remainder = values * scale
            for i in range(len(limbs) - 1, 0, -1):
                np.rint(remainder * 2.0 ** (-self.bits * i), out=limbs[i])
                remainder -= limbs[i] * 2.0 ** (self.bits * i)
            np.rint(remainder, out=limbs[0])
        return encoded

    def join(self, sums: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Decode each column of ``sums`` into its gradient and hessian, as doubles."""
        hessian = sums[self.gradient : -1] if self.curvature else sums[-1:]
        return self._joined(sums[: self.gradient], self.shift), self._joined(hessian, 0)

    def _joined(self, limbs: np.ndarray, shift: int) -> np.ndarray:
        total = limbs[-1] * 2.0 ** (self.bits * (len(limbs) - 1) - shift)
        for i in range(len(limbs) - 2, -1, -1):
            total += limbs[i] * 2.0 ** (self.bits * i - shift)
        return total
