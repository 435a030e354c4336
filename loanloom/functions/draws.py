"""Deterministic random draws that depend only on a row's key and a seed.

`rand()` depends on partitioning, so a retried task or a rewritten table would get different values.
Hashing the key makes each draw reproducible across runs and clusters.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_SEED = 42


@dataclass(frozen=True)
class KeyedRandom:
    """Random draws for rows identified by `keys`. Draws with different names are independent."""

    keys: Sequence[str]
    seed: int = DEFAULT_SEED

    def uniform(self, name: str) -> Column:
        """Draw from the uniform distribution on [0, 1)."""
        return F.shiftrightunsigned(self._bits(name), 11) / 2**53

    def integer(self, name: str, below: int) -> Column:
        """Draw an integer uniformly from 0 (inclusive) to `below` (exclusive)."""
        return F.pmod(self._bits(name), F.lit(below))

    def normal(self, name: str, mean: float = 0.0, stddev: float = 1.0) -> Column:
        """Draw from a normal distribution using the Box-Muller transform."""
        radius = F.sqrt(-2 * F.log1p(-self.uniform(f"{name}/radius")))
        angle = 2 * math.pi * self.uniform(f"{name}/angle")
        return mean + stddev * radius * F.cos(angle)

    def beta(self, name: str, a: int, b: int) -> Column:
        """Draw from Beta(a, b) for integer a and b, as the a-th smallest of a + b - 1 uniform draws."""
        draws = [self.uniform(f"{name}/{i}") for i in range(a + b - 1)]
        return F.sort_array(F.array(*draws))[a - 1]

    def choice(self, name: str, probabilities: Mapping[str | int, float]) -> Column:
        """Draw a key of `probabilities` with its probability. The last key takes the remainder."""
        draw, (*thresholds, _) = self.uniform(name), accumulate(probabilities.values())
        return F.lit(list(probabilities))[
            sum((draw >= threshold).cast("int") for threshold in thresholds)
        ]

    def poisson(self, name: str, mean: float, most: int) -> Column:
        """Draw from a Poisson distribution, capping the result at `most`."""
        probabilities = {
            k: math.exp(-mean) * mean**k / math.factorial(k) for k in range(most + 1)
        }
        return self.choice(name, probabilities)

    def _bits(self, name: str) -> Column:
        return F.xxhash64(F.lit(f"{self.seed}/{name}"), *self.keys)
