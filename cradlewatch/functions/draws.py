"""Deterministic random values computed by hashing a seed, a salt and a row's key.

Unlike ``rand(seed)``, they do not depend on partitioning or row order, so task retries and
reruns on another cluster produce the same values.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_SEED = 42
_MANTISSA_BITS = 53


@dataclass(frozen=True)
class KeyedRandom:
    """Random number generator keyed on the ``key`` columns. Each salt gives independent values."""

    key: Sequence[str]
    seed: int = DEFAULT_SEED

    def bits(self, salt: str) -> Column:
        """Return 64 random bits as a signed integer."""
        return F.xxhash64(F.lit(f"{self.seed}:{salt}"), *self.key)

    def uniform(self, salt: str) -> Column:
        """Return a uniform random value in [0, 1)."""
        mantissa = F.shiftrightunsigned(self.bits(salt), 64 - _MANTISSA_BITS)
        return mantissa / float(2**_MANTISSA_BITS)

    def below(self, salt: str, upper_bound: int | Column) -> Column:
        """Return a random integer in [0, ``upper_bound``)."""
        return F.floor(self.uniform(salt) * upper_bound)
