"""Deterministic pseudo-random values derived from a seeded hash of the row key.

Unlike ``rand`` and ``sample``, these do not depend on partitioning or row order, so results are
reproducible across task retries and clusters. Each ``purpose`` salts the hash to give an independent sequence.
"""

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from staywise.settings import SEED


def random_bits(key: Column | str, purpose: str, seed: int = SEED) -> Column:
    """Return a uniformly distributed 64-bit integer."""
    return F.xxhash64(F.lit(f"{purpose}:{seed}"), key)


def random_int_below(
    bound: Column | int, key: Column | str, purpose: str, seed: int = SEED
) -> Column:
    """Return a uniformly distributed integer in [0, ``bound``)."""
    return F.pmod(random_bits(key, purpose, seed), F.lit(bound))


def random_fraction(key: Column | str, purpose: str, seed: int = SEED) -> Column:
    """Return a uniformly distributed double in [0, 1)."""
    return F.shiftrightunsigned(random_bits(key, purpose, seed), 11) / float(2**53)


def mix(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finaliser to unsigned 64-bit integers, for use inside a task."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)
