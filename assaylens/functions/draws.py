"""Deterministic random draws derived from a seed and a row key.

``rand`` and ``randn`` depend on partitioning and row order, so a retried task or a resized cluster
would change the result. Hashing the key makes each row's draw reproducible across runs.
"""

import math
from itertools import accumulate

from pyspark.sql import Column
from pyspark.sql import functions as F

_MANTISSA_BITS = 52
# The Poisson(1) tail probability above this count is below the resolution of a 52-bit uniform draw.
_MAX_POISSON_COUNT = 17


def uniform(seed: int, salt: str, *key_cols: Column | str) -> Column:
    """Draw uniformly from the open interval (0, 1). Draws with different salts are independent."""
    bits = F.shiftrightunsigned(
        F.xxhash64(F.lit(f"{seed}:{salt}"), *key_cols), 64 - _MANTISSA_BITS
    )
    return (bits + 0.5) / float(2**_MANTISSA_BITS)


def normal(seed: int, salt: str, *key_cols: Column | str) -> Column:
    """Draw from the standard normal distribution using the Box-Muller transform."""
    radius = F.sqrt(-2 * F.log(uniform(seed, f"{salt} radius", *key_cols)))
    return radius * F.cos(math.tau * uniform(seed, f"{salt} angle", *key_cols))


def uniform_int(
    max_value: int, seed: int, salt: str, *key_cols: Column | str
) -> Column:
    """Draw an integer uniformly from 1 to ``max_value``, inclusive."""
    return F.ceil(uniform(seed, salt, *key_cols) * max_value)


def poisson_count(draw: Column) -> Column:
    """Convert a :func:`uniform` draw to a Poisson count with mean 1."""
    probabilities = (
        math.exp(-1) / math.factorial(count) for count in range(_MAX_POISSON_COUNT)
    )
    cdf_at_zero, *remaining_cdf = accumulate(probabilities)
    cases = F.when(draw < cdf_at_zero, 0)
    for count, cumulative in enumerate(remaining_cdf, start=1):
        cases = cases.when(draw < cumulative, count)
    return cases.otherwise(_MAX_POISSON_COUNT)
