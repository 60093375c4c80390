"""Random draws as functions of a seed and a key, so retries and repartitioning cannot change them."""

from __future__ import annotations

from functools import cache
from statistics import NormalDist

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    conv,
    lit,
    md5,
    pmod,
    shiftrightunsigned,
    substring,
    when,
    xxhash64,
)

from firmrisk.functions.columns import ColumnOrName, as_column

QUANTILE_BITS = 12
# From this mean on, a Poisson distribution is taken for a normal one.
LARGE_MEAN = 128


def random_bits(seed: int, purpose: str, *key: ColumnOrName) -> Column:
    """64 random bits per key. Draws for different purposes are independent."""
    return xxhash64(lit(f"{seed}:{purpose}"), *key)


def uniform(seed: int, purpose: str, *key: ColumnOrName) -> Column:
    """A draw from [0, 1)."""
    return shiftrightunsigned(random_bits(seed, purpose, *key), 11) / float(1 << 53)


def choice(n_options: int, seed: int, purpose: str, *key: ColumnOrName) -> Column:
    """A draw from 0 to `n_options` - 1."""
    return pmod(random_bits(seed, purpose, *key), lit(n_options))


def portable_hash(seed: int, key: ColumnOrName) -> Column:
    """The first 32 bits of the MD5 of '<seed>:<key>', which any other tool can reproduce."""
    digest = md5(concat(lit(f"{seed}:"), as_column(key).cast("string")))
    return conv(substring(digest, 1, 8), 16, 10).cast("bigint")


def hashed_split(key: ColumnOrName, test_share: float, seed: int) -> Column:
    """'test' for about `test_share` of the keys, else 'train'. A key keeps its side as data grows."""
    return when(
        portable_hash(seed, key) < int(test_share * (1 << 32)), "test"
    ).otherwise("train")


def hashed_fold(key: ColumnOrName, n_folds: int, seed: int) -> Column:
    """The key's cross-validation fold, or null for a null key."""
    return (portable_hash(seed, key) % n_folds).cast("int")


def splitmix64(keys: np.ndarray, salt: int) -> np.ndarray:
    """Inside a task: 64 random bits per whole-number key, by the SplitMix64 finalizer."""
    bits = keys.astype(np.uint64) + np.uint64((salt + 0x9E3779B97F4A7C15) % (1 << 64))
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        bits ^= bits >> shift
        bits *= factor
    return bits ^ (bits >> 31)


def sample_poisson(means: np.ndarray, bits: np.ndarray) -> np.ndarray:
    """Inside a task: a Poisson draw for each whole-number mean, from its 64 random bits."""
    by_mean, normal = _quantile_tables()
    steps = (bits >> (64 - QUANTILE_BITS)).view(np.int64)
    draws = by_mean.take((means << QUANTILE_BITS) + steps, mode="clip").astype(np.int64)
    large = np.flatnonzero(means >= LARGE_MEAN)
    draws[large] = np.rint(means[large] + np.sqrt(means[large]) * normal[steps[large]])
    return draws


@cache
def _quantile_tables() -> tuple[np.ndarray, np.ndarray]:
    """Evenly spaced quantiles of the Poisson distribution of each small mean, and of the normal one."""
    shares = (np.arange(1 << QUANTILE_BITS) + 0.5) / (1 << QUANTILE_BITS)
    masses = (
        np.cumprod(np.r_[np.exp(-mean), mean / np.arange(1, 2 * LARGE_MEAN)])
        for mean in range(LARGE_MEAN)
    )
    by_mean = np.array(
        [np.searchsorted(own.cumsum(), shares) for own in masses], np.uint8
    )
    return by_mean, np.array([NormalDist().inv_cdf(share) for share in shares])
