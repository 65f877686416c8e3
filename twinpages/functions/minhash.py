"""MinHash signatures of index sets: a few hash functions with built-in array functions, many with numpy."""

from __future__ import annotations

import random
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

# Modulus of the hash family h(i) = ((1 + i) * a + b) mod p used by Spark ML's MinHashLSH.
MINHASH_PRIME = 2038074743

# The five fixed (a, b) coefficient pairs of the default signature.
DEFAULT_COEFFICIENTS: tuple[tuple[int, int], ...] = (
    (1562431131, 117392763),
    (1467211249, 102948884),
    (1839204121, 7364901),
    (954321087, 1432598765),
    (1288830023, 600418551),
)


def draw_coefficients(count: int, seed: int = 42) -> tuple[tuple[int, int], ...]:
    """``count`` reproducible (a, b) pairs with 1 <= a < p and 0 <= b < p."""
    rng = random.Random(seed)
    return tuple(
        (rng.randrange(1, MINHASH_PRIME), rng.randrange(0, MINHASH_PRIME)) for _ in range(count)
    )


def coefficients_for(count: int, seed: int = 42) -> tuple[tuple[int, int], ...]:
    """The fixed pairs first, then seeded draws, so signatures nest by length."""
    if count <= len(DEFAULT_COEFFICIENTS):
        return DEFAULT_COEFFICIENTS[:count]
    extra = draw_coefficients(count - len(DEFAULT_COEFFICIENTS), seed)
    return DEFAULT_COEFFICIENTS + extra


def _hash_function(a: int, b: int) -> Callable[[Column], Column]:
    """``((1 + i) * a + b) mod p`` of an index column, in 64-bit integers."""

    def apply(i: Column) -> Column:
        return ((i.cast("long") + F.lit(1)) * F.lit(a) + F.lit(b)) % F.lit(MINHASH_PRIME)

    return apply


def minhash_signature(indices: Column, coefficients=DEFAULT_COEFFICIENTS) -> Column:
    """Array of ``min_i ((1 + i) * a + b) mod p`` per (a, b), in 64-bit integers.

    An empty or null set gives a null signature: it has no minimum, and a
    join on it would match nothing.
    """
    values = [F.array_min(F.transform(indices, _hash_function(a, b))) for a, b in coefficients]
    return F.when(F.size(indices) > 0, F.array(*values))


# Elements that are hashed at once, few enough to stay in a processor's cache.
_ELEMENTS_AT_ONCE = 1 << 15


def _least_hashes(sets: pd.Series, coefficients) -> pd.Series:
    """The signature of each set of indices, None for an empty or missing one."""
    sizes = np.array([0 if s is None else len(s) for s in sets])
    filled = np.flatnonzero(sizes)
    ends = np.cumsum(sizes[filled])
    least = np.zeros((len(coefficients), len(sets)), np.int64)
    start = done = 0
    while start < len(filled):
        stop = max(start + 1, int(np.searchsorted(ends, done + _ELEMENTS_AT_ONCE, side="right")))
        rows = filled[start:stop]
        ordinals = np.concatenate([sets.iat[r] for r in rows]).astype(np.int64) + 1
        offsets = np.cumsum(sizes[rows]) - sizes[rows]
        for values, (a, b) in zip(least, coefficients):
            hashed = ordinals * a + b
            hashed -= hashed // MINHASH_PRIME * MINHASH_PRIME
            values[rows] = np.minimum.reduceat(hashed, offsets)
        start, done = stop, ends[stop - 1]
    return pd.Series([row if n else None for row, n in zip(np.ascontiguousarray(least.T), sizes)], dtype=object)


def long_signature(indices: Column, coefficients) -> Column:
    """``minhash_signature`` for many hash functions, for which array functions are slow.

    It counts as non-deterministic, so that a step that uses it several times doesn't compute it again.
    """

    @F.pandas_udf("array<bigint>")
    def signature(sets: pd.Series) -> pd.Series:
        return _least_hashes(sets, coefficients)

    return signature.asNondeterministic()(indices)


def band_keys(signature: Column, bands: int, rows_per_band: int) -> Column:
    """One bucket value per band; a band of several rows hashes its values together."""
    if rows_per_band == 1:
        return F.slice(signature, 1, bands)
    return F.array(
        *[
            F.xxhash64(F.lit(b), F.slice(signature, b * rows_per_band + 1, rows_per_band))
            for b in range(bands)
        ]
    )
