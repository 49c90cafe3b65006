"""Deterministic pseudorandom values derived from a seed, a salt and a row id.

Unlike ``rand``, the values are stable across partitioning, row order and task retries.
Different salts produce independent values.
"""

from pyspark.sql import Column
from pyspark.sql.functions import lit, shiftrightunsigned, xxhash64

DEFAULT_SEED = 42

_DOUBLE_PRECISION_BITS = 53


def seeded_hash(row_id: Column, seed: int, salt: str) -> Column:
    """Return a uniform 64-bit hash. Distinct integer ids never collide: the hash is one-to-one on a single long."""
    return xxhash64(lit(f"{seed}:{salt}"), row_id.cast("bigint"))


def seeded_uniform(row_id: Column, seed: int, salt: str) -> Column:
    """Return a uniformly distributed double in [0, 1)."""
    bits = shiftrightunsigned(
        seeded_hash(row_id, seed, salt), 64 - _DOUBLE_PRECISION_BITS
    )
    return bits / float(2**_DOUBLE_PRECISION_BITS)
