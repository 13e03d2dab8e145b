"""Deterministic pseudorandom values.

Each value is a hash of a key, so it is independent of row order, file layout and task retries, and duplicate
rows get the same value.
"""

from pyspark.sql import Column
from pyspark.sql.functions import lit, shiftrightunsigned, xxhash64

from cardsieve.functions.columns import ColumnOrName

DEFAULT_SEED = 42


def random_int64(key: ColumnOrName, salt: str, seed: int = DEFAULT_SEED) -> Column:
    """Return a pseudorandom 64-bit integer per key. Different salts produce independent values."""
    return xxhash64(lit(f"{salt}/{seed}"), key)


def random_uniform(key: ColumnOrName, salt: str, seed: int = DEFAULT_SEED) -> Column:
    """Return a uniform pseudorandom number in [0, 1) per key."""
    return shiftrightunsigned(random_int64(key, salt, seed), 11) / float(2**53)
