"""Hash-based surrogate keys and fingerprints."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def surrogate_key(*key_cols: Column) -> Column:
    """Return a non-negative 64-bit hash key that depends only on the input values and their order.

    Facts and dimensions compute it independently, so loading a fact needs no lookup join. The hash skips
    null inputs: replace nulls first, or (null, x) and (x, null) will collide.
    """
    return F.abs(F.xxhash64(*key_cols))


def fingerprint(prefix: str, *key_cols: str) -> dict[str, Column]:
    """Return a 128-bit hash as two columns, to replace wide, non-null key columns in shuffles and joins.

    With a trillion distinct keys, the probability of any collision is below one in 10**14.
    """
    return {
        f"{prefix}_{half}": F.xxhash64(F.lit(half), *key_cols)
        for half in ("high", "low")
    }
