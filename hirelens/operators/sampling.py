"""Reproducible random samples of an exact size."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_SEED = 42


def sample_exact(
    df: DataFrame, size: int, key_cols: Sequence[str], seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample ``size`` rows without replacement, or return all rows if there are fewer.

    Selects the rows with the lowest seeded hashes of their unique ``key_cols``, so the sample does not
    depend on row order, partitioning or retries. Hashes far above the expected cutoff are filtered out
    at the scan; otherwise every task would send ``size`` rows to the final merge. The margin is wide
    enough that the probability of dropping a row that belongs in the sample is below 1e-30. Only hashes
    and keys are merged to find the cutoff. Full rows are then filtered without a shuffle.
    """
    row_hash = F.xxhash64(F.lit(seed), *key_cols)
    prefilter_fraction = (size + 20 * math.sqrt(size) + 200) / max(df.count(), 1)
    if prefilter_fraction < 1:
        df = df.filter(row_hash <= int(prefilter_fraction * 2**64) - 2**63)
    sort_keys = df.select(F.struct(row_hash.alias("_ticket"), *key_cols).alias("place"))
    cutoff = sort_keys.orderBy("place").limit(size).select(F.max("place")).scalar()
    return df.filter(F.struct(row_hash.alias("_ticket"), *key_cols) <= cutoff)
