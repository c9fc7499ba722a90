"""Flag or filter rows by whether their key exists in another table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The Bloom filter is capped at 2**22 64-bit words regardless of key count, so it can always be broadcast.
BLOOM_INDEX_BITS = 22


def flag_members(
    df: DataFrame, lookup_df: DataFrame, key: str, flag_col: str
) -> DataFrame:
    """Add a non-null boolean ``flag_col`` indicating whether the row's ``key`` exists in ``lookup_df``.

    Unlike a left join, this needs no deduplication, as duplicate keys in ``lookup_df`` cannot fan out rows.
    """
    # Alias both sides: an unqualified name resolves to the inner table even when marked as outer.
    matches = lookup_df.alias("others").filter(
        F.col(f"others.{key}") == F.col(f"flagged.{key}").outer()
    )
    return df.alias("flagged").withColumn(flag_col, matches.exists())


def apply_bloom_filter(df: DataFrame, lookup_df: DataFrame, key: str) -> DataFrame:
    """Keep rows whose ``key``, a 64-bit hash, is in ``lookup_df``, plus some false positives. ``df`` is not shuffled.

    Use as a prefilter before a selective join. A key's high bits select a word, and its low bits select three
    bits within that word.
    """
    word_idx = F.shiftrightunsigned(key, 64 - BLOOM_INDEX_BITS).alias("_cell")
    mask = " | ".join(
        f"shiftleft(1L, int(shiftright({key}, {shift}) & 63))" for shift in (0, 6, 12)
    )
    bloom_filter = lookup_df.groupBy(word_idx).agg(F.expr(f"bit_or({mask}) AS _set"))
    return (
        df.select("*", word_idx)
        .join(F.broadcast(bloom_filter), "_cell")
        .filter(f"({mask}) & ~_set = 0")
        .drop("_cell", "_set")
    )
