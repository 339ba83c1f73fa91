"""Lookup joins that handle skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspan.operators.blocks import block_rows

N_SALTS = 256

# Expected sample count for a key with one block of rows. The actual count is almost certain to
# reach a quarter of this, which is the skew detection threshold.
SAMPLES_PER_BLOCK = 64


def join_lookup_table(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    how: str = "inner",
    salt_by: str = "id",
) -> DataFrame:
    """Join ``df`` to a narrow ``lookup_df`` that has a bounded number of rows per join key.

    The lookup table is broadcast if it fits in one block. Otherwise, if sampling shows that a key
    may have a full block of rows, the join is salted with a hash of the ``salt_by`` column, and
    lookup rows are replicated for each salt present for their key. Sampling affects only partition
    balance, not the result. Both inputs are read more than once, so they should be materialized.
    """
    block_size = block_rows(df.sparkSession)
    if lookup_df.limit(block_size + 1).count() <= block_size:
        return df.join(F.broadcast(lookup_df), list(join_keys), how)
    sampled_keys = df.select(*join_keys).sample(
        min(SAMPLES_PER_BLOCK / block_size, 1.0), seed=0
    )
    key_counts = sampled_keys.groupBy(*join_keys).agg(F.count("*").alias("n_sampled"))
    if key_counts.filter(
        F.col("n_sampled") >= min(SAMPLES_PER_BLOCK, block_size) / 4
    ).isEmpty():
        return df.join(lookup_df, list(join_keys), how)
    salted_df = df.withColumn("key_salt", F.pmod(F.xxhash64(salt_by), F.lit(N_SALTS)))
    salted_lookup_df = (
        salted_df.select(*join_keys, "key_salt")
        .distinct()
        .join(lookup_df, list(join_keys))
    )
    return salted_df.join(salted_lookup_df, [*join_keys, "key_salt"], how).drop(
        "key_salt"
    )
