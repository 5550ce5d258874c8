"""Join per-group aggregates back to their source rows, handling skewed join keys."""

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    to_json,
    when,
    xxhash64,
)

from holdfast.functions.columns import all_of, quoted
from holdfast.runtime import materialize

BROADCAST_BYTES = 32 * 2**20
SALT_BUCKETS = 512


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    row_key: str,
    how: str = "left",
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Null-safe join ``df`` to ``lookup_df``, which must have one row per join key. ``how`` is left or inner.

    The lookup table is broadcast if its estimated size is at most ``broadcast_bytes``. Otherwise both sides are
    shuffled, and hot keys are salted by ``row_key`` to spread their rows across tasks.
    """
    output_cols = [
        *df.columns,
        *(column for column in lookup_df.columns if column not in join_keys),
    ]
    salt_col, prefix = (f"{name}_{uuid.uuid4().hex}" for name in ("salt", "found"))
    lookup_df = materialize(lookup_df)
    estimated_bytes = (
        lookup_df.agg(F.sum(octet_length(to_json(struct("*"))))).first()[0] or 0
    )
    if estimated_bytes <= broadcast_bytes:
        lookup_df = broadcast(lookup_df)
    else:
        df, lookup_df = _salt_hot_keys(df, lookup_df, join_keys, row_key, salt_col)
        join_keys = [*join_keys, salt_col]
    lookup_df = lookup_df.withColumnsRenamed(
        {key: f"{prefix}_{key}" for key in join_keys}
    )
    join_condition = all_of(
        col(key).eqNullSafe(col(f"{prefix}_{key}")) for key in join_keys
    )
    return df.join(lookup_df, join_condition, how).select(*map(quoted, output_cols))


def _salt_hot_keys(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    row_key: str,
    salt_col: str,
) -> tuple[DataFrame, DataFrame]:
    key_hash = xxhash64(*join_keys)
    key_counts = df.groupBy(key_hash.alias("digest")).count()
    # A hot key holds more than 1 / SALT_BUCKETS of the rows, so fewer than SALT_BUCKETS keys are collected.
    hot_keys = key_counts.filter(col("count") * SALT_BUCKETS > df.count()).collect()
    n_buckets = when(
        key_hash.isin([row.digest for row in hot_keys]), SALT_BUCKETS
    ).otherwise(1)
    return (
        df.withColumn(salt_col, pmod(F.hash(row_key), n_buckets)),
        lookup_df.withColumn(salt_col, explode(sequence(lit(0), n_buckets - 1))),
    )


def with_peer_churn_rate(
    customers: DataFrame, peer_cols: Sequence[str], key: str = "customer_id"
) -> DataFrame:
    """Add ``churn_prob``, the mean ``label`` of customers with the same values in ``peer_cols``.

    Use this when no model has been fitted. The results can be verified by hand.
    """
    rates = customers.groupBy(*peer_cols).agg(avg("label").alias("churn_prob"))
    return lookup_join(customers, rates, peer_cols, key)


def attach_scores(
    customers: DataFrame, scores: DataFrame, key: str = "customer_id"
) -> DataFrame:
    """Left join per-customer scores to customers. Customers without a score get nulls."""
    return customers.join(scores, key, "left")
