"""Exact global ranking without a single-partition window.

An unpartitioned window sends every row to one task. This module sorts the table across range partitions
instead, and adds each row's index within its partition to the row count of the preceding partitions. Ending
the sort order with a unique key avoids skew, even when a third of all rows share one value.
"""

from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from fractions import Fraction
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    lit,
    max_by,
    monotonically_increasing_id,
    shiftright,
    struct,
    to_json,
    xxhash64,
)

from holdfast.functions.columns import ColumnOrName, count_true, nested_literal, lookup
from holdfast.runtime import materialize

# monotonically_increasing_id() stores the row index in these low bits and the partition ID above them.
_ROW_INDEX_BITS = 33

Materializer = Callable[[DataFrame], DataFrame]


def to_exact_fraction(share: float) -> Fraction:
    """Convert a share such as 0.3 to a fraction, so that row counts derived from it are exact."""
    return Fraction(share).limit_denominator(1_000_000)


@dataclass(frozen=True)
class Ranking:
    """Ranked rows, with the rank in column ``name`` and the group sizes needed to compute cutoffs."""

    rows: DataFrame
    name: str
    within: str | None
    sizes: dict[Any, int]

    @property
    def count(self) -> int:
        """The total row count across all groups."""
        return sum(self.sizes.values())

    @property
    def size(self) -> Column:
        """The row count of each row's ranking group."""
        if self.within is None:
            return lit(self.count).cast("bigint")
        return lookup(self.within, self.sizes, "bigint")

    def top(self, share: float) -> Column:
        """Return a predicate for the first ``floor(n * share)`` rows."""
        return self._among_first(col(self.name), share)

    def bottom(self, share: float) -> Column:
        """Return a predicate for the last ``floor(n * share)`` rows."""
        return self._among_first(self.size - col(self.name) + 1, share)

    def middle(self) -> Column:
        """Return a predicate for the median row, or the middle two rows if the count is even."""
        return F.abs(col(self.name) * 2 - self.size - 1) <= 1

    def tier(self, n_tiers: int = 3) -> Column:
        """Return the 1-based, right-closed quantile bucket. Unlike ``ntile``, five rows split 2, 1, 2."""
        position = (col(self.name) - 1) * n_tiers
        span = self.size - 1
        return count_true(position > span * edge for edge in range(1, n_tiers)) + 1

    def _among_first(self, rank: Column, share: float) -> Column:
        fraction = to_exact_fraction(share)
        return rank * fraction.denominator <= self.size * fraction.numerator


def global_rank(
    df: DataFrame,
    order_by: Sequence[ColumnOrName],
    rank_col: str = "rank",
    within: str | None = None,
    store: Materializer = materialize,
) -> Ranking:
    """Assign 1-based row numbers sorted by ``order_by``, which should end with a unique key.

    ``within`` names a low-cardinality column, such as a label, whose groups are ranked separately.
    ``store`` materializes the sorted rows so that they are computed only once.
    """
    group_cols = [within] if within else []
    # Range boundaries are sampled, so row positions are only stable once materialized.
    sorted_df = store(
        df.orderBy(*group_cols, *order_by).withColumn(
            rank_col, monotonically_increasing_id()
        )
    )
    partition_id = shiftright(rank_col, _ROW_INDEX_BITS).cast("int")
    partition_stats = sorted_df.groupBy(
        partition_id.alias("_partition"), *group_cols
    ).agg(F.min(rank_col).alias("_first"), F.count("*").alias("_rows"))

    partition_offsets = []
    group_offsets = {}
    group_sizes = Counter()
    rows_seen = 0
    for stats in sorted(partition_stats.collect(), key=lambda stats: stats["_first"]):
        group = stats[within] if within else None
        partition_offsets += [rows_seen + 1 - stats["_first"]] * (
            stats["_partition"] + 1 - len(partition_offsets)
        )
        group_offsets.setdefault(group, rows_seen)
        group_sizes[group] += stats["_rows"]
        rows_seen += stats["_rows"]

    rank = (
        col(rank_col) + nested_literal(partition_offsets, "array<bigint>")[partition_id]
    )
    if within:
        rank -= lookup(within, group_offsets, "bigint")
    return Ranking(
        sorted_df.withColumn(rank_col, rank), rank_col, within, dict(group_sizes)
    )


def with_surrogate_key(df: DataFrame, key_col: str) -> DataFrame:
    """Add a surrogate key that depends only on row values, not on row order or file layout."""
    hashed = df.withColumns(
        {
            "_hash": xxhash64(to_json(struct("*"))),
            "_copy": monotonically_increasing_id(),
        }
    )
    return global_rank(materialize(hashed), ["_hash", "_copy"], key_col).rows.drop(
        "_hash", "_copy"
    )


def exact_median(df: DataFrame, value_col: str, key: str, within: str) -> DataFrame:
    """Return the non-null ``median`` per ``within`` group. Spark's ``median`` buffers a group in one task."""
    non_null_df = df.select(within, value_col, key).filter(col(value_col).isNotNull())
    ranking = global_rank(non_null_df, [value_col, key], within=within)
    return (
        ranking.rows.filter(ranking.middle())
        .groupBy(within)
        .agg(avg(value_col).alias("median"))
    )


def with_previous_row(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    columns: Sequence[str],
) -> DataFrame:
    """Add a ``previous`` struct with ``columns`` from the key's preceding row, or null for its first row.

    Equivalent to ``lag``, but safe for skewed keys whose history may not fit in one task.
    """
    ranked = global_rank(df, [*keys, *order_by], "_place").rows
    lagged = ranked.select(
        *keys, (col("_place") + 1).alias("_place"), struct(*columns).alias("previous")
    )
    return ranked.join(lagged, [*keys, "_place"], "left").drop("_place")


def latest_by_key(
    df: DataFrame, key: str, order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the latest row per key by ``order_by``. Map-side aggregation avoids skew from hot keys."""
    value_cols = [column for column in df.columns if column != key]
    latest = max_by(struct(*value_cols), struct(*order_by))
    return df.groupBy(key).agg(latest.alias("latest")).select(key, "latest.*")
