"""Reproducible random splits with exact sizes.

Rows are ordered by a hash of the seed and their key, so a split does not depend on row order, file layout
or task retries. ``randomSplit`` and ``sampleBy`` guarantee neither this nor exact sizes.
"""

import math
from collections import Counter
from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, xxhash64

from holdfast.functions.columns import lookup
from holdfast.operators.ranking import Ranking, to_exact_fraction, global_rank
from holdfast.sources.files import store_compactly

SEED = 42


def _rank_randomly(df: DataFrame, by: str, key: str, seed: int) -> Ranking:
    return global_rank(
        df, [xxhash64(lit(seed), key), key], "_draw", within=by, store=store_compactly
    )


def allocate_holdout_sizes(sizes: Mapping[Any, int], share: float) -> dict[Any, int]:
    """Allocate ``ceil(n * share)`` rows across strata by largest remainder. Ties go to the earlier stratum."""
    n_rows = sum(sizes.values())
    n_holdout = math.ceil(n_rows * to_exact_fraction(share))
    quotas = {stratum: n_holdout * size // n_rows for stratum, size in sizes.items()}
    by_remainder = sorted(
        sizes, key=lambda stratum: -(n_holdout * sizes[stratum] % n_rows)
    )
    for stratum in by_remainder[: n_holdout - sum(quotas.values())]:
        quotas[stratum] += 1
    return quotas


def stratified_split(
    df: DataFrame, by: str, key: str, test_share: float, seed: int = SEED
) -> DataFrame:
    """Add an ``is_test`` flag that is true for ``ceil(n * test_share)`` rows, stratified on ``by``."""
    return split_with_sizes(df, by, key, test_share, seed)[0]


def split_with_sizes(
    df: DataFrame, by: str, key: str, test_share: float, seed: int = SEED
) -> tuple[DataFrame, Counter, Counter]:
    """Return the ``stratified_split`` result with the total and training row counts per stratum."""
    ranking = _rank_randomly(df, by, key, seed)
    sizes = Counter(ranking.sizes)
    quotas = Counter(allocate_holdout_sizes(ranking.sizes, test_share))
    split_df = ranking.rows.withColumn(
        "is_test", col("_draw") <= lookup(by, quotas, "bigint")
    ).drop("_draw")
    return split_df, sizes, sizes - quotas


def stratified_folds(
    df: DataFrame, by: str, key: str, n_folds: int, seed: int = SEED
) -> DataFrame:
    """Add a 0-based ``fold`` column. Within each stratum of ``by``, fold sizes differ by at most one."""
    fold_index = ((col("_draw") - 1) % n_folds).cast("int")
    return (
        _rank_randomly(df, by, key, seed)
        .rows.withColumn("fold", fold_index)
        .drop("_draw")
    )
