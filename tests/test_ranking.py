"""Test ranks, medians, lags and lookup joins across partitions against plain Python references."""

import random
import statistics
from collections import Counter

import pandas as pd
import pytest
from pyspark.sql.functions import desc, spark_partition_id

from holdfast.operators.groups import collapse_rare, rate_by_group
from holdfast.operators.lookups import lookup_join
from holdfast.operators.ranking import (
    exact_median,
    global_rank,
    with_previous_row,
    with_surrogate_key,
)
from tests.support import as_pandas, assert_same_rows, create_df

pytestmark = pytest.mark.usefixtures("many_partitions")

_rng = random.Random(1)
ROWS = [
    (key, _rng.choice(["hot", "hot", "a", None]), _rng.choice([1.0, 1.0, key / 7]))
    for key in range(900)
]


@pytest.fixture
def rows(spark):
    return create_df(spark, "key bigint, team string, x double", ROWS).repartition(7)


def test_rank_matches_sorting_and_spreads_ties_over_partitions(rows):
    ranking = global_rank(rows, [desc("x"), "key"])
    ranked = ranking.rows.select("key", "rank", spark_partition_id()).collect()
    sorted_rows = sorted(ROWS, key=lambda row: (-row[2], row[0]))
    assert {key: rank for key, rank, _ in ranked} == {
        row[0]: index + 1 for index, row in enumerate(sorted_rows)
    }
    assert ranking.count == len(ROWS)
    assert max(Counter(partition for *_, partition in ranked).values()) < len(ROWS) / 5


def test_tiers_and_top_bottom_fractions_for_small_groups(spark):
    groups = create_df(
        spark, "n int, key int", [(n, key) for n in range(1, 24) for key in range(n)]
    )
    ranking = global_rank(groups, ["key"], within="n")
    quantile_columns = {
        "tier": ranking.tier(),
        "top": ranking.top(0.3),
        "bottom": ranking.bottom(0.1),
    }
    for n, group in (
        as_pandas(ranking.rows.withColumns(quantile_columns))
        .sort_values("key")
        .groupby("n")
    ):
        assert list(group["rank"]) == list(range(1, n + 1))
        assert list(group.top) == [index < n * 3 // 10 for index in range(n)]
        assert list(group.bottom) == [index >= n - n // 10 for index in range(n)]
        # pd.qcut depends on rounding when a bin edge falls exactly on a rank, so use explicit tiers for those sizes.
        if n % 3 == 1:
            assert list(group.tier) == [1] + sorted([1, 2, 3] * (n // 3))
        else:
            assert list(group.tier) == list(pd.qcut(group["rank"], 3, labels=[1, 2, 3]))


def test_surrogate_keys_are_unique_and_independent_of_partitioning(rows):
    keyed = with_surrogate_key(rows.drop("key"), "id").collect()
    assert len({row.id for row in keyed}) == len(ROWS)
    assert_same_rows(
        with_surrogate_key(rows.drop("key").repartition(2), "id").collect(), keyed
    )


def test_median_is_exact_within_each_group(rows):
    teams = {team for _, team, _ in ROWS}
    expected = [
        (team, statistics.median(x for _, row_team, x in ROWS if row_team == team))
        for team in teams
    ]
    assert_same_rows(exact_median(rows, "x", "key", within="team").collect(), expected)


def test_previous_row_is_found_across_partitions(rows):
    actual = with_previous_row(rows.dropna(), ["team"], ["x", "key"], ["key"]).select(
        "key", "previous.key"
    )
    expected, last_key_by_team = {}, {}
    for key, team, _ in sorted(
        (row for row in ROWS if row[1]), key=lambda row: (row[2], row[0])
    ):
        expected[key], last_key_by_team[team] = last_key_by_team.get(team), key
    assert dict(actual.collect()) == expected


@pytest.mark.parametrize("broadcast_bytes", [0, 2**20], ids=["shuffled", "broadcast"])
def test_lookup_join_is_null_safe_and_avoids_hot_key_skew(
    spark, setting, rows, broadcast_bytes
):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    sizes = {"hot": 1, None: 2, "rare": 3, "unused": 4}
    input_df = rows.union(
        create_df(spark, "key bigint, team string, x double", [(-1, "rare", 0.0)])
    )
    lookup_df = create_df(spark, "team string, size int", sizes.items())
    joined = lookup_join(
        input_df, lookup_df, ["team"], "key", broadcast_bytes=broadcast_bytes
    )
    actual = joined.select("key", "size", spark_partition_id()).collect()
    assert_same_rows(
        [row[:2] for row in actual],
        [(-1, 3), *((key, sizes.get(team)) for key, team, _ in ROWS)],
    )
    assert max(Counter(partition for *_, partition in actual).values()) < len(ROWS) / 3


def test_rare_and_missing_categories_are_collapsed(spark):
    df = create_df(spark, "x string", zip(["a", "a", "c", "b", None]))
    assert [row.x for row in collapse_rare(df, "x", keep=2).collect()] == [
        "a",
        "a",
        "Other",
        "b",
        "Other",
    ]


def test_rate_by_group_is_empty_when_column_is_missing(spark):
    assert rate_by_group(create_df(spark, "label int", [(1,)]), "plan").collect() == []
