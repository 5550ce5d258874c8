"""Tests for histogram-based forests: brute-force split checks, parity with MLlib, and training on large inputs."""

from unittest import mock

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql.functions import expr, lit

from holdfast.operators.binning import BINS, Binning, decode_bins, fit_binning
from holdfast.operators.counted_trees import (
    CellBlock,
    BinnedCells,
    TreeParams,
    TreePaths,
    Tree,
    _build_histograms,
    fit_trees,
)
from holdfast.operators.encoding import Encoding
from holdfast.operators.forest import Forest, ForestSettings, fit_forest
from tests.support import as_pandas, run_concurrently

ENCODING = Encoding(["x", "y"], {"plan": ["a", "b", "c"]})


def customers(spark, n_rows):
    df = spark.range(n_rows).selectExpr(
        "id",
        "id % 997 / 997 AS x",
        "id % 5 AS y",
        "get(array('a', 'b', 'c'), int(id % 4)) AS plan",
    )
    df = df.withColumn("rate", expr("0.05 + 0.3 * x + if(plan <=> 'b', 0.3, 0)"))
    return df.withColumn(
        "label", expr("int(pmod(xxhash64(id, 7), 10000) < rate * 10000)")
    )


@pytest.fixture
def counted(monkeypatch):
    monkeypatch.setattr("holdfast.operators.forest.COUNTED_ROWS", 0)


def test_large_input_trains_full_forest_without_caching_bootstrap_samples(spark):
    df = customers(spark, 1_000_001)
    with mock.patch.object(RandomForestRegressor, "fit", side_effect=AssertionError):
        forest = fit_forest(df, ENCODING, key="id", balanced=False)
    assert [len(tree.levels) - 1 for tree in forest.trees].count(8) > 150
    assert len(forest.trees) == len({tree.chance[0] for tree in forest.trees}) == 300
    # Bootstrapping all rows makes the root positive rate vary by its standard error; a subsample would vary more.
    root_rates = [tree.chance[0] for tree in forest.trees]
    assert np.std(root_rates) == pytest.approx(
        np.sqrt(np.mean(root_rates) * (1 - np.mean(root_rates)) / 1_000_001), rel=0.15
    )
    scored = as_pandas(forest.score(df.where("id < 3000")))
    assert (scored.churn_prob - scored.rate).abs().mean() < 0.02


def test_splits_match_brute_force_search_on_bootstrap_sample(spark):
    binning = Binning(ENCODING, [[0.01, 0.2, 0.4, 0.6, 0.8], [0.5, 1.5, 2.5, 3.5]])
    cells_df = binning.with_cell(customers(spark, 600), "cell").select("cell", "label")
    params = TreeParams(4, (0.7, 1.9), min_leaf_rows=25, seed=-3)
    encoded_cells, labels, counts = zip(
        *sorted(cells_df.groupBy("cell", "label").count().collect())
    )
    block = CellBlock(0, "".join(encoded_cells), labels, counts)

    def impurity(labels):
        weights = np.take(params.class_weights, labels)
        return weights @ (labels - np.average(labels, weights=weights)) ** 2

    def gain(labels, is_right):
        if min(is_right.sum(), (~is_right).sum()) < params.min_leaf_rows:
            return 0
        return (
            impurity(labels) - impurity(labels[is_right]) - impurity(labels[~is_right])
        )

    def check_subtree(tree_id, tree, node, level, bins, labels):
        assert tree.chance[node] == pytest.approx(
            np.average(labels, weights=np.take(params.class_weights, labels))
        )
        if level == 4:
            assert tree.left[node] == node
            return
        partial_tree = Tree(
            **vars(tree)
            | {"left": tree.left[: node + 1], "levels": tree.levels[: level + 1]}
        )
        features = params.candidates(tree_id, partial_tree)[-1]
        best_gain = max(
            gain(labels, bins[feature] >= threshold)
            for feature in features
            for threshold in range(BINS)
        )
        is_right = bins[tree.feature[node]] >= tree.cut[node]
        assert len(set(features)) == 2
        assert [tree.gain[node], gain(labels, is_right)] == pytest.approx(
            [best_gain, best_gain]
        )
        if tree.left[node] != node:
            for child, mask in enumerate([~is_right, is_right], tree.left[node]):
                check_subtree(
                    tree_id, tree, child, level + 1, bins[:, mask], labels[mask]
                )

    for tree_id, tree in enumerate(
        fit_trees(cells_df, params, n_trees=6, depth=4, min_blocks=1)
    ):
        sample_counts = block.draws(params.seed, tree_id)
        check_subtree(
            tree_id,
            tree,
            0,
            0,
            block.bins.repeat(sample_counts, axis=1),
            block.labels.repeat(sample_counts),
        )


@pytest.mark.parametrize("depth", [0, 3, 10])
def test_bitset_paths_and_histograms_match_per_cell_traversal_of_unbalanced_tree(depth):
    rng = np.random.default_rng(0)
    n_bins = np.array([BINS, BINS, 9, 1, *[2] * 38])
    n_cells = 1_003
    bins = rng.integers(n_bins, size=(n_cells, 42))
    labels = rng.integers(2, size=n_cells)
    encoded = (bins + ord("0")).astype(np.uint8).tobytes().decode()
    tree = Tree.root()
    nodes = np.zeros(n_cells, int)
    cell_ids = np.arange(n_cells)
    for _ in range(depth):
        frontier = np.arange(tree.levels[-1], len(tree.left))
        features = rng.integers(42, size=len(frontier))
        splits = {
            "node": frontier,
            "feature": features,
            "cut": rng.integers(n_bins[features]) + 1,
        }
        tree = tree.grown(
            splits
            | dict.fromkeys(
                ("gain", "chance", "lower", "upper"), 1.0 * (frontier % 5 != 4)
            )
        )
        nodes = tree.left[nodes] + (
            bins[cell_ids, tree.feature[nodes]] >= tree.cut[nodes]
        )
    paths = TreePaths(tree)
    assert list(paths.leaves[paths.of(BinnedCells(encoded, 42))]) == list(nodes)

    params = TreeParams(42, (1, 1), 1, 5)
    block = {"block": 0, "cells": encoded, "labels": labels, "counts": [3] * n_cells}
    candidates = params.candidates(0, tree)
    sample_counts = CellBlock(**block).draws(params.seed, 0)
    expected = np.zeros((7, len(candidates), 2, BINS), np.int64)
    for cell, node in enumerate(nodes - tree.levels[-1]):
        if node >= 0:
            expected[
                range(7), node, labels[cell], bins[cell, candidates[node]]
            ] += sample_counts[cell]
    (actual,) = _build_histograms(
        params, {0: tree}, [pa.RecordBatch.from_pylist([block])]
    )
    assert (
        pa.decompress(actual["tally"][0].as_py(), expected.nbytes, "zstd", asbytes=True)
        == expected.tobytes()
    )


@pytest.mark.parametrize("depth", [0, 4, 7])
def test_feature_bundling_gives_same_histograms_without_per_cell_candidate_lookup(
    depth, monkeypatch
):
    rng = np.random.default_rng(1)
    n_bins = np.array([BINS, BINS, 9, 1, *[2] * 36])

    def create_block(block_id, n_cells):
        encoded = (
            (rng.integers(n_bins, size=(n_cells, 40)) + ord("0"))
            .astype(np.uint8)
            .tobytes()
            .decode()
        )
        counts = rng.choice([1, 2, 7, 2**33], n_cells)
        return {
            "block": block_id,
            "cells": encoded,
            "labels": rng.integers(2, size=n_cells),
            "counts": counts,
        }

    def create_unbalanced_tree():
        tree = Tree.root()
        for _ in range(depth):
            frontier = np.arange(tree.levels[-1], len(tree.left))
            features = rng.integers(40, size=len(frontier))
            splits = {
                "node": frontier,
                "feature": features,
                "cut": rng.integers(n_bins[features]) + 1,
            }
            tree = tree.grown(
                splits
                | dict.fromkeys(
                    ("gain", "chance", "lower", "upper"), 1.0 * (frontier % 5 != 4)
                )
            )
        return tree

    batches = [
        pa.RecordBatch.from_pylist(
            [create_block(0, 2_001), create_block(5, 1), create_block(9, 300)]
        )
    ]
    params = TreeParams(40, (1, 1), 1, 5)
    trees = {tree_id: create_unbalanced_tree() for tree_id in range(3)}
    with mock.patch(
        "holdfast.operators.counted_trees._candidate_tally", side_effect=AssertionError
    ):
        bundled = list(_build_histograms(params, trees, batches))
    monkeypatch.setattr("holdfast.operators.counted_trees._BUNDLES_PER_CANDIDATE", 0)
    assert len(bundled) == 3 and bundled == list(
        _build_histograms(params, trees, batches)
    )


def test_cell_bootstrap_counts_match_per_row_sampling_distribution():
    counts = [1, 3, 4, 5, 900]
    block = CellBlock(0, "01234", [0] * 5, counts)
    sample_counts = np.array([block.draws(42, tree_id) for tree_id in range(5_000)])
    np.testing.assert_allclose(
        [sample_counts.mean(axis=0), sample_counts.var(axis=0)],
        [counts, counts],
        rtol=0.08,
    )
    np.testing.assert_allclose(np.corrcoef(sample_counts.T), np.eye(5), atol=0.05)


def test_histogram_forest_matches_mllib(spark, request):
    df = customers(spark, 20_000)
    settings = ForestSettings(depth=4)
    mllib_forest = fit_forest(df, ENCODING, settings, key="id")
    request.getfixturevalue("counted")
    forest = fit_forest(df, ENCODING, settings, key="id")
    scored = as_pandas(
        forest.score(mllib_forest.score(df.where("id < 2000"), "expected"))
    )
    assert (scored.churn_prob - scored.expected).abs().mean() < 0.015
    actual, expected = (
        {row[0]: row[1] for row in model.importances(spark).collect()}
        for model in (forest, mllib_forest)
    )
    assert actual == pytest.approx(expected, abs=0.04) and sum(
        actual.values()
    ) == pytest.approx(1)


def test_histogram_forest_is_unchanged_by_repartitioning_and_reloading(
    spark, tmp_path, monkeypatch, counted
):
    monkeypatch.setattr("holdfast.operators.counted_trees.CELLS_PER_BLOCK", 40)
    monkeypatch.setattr("holdfast.operators.binning.ROWS_PER_TASK", 700)
    train_df = customers(spark, 2_000)
    settings = ForestSettings(trees=7, depth=3)
    forest = fit_forest(train_df, ENCODING, settings, key="id")
    monkeypatch.setattr("holdfast.operators.counted_trees.BYTES_PER_TASK", 1_000)
    repartitioned = fit_forest(train_df.repartition(5), ENCODING, settings, key="id")
    forest.save(spark, f"{tmp_path}/forest")
    unseen_df = train_df.fillna({"plan": "new"})
    scores, *other_scores = (
        sorted(model.score(df).select("id", "churn_prob").collect())
        for model, df in [
            (forest, train_df),
            (repartitioned, train_df),
            (Forest.load(spark, f"{tmp_path}/forest"), unseen_df),
        ]
    )
    assert len(scores) == 2_000 and other_scores == [scores, scores]
    assert forest.score(train_df).columns == [*train_df.columns, "churn_prob"]


def test_single_class_or_constant_features_produce_no_splits(spark, counted):
    df = customers(spark, 400)
    settings = ForestSettings(trees=20)
    single_class, constant = run_concurrently(
        lambda: fit_forest(
            df.withColumn("label", lit(1)), ENCODING, settings, key="id"
        ),
        lambda: fit_forest(
            df.withColumn("x", lit(2)), Encoding(["x"], {}), settings, key="id"
        ),
    )
    for forest, expected_prob in [
        (single_class, 1),
        (constant, pytest.approx(0.5, abs=0.03)),
    ]:
        assert list(as_pandas(forest.score(df)).churn_prob.unique()) == [expected_prob]
        assert {row.importance for row in forest.importances(spark).collect()} == {0}


def test_binning_is_equal_frequency_despite_outlier_and_preserves_rare_flag(spark):
    df = spark.range(250_000).selectExpr(
        "id", "if(id = 5, 1.7e308, id * id) AS x", "int(id = 9) AS flag"
    )
    binning = fit_binning(df, 250_000, Encoding(["x", "flag"], {}), lit(1.0), "id")
    x, flag = decode_bins(
        "".join(as_pandas(binning.with_cell(df, "cell").select("cell")).cell), 2
    )
    np.testing.assert_allclose(np.bincount(x), [250_000 / BINS] * BINS, rtol=0.1)
    assert list(np.bincount(flag)) == [249_999, 1]
