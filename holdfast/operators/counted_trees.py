"""Histogram-based random forest training, for tables where MLlib's per-row bootstrap weights cost too much to store.

Rows are counted by cell (binned feature vector) and label, and the counts are materialized in blocks. Each Spark job
then grows all trees by one level: tasks build histograms by node, label, feature and bin, which are shuffled by tree
and merged to select the splits.

Training follows MLlib: a Poisson bootstrap weight per row and tree, sqrt(n_features) candidate features per node,
splits that maximize the decrease in weighted Gini impurity, and a minimum number of sampled rows per leaf. Bootstrap
weights are deterministic given the seed, tree and block, so they are regenerated at each level instead of stored.
Histograms hold integer counts, so merge order does not affect the result.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    collect_list,
    lit,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from holdfast.errors import InputError
from holdfast.operators.binning import BINS, decode_bins
from holdfast.runtime import materialize
from holdfast.shipping import distribute_library

# Sized so that a block's arrays fit in the CPU cache.
CELLS_PER_BLOCK = 25_000
BYTES_PER_TASK = 32 * 2**20

_SPLITS_SCHEMA = "tree long, node long, feature long, cut long, gain double, chance double, lower double, upper double"
# For cells with at most this many rows, sampling per row is faster than one Poisson draw per cell.
_SMALL_ROW_COUNT = 4
# A bin combination plus the label must fit in one byte.
_MAX_COMBINATIONS = 128
# Sized so that a bundle's counters fit in the CPU cache.
_MAX_COUNTERS = 2**14
# Looking up one candidate feature for every cell's node costs about as much as counting this many bundles.
_BUNDLES_PER_CANDIDATE = 2


@dataclass(frozen=True)
class Tree:
    """A decision tree stored as parallel node arrays in level order.

    A cell goes to the right child (``left + 1``) if its ``feature`` bin is at least ``cut``, and to ``left`` otherwise.
    Leaves point to themselves. ``gain`` is a split's impurity decrease, ``chance`` is a node's probability of label 1,
    and ``levels`` holds the index of the first node in each level.
    """

    feature: np.ndarray
    cut: np.ndarray
    left: np.ndarray
    gain: np.ndarray
    chance: np.ndarray
    levels: np.ndarray

    @classmethod
    def root(cls) -> "Tree":
        return cls(*map(np.array, ([0], [BINS], [0], [0.0], [0.0], [0])))

    def grown(self, splits: dict[str, np.ndarray]) -> "Tree":
        """Return a copy with the best split applied to each deepest-level node, skipping splits with no gain."""
        has_gain = splits["gain"] > 0
        n_nodes = len(self.left)
        parents = splits["node"][has_gain]
        n_children = 2 * has_gain.sum()
        tree = Tree(
            np.pad(self.feature, (0, n_children)),
            np.pad(self.cut, (0, n_children), constant_values=BINS),
            np.r_[self.left, n_nodes : n_nodes + n_children],
            np.pad(self.gain, (0, n_children)),
            np.r_[
                self.chance, np.c_[splits["lower"], splits["upper"]][has_gain].ravel()
            ],
            np.r_[self.levels, n_nodes] if n_children else self.levels,
        )
        tree.chance[splits["node"]] = splits["chance"]
        tree.left[parents] = np.arange(n_nodes, n_nodes + n_children, 2)
        for name in ("feature", "cut", "gain"):
            getattr(tree, name)[parents] = splits[name][has_gain]
        return tree


@dataclass(frozen=True)
class TreeParams:
    """Training parameters shared by all trees in a forest. ``class_weights`` holds the weights for labels 0 and 1."""

    n_features: int
    class_weights: tuple[float, float]
    min_leaf_rows: int
    seed: int

    @property
    def n_candidates(self) -> int:
        return math.ceil(math.sqrt(self.n_features))

    def candidates(self, number: int, tree: Tree) -> np.ndarray:
        """Sample the candidate split features for each node in the tree's deepest level."""
        rng = np.random.default_rng([self.seed % 2**64, number, 0, len(tree.levels)])
        permutations = rng.random(
            (len(tree.left) - tree.levels[-1], self.n_features)
        ).argsort()
        return permutations[:, : self.n_candidates]


class BinnedCells:
    """Decoded cells: ``bins`` has shape (n_features, n_cells) and ``widths`` is the number of bins per feature.

    ``reaching`` is a bitmap index with one row per (feature, threshold) and one bit per cell, set if bin >= threshold.
    """

    def __init__(self, cells: str, n_features: int):
        self.bins = decode_bins(cells, n_features)
        self.widths = self.bins.max(axis=1, initial=0).astype(int) + 1
        thresholds = [
            np.arange(n_bins + 1, dtype=np.uint8)[:, None] for n_bins in self.widths
        ]
        self.reaching = np.vstack(
            [
                np.packbits(bins >= thresh, axis=1)
                for bins, thresh in zip(self.bins, thresholds)
            ]
        )
        self._first_cut = np.r_[0, np.cumsum(self.widths + 1)]

    def rows_of(self, features: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
        """Return the row index in ``reaching`` for each (feature, threshold) pair."""
        return self._first_cut[features] + np.minimum(thresholds, self.widths[features])


class TreePaths:
    """All root-to-leaf paths. Bit ``n`` of a path is the branch at level ``n``; ``leaves`` maps paths to leaf nodes."""

    def __init__(self, tree: Tree):
        nodes = [np.zeros(1, int)]
        for _ in tree.levels[1:]:
            left = tree.left[nodes[-1]]
            nodes.append(np.concatenate([left, left + (left != nodes[-1])]))
        self.leaves = nodes[-1]
        self._depth = len(nodes) - 1
        split_nodes = np.concatenate(nodes)[: -len(self.leaves)]
        self._features = tree.feature[split_nodes]
        self._cuts = tree.cut[split_nodes]

    def of(self, cells: BinnedCells) -> np.ndarray:
        """Return each cell's decision path. Node membership is a bitmask, so a split routes many cells at once."""
        rows = cells.rows_of(self._features, self._cuts)
        n_cells = cells.bins.shape[1]
        masks = np.empty((len(self.leaves), cells.reaching.shape[1]), np.uint8)
        masks[0] = 255
        paths = np.zeros(n_cells, np.min_scalar_type(len(self.leaves) - 1))
        for n_nodes in (2**level for level in range(self._depth)):
            right = cells.reaching.take(
                rows[n_nodes - 1 : 2 * n_nodes - 1],
                0,
                masks[n_nodes : 2 * n_nodes],
                "wrap",
            )
            right &= masks[:n_nodes]
            if 2 * n_nodes < len(masks):
                masks[:n_nodes] ^= right
            paths += np.unpackbits(
                np.bitwise_or.reduce(right), count=n_cells
            ) * paths.dtype.type(n_nodes)
        return paths


class CellBlock(BinnedCells):
    """A materialized block of cells with their labels and row counts."""

    def __init__(
        self, block: int, cells: str, labels: Sequence[int], counts: Sequence[int]
    ):
        super().__init__(cells, len(cells) // len(counts))
        self.number = block
        self.labels = np.array(labels, np.uint8)
        self.counts = np.array(counts)
        self._crowded = np.flatnonzero(self.counts > _SMALL_ROW_COUNT)
        self._crowded_counts = self.counts[self._crowded].astype(float)
        cell_indices = np.arange(len(counts), dtype=np.min_scalar_type(len(counts)))
        self._other_rows = np.repeat(
            cell_indices, np.where(self.counts > _SMALL_ROW_COUNT, 0, self.counts)
        )

    def draws(self, seed: int, tree: int) -> np.ndarray:
        """Return each cell's bootstrap weight for a tree: the sum of one Poisson(1) draw per row in the cell."""
        rng = np.random.default_rng([seed % 2**64, tree, 1, self.number])
        n_rows = len(self._other_rows)
        sampled = _take_flat(
            self._other_rows, rng.integers(n_rows, size=rng.poisson(n_rows))
        )
        weights = np.bincount(sampled, minlength=len(self.counts))
        weights[self._crowded] = rng.poisson(self._crowded_counts)
        return weights


class FeatureBundle:
    """Adjacent features that share a joint histogram over their observed bin combinations.

    ``combinations`` has shape (n_features, n_combinations), and ``codes`` holds each cell's combination index.
    Both are independent of the tree, so all trees reuse them within a level and only add each cell's path.
    """

    def __init__(
        self,
        combinations: np.ndarray,
        codes: np.ndarray,
        labels: np.ndarray,
        n_paths: int,
    ):
        self._size = combinations.shape[1] * 2 * n_paths
        self._places = ((codes * 2 + labels) * n_paths).astype(
            np.min_scalar_type(self._size - 1)
        )
        self._has_bin = np.vstack(
            [bins == np.arange(bins.max() + 1)[:, None] for bins in combinations],
            dtype=float,
        )

    def count(self, offset: int, paths: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Sum bootstrap weights by combination, label and path for the cells starting at ``offset``."""
        return np.bincount(
            self._places[offset : offset + len(paths)] + paths, weights, self._size
        )

    def by_bin(self, counts: np.ndarray) -> np.ndarray:
        """Marginalize joint counts to one row per (feature, bin) and one column per (label, path)."""
        return self._has_bin @ counts.reshape(self._has_bin.shape[1], -1)


def fit_trees(
    cells: DataFrame, growth: TreeParams, n_trees: int, depth: int, min_blocks: int
) -> tuple[Tree, ...]:
    """Fit each tree on a bootstrap sample of all rows. Expects a ``cell`` column and a 0/1 ``label`` column."""
    distribute_library(cells.sparkSession)
    n_cores = cells.sparkSession.sparkContext.defaultParallelism
    blocks = _materialize_blocks(cells, growth.n_features, min_blocks, n_cores)
    trees = dict.fromkeys(range(n_trees), Tree.root())
    for level in range(depth):
        active_trees = {
            tree_id: tree for tree_id, tree in trees.items() if len(tree.levels) > level
        }
        if not active_trees:
            break
        hist_df = blocks.mapInArrow(
            partial(_build_histograms, growth, active_trees), "tree long, tally binary"
        )

        def find_splits(histograms: pa.Table) -> pa.Table:
            return _find_best_splits(growth, active_trees, histograms)

        table = (
            hist_df.repartition(n_cores, "tree")
            .groupBy("tree")
            .applyInArrow(find_splits, _SPLITS_SCHEMA)
            .toArrow()
        )
        table = table.sort_by("node")
        splits = {name: table[name].to_numpy() for name in table.column_names}
        for tree_id, tree in active_trees.items():
            split_indices = np.flatnonzero(splits["tree"] == tree_id)
            trees[tree_id] = tree.grown(
                {name: values[split_indices] for name, values in splits.items()}
            )
    return tuple(trees.values())


def mean_probability(trees: Sequence[Tree], n_features: int, cell_col: str) -> Column:
    """Return each cell's predicted probability of label 1, averaged over the trees."""
    tree_paths = list(map(TreePaths, trees))
    probs = [tree.chance[paths.leaves] for tree, paths in zip(trees, tree_paths)]

    def predict_proba(cell_strings: pa.Array) -> pa.Array:
        if cell_strings.null_count:
            raise InputError("a row with a missing numeric feature cannot be scored")
        cells = BinnedCells("".join(cell_strings.to_pylist()), n_features)
        return pa.array(
            sum(_take_flat(p, paths.of(cells)) for p, paths in zip(probs, tree_paths))
            / len(tree_paths)
        )

    return arrow_udf(predict_proba, "double")(cell_col)


def _take_flat(values: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Return ``values.flat[indices]`` using NumPy's fastest ``take`` mode. Assumes all indices are in bounds."""
    return values.take(indices, mode="wrap")


def _materialize_blocks(
    cells: DataFrame, n_features: int, min_blocks: int, n_cores: int
) -> DataFrame:
    """Materialize one row per ``CellBlock``. A block's cells and their order are independent of task assignment."""
    counts_df = materialize(cells.groupBy("cell", "label").count())
    n_cells = counts_df.count()
    n_blocks = max(min_blocks, math.ceil(n_cells / CELLS_PER_BLOCK))
    n_waves = math.ceil(n_cells * (n_features + 24) / BYTES_PER_TASK / n_cores)
    blocks = (
        counts_df.withColumn("block", pmod(xxhash64("cell"), lit(n_blocks)).cast("int"))
        .repartitionById(max(min_blocks, min(n_blocks, n_waves * n_cores)), "block")
        .groupBy("block")
        .agg(sort_array(collect_list(struct("cell", "label", "count"))).alias("held"))
    )
    return materialize(
        blocks.selectExpr(
            "block",
            "array_join(held.cell, '') AS cells",
            "held.label AS labels",
            "held.count AS counts",
        )
    )


def _build_histograms(
    growth: TreeParams, trees: dict[int, Tree], stored: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield a partition's histogram per tree: sampled rows by candidate feature, deepest-level node, label and bin."""
    blocks = [
        CellBlock(
            block_id.as_py(),
            cells.as_py(),
            labels.values.to_numpy(),
            counts.values.to_numpy(),
        )
        for batch in stored
        for block_id, cells, labels, counts in zip(*batch.columns)
    ]
    if not blocks:
        return
    widths = np.max([block.widths for block in blocks], axis=0)
    n_paths = 2 ** max(len(tree.levels) - 1 for tree in trees.values())
    max_bundles = _BUNDLES_PER_CANDIDATE * growth.n_candidates
    bundles = list(islice(_bundle_features(blocks, widths, n_paths), max_bundles + 1))
    build_histogram = (
        partial(_build_bundled_histogram, bundles)
        if len(bundles) <= max_bundles
        else _candidate_tally
    )
    for tree_id, tree in trees.items():
        compressed = pa.compress(
            build_histogram(growth, tree_id, tree, blocks, widths).tobytes(),
            "zstd",
            asbytes=True,
        )
        yield pa.record_batch({"tree": [tree_id], "tally": [compressed]})


def _bundle_features(
    blocks: list[CellBlock], widths: np.ndarray, n_paths: int
) -> Iterator[FeatureBundle]:
    """Greedily bundle consecutive features, starting a new bundle when ``_MAX_COUNTERS`` would be exceeded."""
    labels = np.concatenate([block.labels for block in blocks])
    empty = np.empty((0, 1), int), np.zeros(len(labels), int)
    current = empty
    for feature, n_bins in enumerate(widths):
        bins = np.concatenate([block.bins[feature] for block in blocks])
        extended = _extend_bundle(*current, bins, n_bins)
        if feature and extended[0].shape[1] * 2 * n_paths > _MAX_COUNTERS:
            yield FeatureBundle(*current, labels, n_paths)
            extended = _extend_bundle(*empty, bins, n_bins)
        current = extended
    yield FeatureBundle(*current, labels, n_paths)


def _extend_bundle(
    combinations: np.ndarray, codes: np.ndarray, bins: np.ndarray, n_bins: int
) -> tuple[np.ndarray, ...]:
    """Return the ``combinations`` and ``codes`` of a ``FeatureBundle`` after adding one feature."""
    pair_codes = codes * n_bins + bins
    is_observed = np.bincount(pair_codes) > 0
    prev_codes, new_bins = np.divmod(np.flatnonzero(is_observed), n_bins)
    return np.vstack([combinations[:, prev_codes], new_bins]), _take_flat(
        np.cumsum(is_observed) - 1, pair_codes
    )


def _build_bundled_histogram(
    bundles: list[FeatureBundle],
    growth: TreeParams,
    number: int,
    tree: Tree,
    blocks: list[CellBlock],
    widths: np.ndarray,
) -> np.ndarray:
    """Build one tree's histogram over all features, then select the candidates. The counts are exact in float64."""
    paths = TreePaths(tree)
    counts = [0] * len(bundles)
    offset = 0
    for block in blocks:
        cell_paths = paths.of(block)
        weights = block.draws(growth.seed, number).astype(float)
        for i, bundle in enumerate(bundles):
            counts[i] += bundle.count(offset, cell_paths, weights)
        offset += len(cell_paths)
    bin_counts = np.vstack(list(map(FeatureBundle.by_bin, bundles, counts))).reshape(
        widths.sum(), 2, -1
    )
    nodes, first_paths = np.unique(paths.leaves, return_index=True)
    features = growth.candidates(number, tree).T[..., None]
    bins = np.arange(BINS)
    slot, node, bin_index = np.nonzero(bins < widths[features])
    rows = (np.cumsum(widths) - widths)[features[slot, node, 0]] + bin_index
    histogram = np.zeros((*features.shape[:2], 2, BINS), np.int64)
    histogram[slot, node, :, bin_index] = bin_counts[
        rows, :, first_paths[nodes >= tree.levels[-1]][node]
    ]
    return histogram


def _candidate_tally(
    growth: TreeParams,
    number: int,
    tree: Tree,
    blocks: list[CellBlock],
    widths: np.ndarray,
) -> np.ndarray:
    """Build one tree's histogram over its candidate features only.

    Features with few bins are counted jointly and marginalized afterwards.
    """
    paths = TreePaths(tree)
    level_start = tree.levels[-1]
    # Counting rows in shallower leaves and dropping them at the end is cheaper than filtering them out first.
    candidates = growth.candidates(number, tree)[
        np.maximum(paths.leaves - level_start, 0)
    ].T
    order = widths[candidates].argsort(axis=0)
    features = np.take_along_axis(candidates, order, axis=0)
    n_bins = widths[features].max(axis=1)
    n_paths = len(paths.leaves)
    groups = [[0]]
    for slot in range(1, len(n_bins)):
        if n_bins[groups[-1]].prod() * n_bins[slot] > _MAX_COMBINATIONS:
            groups.append([])
        groups[-1].append(slot)

    joint_counts = [
        np.zeros((n_paths, 2, *n_bins[group]), np.int64) for group in groups
    ]
    for block in blocks:
        weights = block.draws(growth.seed, number)
        in_bag = np.flatnonzero(weights > 0)
        cell_paths = _take_flat(paths.of(block), in_bag).astype(int)
        weights = _take_flat(weights, in_bag)
        labels = _take_flat(block.labels, in_bag)
        feature_offsets = features * len(block.counts)
        for group, counts in zip(groups, joint_counts):
            codes = labels.copy()
            for slot in group:
                indices = _take_flat(feature_offsets[slot], cell_paths)
                indices += in_bag
                codes *= np.uint8(n_bins[slot])
                codes += _take_flat(block.bins, indices)
            indices = cell_paths * counts[0].size
            indices += codes
            np.add.at(counts.ravel(), indices, weights)

    histogram = np.zeros((len(features), n_paths, 2, BINS), np.int64)
    for group, counts in zip(groups, joint_counts):
        for axis, slot in enumerate(group, 2):
            bin_counts = np.einsum(counts, range(counts.ndim), (0, 1, axis))
            histogram[order[slot], np.arange(n_paths), :, : n_bins[slot]] = bin_counts
    nodes, first_paths = np.unique(paths.leaves, return_index=True)
    return histogram[:, first_paths[nodes >= level_start]]


def _find_best_splits(
    growth: TreeParams, trees: dict[int, Tree], histograms: pa.Table
) -> pa.Table:
    """Merge one tree's partial histograms and find the best split for each deepest-level node.

    The result includes the probability of label 1 for the node and both of its children.
    """
    tree_id = histograms["tree"][0].as_py()
    features = growth.candidates(tree_id, trees[tree_id])
    n_nodes = len(features)
    n_bytes = features.size * 2 * BINS * 8
    merged = sum(
        np.frombuffer(pa.decompress(buf, n_bytes, "zstd"), np.int64)
        for buf in histograms["tally"].to_pylist()
    )
    left_counts = merged.reshape(-1, n_nodes, 2, BINS).transpose(2, 1, 0, 3).cumsum(-1)
    parent_counts = np.broadcast_to(left_counts[..., -1:], left_counts.shape)
    # Axes: label, (parent, left, right), node, candidate split.
    counts = np.stack(
        [parent_counts, left_counts, parent_counts - left_counts], axis=1
    ).reshape(2, 3, n_nodes, -1)
    positive_weight = counts[1] * growth.class_weights[1]
    total_weight = counts[0] * growth.class_weights[0] + positive_weight
    divisor = np.where(total_weight > 0, total_weight, 1)
    probs = positive_weight / divisor
    gain = total_weight[1] * total_weight[2] / divisor[0] * (probs[1] - probs[2]) ** 2
    gain[counts.sum(0).min(0) < growth.min_leaf_rows] = 0
    node = np.arange(n_nodes)
    best_split = gain.argmax(-1)
    columns = {
        "tree": np.full(n_nodes, tree_id),
        "node": node + trees[tree_id].levels[-1],
        "feature": features[node, best_split // BINS],
        "cut": best_split % BINS + 1,
        "gain": gain[node, best_split],
    }
    return pa.table(
        columns | dict(zip(("chance", "lower", "upper"), probs[:, node, best_split]))
    )
