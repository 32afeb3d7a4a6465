"""Exact Shapley values for boosted trees, marginalising absent features by node cover.

These are the path-dependent TreeSHAP attributions of Lundberg et al. (2020). A leaf's contribution
depends only on a row's outcomes at the few splits on its path, so each task precomputes every
combination of outcomes once, directly from the definition. Leaves with similar splits are then
summed across trees into a shared grid, so explaining a row takes one lookup per grid.
"""

import math
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from cellkpi.functions.literals import constant, texts
from cellkpi.functions.numeric import clip, round_for_comparison, min_max_scale
from cellkpi.ml.bins import Bins
from cellkpi.ml.trees import TREES_PER_TABLE, Node, Tree, TreeEnsemble
from cellkpi.schemas import DOUBLE, TEXT

# A tree's lookup tables grow as 2 ** depth; the cost of building them also grows as 2 ** features.
MAX_DEPTH = 8
MAX_FEATURES = 12

# Larger grids need fewer lookups per row, but take longer to build and use more memory.
CELLS_PER_GRID = 2_048

ALL_CAUSES = "all"


class _Term(NamedTuple):
    """SHAP contributions of the leaves that end a split path, by outcome pattern and feature."""

    splits: tuple[Node, ...]
    table: np.ndarray

    @property
    def cuts(self) -> set[tuple[int, float]]:
        return {(node.feature, node.threshold) for node in self.splits}


class _Grids:
    """Lookup grids that sum many terms, indexed by the bins of their split features."""

    def __init__(self, terms: Sequence[_Term], width: int) -> None:
        self.bins = Bins((cut for term in terms for cut in term.cuts), width)
        groups = _group_similar_terms(terms, width)
        # A row's flat index into each grid is the sum of its bins' offsets in ``steps``.
        self.steps = [
            np.zeros((len(examples), len(groups)), np.uint16)
            for examples in self.bins.examples
        ]
        self.by_features: dict[tuple[int, ...], dict[int, np.ndarray]] = {}
        for grid_index, group in enumerate(groups):
            self._fill(
                grid_index,
                group,
                Bins((cut for term in group for cut in term.cuts), width),
            )

    def _fill(self, grid_index: int, terms: Sequence[_Term], bins: Bins) -> None:
        split_features = tuple(
            feature for feature, edges in enumerate(bins.edges) if len(edges)
        )
        axes = dict(
            zip(
                split_features,
                np.ix_(*[bins.examples[feature] for feature in split_features]),
            )
        )
        grid = np.zeros([*(axis.size for axis in axes.values()), len(split_features)])
        for splits, table in terms:
            outcome_bits = 0
            for node in splits:
                outcome_bits = 2 * outcome_bits + node.goes_left(axes)
            grid += table.take(split_features, axis=1).take(outcome_bits, axis=0)
        for feature, stride in zip(split_features, grid.strides):
            bin_indices = bins.places(feature, self.bins.examples[feature])
            self.steps[feature][:, grid_index] = bin_indices * (
                stride // grid.strides[-2]
            )
        self.by_features.setdefault(split_features, {})[grid_index] = grid.reshape(
            -1, len(split_features)
        )

    def add_to(self, total: np.ndarray, columns: np.ndarray) -> None:
        """Add the terms' contributions in place to ``total``, of shape (features, rows)."""
        cell_indices = self.bins.look_up(self.steps, columns, np.add)
        for split_features, grids in self.by_features.items():
            contributions = np.zeros((columns.shape[1], len(split_features)))
            for grid_index, grid in grids.items():
                contributions += grid.take(cell_indices[grid_index], axis=0)
            for feature, values in zip(split_features, contributions.T):
                total[feature] += values


def _group_similar_terms(terms: Sequence[_Term], width: int) -> list[list[_Term]]:
    """Greedily assign each term to the group whose grid grows least, or a new one if none fits."""
    groups: list[list[_Term]] = []
    grid_shapes = np.ones((width, len(terms)))
    is_new_cut = {
        cut: np.ones(len(terms), bool)
        for cut in set().union(*(term.cuts for term in terms))
    }
    for term in sorted(
        terms, key=lambda term: -len({node.feature for node in term.splits})
    ):
        num_candidates = len(groups) + 1
        new_shapes = grid_shapes[:, :num_candidates].copy()
        for feature, threshold in term.cuts:
            new_shapes[feature] = (
                np.maximum(new_shapes[feature], 2)
                + is_new_cut[feature, threshold][:num_candidates]
            )
        cell_counts = new_shapes.prod(axis=0)
        growth = np.where(
            cell_counts > CELLS_PER_GRID,
            np.inf,
            cell_counts / grid_shapes[:, :num_candidates].prod(axis=0),
        )
        group_index = growth.argmin() if growth.min() < np.inf else len(groups)
        if group_index == len(groups):
            groups.append([])
        groups[group_index].append(term)
        grid_shapes[:, group_index] = new_shapes[:, group_index]
        for cut in term.cuts:
            is_new_cut[cut][group_index] = False
    return groups


class _Explainer:
    """SHAP explainer holding the base value and lookup grids for one cause's trees."""

    def __init__(self, trees: Sequence[Tree], width: int) -> None:
        if width > MAX_FEATURES:
            raise ValueError(
                f"Models of more than {MAX_FEATURES} features cannot be explained."
            )
        # One row per coalition: its feature mask and its signed Shapley weight for each feature.
        self.known = ((np.arange(2**width)[:, None] >> np.arange(width)) & 1).astype(
            bool
        )
        weights = np.array(
            [1 / (width * math.comb(width - 1, size)) for size in range(width)]
        )
        num_other_features = self.known.sum(axis=1, keepdims=True) - self.known
        self.shares = np.where(self.known, 1, -1) * weights[num_other_features]
        self.base_value = 0.0
        self.grids = []
        for start in range(0, len(trees), TREES_PER_TABLE):
            group = trees[start : start + TREES_PER_TABLE]
            terms = [term for tree in group for term in self._tabulate(tree)]
            self.grids.append(_Grids(terms, width))

    def _tabulate(self, tree: Tree) -> list[_Term]:
        """Build a tree's terms by propagating path weights per outcome pattern and coalition."""
        tables: dict[tuple[Node, ...], np.ndarray] = {}
        features = np.arange(self.known.shape[1])
        stack = [(0, (), np.ones((1, len(self.known))), np.zeros(len(features), bool))]
        while stack:
            node_index, splits, weight, is_on_path = stack.pop()
            node = tree[node_index]
            if len(weight) > 2**MAX_DEPTH:
                raise ValueError(f"Trees deeper than {MAX_DEPTH} cannot be explained.")
            if node.feature is None:
                weighted_value = node.value * weight
                self.base_value += weighted_value[0, 0]
                tables[splits] = (
                    tables.get(splits, 0) + (weighted_value @ self.shares) * is_on_path
                )
                continue
            is_on_path = is_on_path | (features == node.feature)
            for child, takes_branch in (
                (node.left, [[0], [1]]),
                (node.right, [[1], [0]]),
            ):
                cover_ratio = tree[child].cover / node.cover
                branch_probability = np.where(
                    self.known[:, node.feature], takes_branch, cover_ratio
                )
                child_weight = (weight[:, None] * branch_probability).reshape(
                    -1, len(self.known)
                )
                stack.append((child, (*splits, node), child_weight, is_on_path))
        return [_Term(splits, table) for splits, table in tables.items() if splits]

    def attributions(self, columns: np.ndarray) -> np.ndarray:
        """Return the Shapley values as an array of shape (features, rows)."""
        total = np.zeros(columns.shape)
        for grids in self.grids:
            grids.add_to(total, columns)
        return total


def shap_values(
    model: TreeEnsemble,
    df: DataFrame,
    keep: Sequence[str],
    predicted_only: bool = False,
) -> DataFrame:
    """Decompose each row's ``margin`` per ``cause`` into a ``base_value`` and ``shap_`` columns.

    Columns in ``keep`` are passed through. ``predicted_only`` explains only the predicted cause.
    """
    value_columns = [
        "base_value",
        "margin",
        *[f"shap_{name}" for name in model.features],
    ]
    added_fields = [
        StructField("cause", TEXT),
        *[StructField(name, DOUBLE) for name in value_columns],
    ]
    schema = StructType([*df.select(*keep).schema, *added_fields])

    def explain_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        explainers = [
            _Explainer(trees, len(model.features)) for trees in model.trees.values()
        ]
        for batch in batches:
            columns = model.columns(batch["_vector"])
            margins = model.margins(columns)
            predicted = margins.argmax(axis=0)
            for cause_index, (cause, explainer) in enumerate(
                zip(model.causes, explainers)
            ):
                row_indices = np.flatnonzero(
                    (predicted == cause_index) | (not predicted_only)
                )
                arrays = [
                    *[batch[name].take(row_indices) for name in keep],
                    pa.repeat(cause, len(row_indices)),
                    np.full(len(row_indices), explainer.base_value),
                    margins[cause_index, row_indices],
                    *explainer.attributions(columns.take(row_indices, axis=1)),
                ]
                yield pa.record_batch(arrays, names=schema.names)

    return df.select(*keep, F.array(*model.features).alias("_vector")).mapInArrow(
        explain_batches, schema
    )


def shap_summary(attributions: DataFrame, features: Sequence[str]) -> DataFrame:
    """Rank features by mean absolute SHAP value, per cause and across ``all`` causes."""
    feature_means = [
        F.struct(
            F.lit(name).alias("feature"), F.avg(F.abs(f"shap_{name}")).alias("mean")
        )
        for name in features
    ]
    rank_window = Window.partitionBy("cause").orderBy(
        round_for_comparison(F.col("mean_abs_shap")).desc()
    )
    return (
        attributions.groupBy("cause")
        .agg(F.count("*").alias("readings"), F.array(*feature_means).alias("means"))
        .select("cause", "readings", F.inline("means"))
        .withColumn("cause", F.explode(F.array("cause", F.lit(ALL_CAUSES))))
        .groupBy("cause", "feature")
        .agg(F.max("readings").alias("readings"), F.avg("mean").alias("mean_abs_shap"))
        .withColumn("feature_rank", F.rank().over(rank_window).cast("long"))
    )


def shap_dependence(
    model: TreeEnsemble, df: DataFrame, num_bands: int = 20
) -> DataFrame:
    """Compute the min, mean and max SHAP value per cause, feature and ``value_band``.

    Bands are equal-width bins over the feature's range, numbered from 1. Nulls get a null band.
    """
    feature_ranges = df.agg(
        *[F.array(F.min(name), F.max(name)) for name in model.features]
    ).first()
    bounds = F.get(constant(list(feature_ranges), "array<array<double>>"), "place")
    scaled_value = min_max_scale(F.col("value"), bounds[0], bounds[1])
    shap = F.get(F.array(*[f"shap_{name}" for name in model.features]), "place")
    return (
        shap_values(model, df, keep=model.features)
        .select("*", F.posexplode(F.array(*model.features)).alias("place", "value"))
        .select(
            "cause",
            "place",
            "value",
            shap.alias("shap"),
            (scaled_value * num_bands).alias("band"),
        )
        .withColumn("value_band", F.floor(clip(F.col("band"), 0, num_bands - 1)) + 1)
        .groupBy("cause", "place", "value_band")
        .agg(
            F.count("*").alias("readings"),
            F.avg("value").alias("avg_value"),
            F.min("shap").alias("min_shap"),
            F.avg("shap").alias("avg_shap"),
            F.max("shap").alias("max_shap"),
        )
        .withColumn("place", F.get(texts(model.features), "place"))
        .withColumnRenamed("place", "feature")
    )


def main_cause_and_feature(model: TreeEnsemble, df: DataFrame, key: str) -> DataFrame:
    """Return each group's most frequent predicted cause and its top feature by mean SHAP value."""
    feature_scores = [
        F.struct(
            (-round_for_comparison(F.avg(f"shap_{name}"))).alias("order"),
            F.lit(name).alias("top_feature"),
            F.avg(f"shap_{name}").alias("top_shap"),
        )
        for name in model.features
    ]
    cause_stats = (
        shap_values(model, df, [key], predicted_only=True)
        .groupBy(key, F.col("cause").alias("main_cause"))
        .agg(
            F.count("*").alias("cause_readings"),
            F.array_min(F.array(*feature_scores)).alias("push"),
        )
    )
    cause_summary = F.struct(
        "main_cause", "cause_readings", "push.top_feature", "push.top_shap"
    )
    main_cause = F.min_by(
        cause_summary, F.struct(-F.col("cause_readings"), "main_cause")
    )
    group_stats = cause_stats.groupBy(key).agg(
        F.sum("cause_readings").alias("readings"), main_cause.alias("main")
    )
    return group_stats.select(key, "readings", "main.*")
