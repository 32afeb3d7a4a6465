"""Persistence and scoring for boosted trees, stored as a table with one row per tree."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellkpi.ml.arrays import lists_to_numpy
from cellkpi.ml.bins import Bins
from cellkpi.runtime.local import collect_bounded, create_local_dataframe
from cellkpi.runtime.workspace import Output, checkpoint
from cellkpi.schemas import CAUSE_MODEL, MEASURES

MAX_TREES = 20_000
LABEL_ENCODING_TABLE = "label_encoding"

# Limit the trees per lookup table, because its size grows as tree count times threshold count.
TREES_PER_TABLE = 256

_LEAVES_PER_WORD = 32


class Node(NamedTuple):
    """A split on the feature at index ``feature``, or a leaf if ``feature`` is None."""

    feature: int | None
    threshold: float | None
    left: int | None
    right: int | None
    null_goes_left: bool | None
    cover: float
    value: float | None

    def goes_left(self, columns: np.ndarray) -> np.ndarray:
        """Return a mask of rows that go left. ``columns`` has one row per feature, NaN for null."""
        values = columns[self.feature]
        return (
            ~(values >= self.threshold)
            if self.null_goes_left
            else values < self.threshold
        )


# A tree's nodes, with the root at index 0.
Tree = tuple[Node, ...]


@dataclass(frozen=True)
class TreeEnsemble:
    """Boosted trees grouped by cause, with the causes in alphabetical order."""

    features: tuple[str, ...]
    trees: dict[str, list[Tree]]

    @classmethod
    def load(
        cls, trees_df: DataFrame, features: Sequence[str] = MEASURES
    ) -> "TreeEnsemble":
        """Load an ensemble from a DataFrame of ``tree_id``, ``cause`` and ``nodes``."""
        feature_indices = {None: None} | {
            name: index for index, name in enumerate(features)
        }
        trees: dict[str, list[Tree]] = {}
        tree_rows = collect_bounded(trees_df, MAX_TREES, "trees")
        for row in sorted(tree_rows, key=lambda row: (row.cause, row.tree_id)):
            tree = tuple(
                Node(
                    feature_indices[feature],
                    threshold,
                    left,
                    right,
                    null_goes_left,
                    cover,
                    value,
                )
                for feature, threshold, left, right, null_goes_left, _, cover, value in row.nodes
            )
            trees.setdefault(row.cause, []).append(tree)
        if not trees:
            raise ValueError("The model has no trees.")
        return cls(tuple(features), trees)

    @property
    def causes(self) -> list[str]:
        """The class labels, in alphabetical order."""
        return list(self.trees)

    def columns(self, vectors: pa.Array) -> np.ndarray:
        """Convert feature vectors to a contiguous array of shape (features, rows)."""
        return np.ascontiguousarray(lists_to_numpy(vectors, len(self.features)).T)

    def margins(self, columns: np.ndarray) -> np.ndarray:
        """Compute the raw margin per cause and row by summing leaf values across trees."""
        margins = np.zeros((len(self.trees), columns.shape[1]))
        for margin, table_groups in zip(margins, self._leaf_tables):
            for tables in table_groups:
                for values in tables.leaf_values(columns):
                    margin += values
        return margins

    @cached_property
    def _leaf_tables(self) -> list[list["_LeafTables"]]:
        return [
            [
                _LeafTables(trees[start : start + TREES_PER_TABLE], len(self.features))
                for start in range(0, len(trees), TREES_PER_TABLE)
            ]
            for trees in self.trees.values()
        ]


class _LeafTables:
    """Bitmasks of the reachable leaves for each feature and bin (Lucchese et al., 2015).

    The bitwise AND of a row's masks has one bit set per tree, which identifies the row's exit leaf.
    """

    def __init__(self, trees: Sequence[Tree], width: int) -> None:
        self.bins = Bins(
            ((node.feature, node.threshold) for tree in trees for node in tree), width
        )
        masks, values = zip(*map(self._words, trees))
        end_offsets = np.cumsum([len(examples) for examples in self.bins.examples])
        self.masks = np.split(np.hstack(masks), end_offsets[:-1])
        self.values = np.vstack(values)

    def _words(self, tree: Tree) -> tuple[np.ndarray, np.ndarray]:
        """Encode a tree as bitmasks of shape (bins, words) and the leaf values for each word.

        Each word's values end with a 0, which is used when none of its bits is set.
        """
        num_words = -(-sum(node.feature is None for node in tree) // _LEAVES_PER_WORD)
        num_bits = num_words * _LEAVES_PER_WORD
        reachable = [
            np.ones((len(examples), num_bits), bool) for examples in self.bins.examples
        ]
        values = np.zeros((num_words, _LEAVES_PER_WORD + 1))

        def encode_subtree(node_index: int, start: int) -> int:
            node = tree[node_index]
            if node.feature is None:
                values[divmod(start, _LEAVES_PER_WORD)] = node.value or 0.0
                return start + 1
            middle = encode_subtree(node.left, start)
            end = encode_subtree(node.right, middle)
            left_mask = node.goes_left(self.bins.examples)
            reachable[node.feature][~left_mask, start:middle] = False
            reachable[node.feature][left_mask, middle:end] = False
            return end

        reachable[0][:, encode_subtree(0, 0) :] = False
        return (
            np.packbits(np.vstack(reachable), axis=1, bitorder="little").view("<u4"),
            values,
        )

    def leaf_values(self, columns: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the rows' margin contributions, one array per bitmask word."""
        leaf_masks = self.bins.look_up(self.masks, columns, np.bitwise_and)
        return (
            values.take(np.bitwise_count(word - 1))
            for values, word in zip(self.values, leaf_masks)
        )


def save_classifier(output: Output, trees_df: DataFrame) -> None:
    """Write the label encoding used in training, followed by the table of trees."""
    trees_df = checkpoint(trees_df)
    causes = collect_bounded(trees_df.select("cause").distinct(), MAX_TREES, "causes")
    encoding = enumerate(sorted(row.cause for row in causes))
    output.table(
        LABEL_ENCODING_TABLE,
        create_local_dataframe(
            output.spark, encoding, "label_index long, cause string"
        ),
    )
    output.table(CAUSE_MODEL.name, trees_df)


def load_classifier(output: Output) -> TreeEnsemble:
    """Load a model written by ``save_classifier`` and validate it against its label encoding."""
    model = TreeEnsemble.load(output.read(CAUSE_MODEL.name))
    encoding = sorted(
        collect_bounded(output.read(LABEL_ENCODING_TABLE), MAX_TREES, "causes")
    )
    if [row.cause for row in encoding] != model.causes:
        raise ValueError(
            f"The trees in {output.folder} do not fit their labels. Train again."
        )
    return model


def predict_cause(model: TreeEnsemble, df: DataFrame) -> DataFrame:
    """Add the ``predicted_cause`` with the highest ``margin``, and its softmax ``probability``."""

    @F.arrow_udf("predicted_cause string, margin double, probability double")
    def predict(vectors: pa.Array) -> pa.Array:
        margins = model.margins(model.columns(vectors))
        max_margin = margins.max(axis=0)
        fields = {
            "predicted_cause": pa.array(model.causes).take(margins.argmax(axis=0)),
            "margin": max_margin,
            "probability": 1 / np.exp(margins - max_margin).sum(axis=0),
        }
        return pa.record_batch(fields).to_struct_array()

    scored_df = df.withColumn("_prediction", predict(F.array(*model.features)))
    return scored_df.select(*df.columns, "_prediction.*")


def compute_feature_importance(
    trees_df: DataFrame, features: Sequence[str] = MEASURES
) -> DataFrame:
    """Return each feature's split count, mean gain and normalised mean gain, highest first."""
    split_stats = (
        trees_df.select(F.inline("nodes"))
        .groupBy("feature")
        .agg(F.count("*").alias("split_count"), F.avg("gain").alias("mean_gain"))
    )
    features_df = create_local_dataframe(
        trees_df.sparkSession, [(name,) for name in features], "feature string"
    )
    # The unpartitioned window is safe because there is only one row per feature.
    normalized_gain = F.try_divide(
        "mean_gain", F.sum("mean_gain").over(Window.partitionBy())
    )
    return (
        features_df.join(split_stats, "feature", "left")
        .fillna(0)
        .withColumn("importance", F.zeroifnull(normalized_gain))
        .orderBy(F.desc("importance"), "feature")
    )
