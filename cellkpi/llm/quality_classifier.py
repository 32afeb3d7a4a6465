"""A quality classifier: a linear support vector machine on naive Bayes features (NBSVM).

Each n-gram indicator is scaled by its log-count ratio between positive and negative examples (Wang
and Manning, 2012), and each text's vector is then L2-normalised. The hinge loss is minimised by
dual coordinate descent (Hsieh et al., 2008). Shards optimise their own rows in parallel, and their
updates are damped by the number of shards so that they can be summed safely (Ma et al., 2015).
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellkpi.llm.documents import map_texts
from cellkpi.llm.labelled import examples
from cellkpi.llm.ngrams import NGrams
from cellkpi.ml.arrays import to_list_array
from cellkpi.runtime.workspace import checkpoint

# One in this many training rows is held out to calibrate margins into probabilities.
CALIBRATION_ONE_IN = 5

# Log-odds for a margin of 1 when there are no calibration rows.
PRIOR_SLOPE = 4.0


@dataclass(frozen=True)
class SvmConfig:
    """Training hyperparameters, independent of corpus and cluster size.

    At most ``max_rows`` labelled documents are used. Each of the ``shards`` makes ``epochs`` passes
    over its rows per synchronisation round. Training stops when the relative duality gap is at most
    ``tolerance``, or after ``max_exchanges`` rounds. ``cost`` weighs the hinge loss against the L2
    penalty, and ``smoothing`` is added to every n-gram's counts.
    """

    max_rows: int = 20_000
    ngrams: NGrams = NGrams()
    cost: float = 1.0
    smoothing: float = 4.0
    shards: int = 4
    epochs: int = 3
    tolerance: float = 0.05
    max_exchanges: int = 12


@dataclass(frozen=True)
class QualityModel:
    """A fitted model: per-feature log-count ratios, weights (bias last) and Platt scaling terms."""

    ngrams: NGrams
    ratios: np.ndarray
    weights: np.ndarray
    slope: float = PRIOR_SLOPE
    intercept: float = 0.0

    def margins(
        self, features: np.ndarray, row_indices: np.ndarray, num_rows: int
    ) -> np.ndarray:
        """Compute each text's margin. For a text with no features, this is the bias."""
        ratios = self.ratios[features].astype(float)
        norms = np.sqrt(np.bincount(row_indices, ratios**2, num_rows))
        dot_products = np.bincount(
            row_indices, ratios * self.weights[features], num_rows
        )
        return dot_products / np.where(norms > 0, norms, 1) + self.weights[-1]


def score_quality(
    docs: DataFrame, model: QualityModel, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return the ``keep`` columns, the probability of label 1 as ``score``, and the SVM ``margin``.

    Produces one row per input row, including duplicates and null ids, without a shuffle. A null or
    empty text has no n-grams, so it is scored on the bias alone.
    """
    bc_params = docs.sparkSession.sparkContext.broadcast((model.ratios, model.weights))
    ngrams = model.ngrams
    slope = model.slope
    intercept = model.intercept

    def score_batch(texts: pa.Array) -> list[np.ndarray]:
        margins = QualityModel(ngrams, *bc_params.value).margins(
            *ngrams.indicators(texts), len(texts)
        )
        return [_sigmoid(slope * margins + intercept), margins]

    return map_texts(docs, score_batch, "score double, margin double", keep)


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    training: SvmConfig = SvmConfig(),
) -> QualityModel:
    """Fit the classifier to the labelled documents. If there are none, every text scores 0.5.

    Examples are deduplicated by id. Texts and features stay on the executors; the driver collects
    only model-sized arrays plus two numbers per example.
    """

    def featurize(texts: pa.Array) -> list[pa.Array]:
        return [to_list_array(*training.ngrams.indicators(texts), len(texts))]

    sample_df = examples(docs, labels, label_col, training.max_rows)
    dedup_window = Window.partitionBy("shard", "doc_id").orderBy(F.xxhash64("features"))
    features_df = checkpoint(
        map_texts(
            sample_df, featurize, "features array<int>", ["doc_id", "example", "label"]
        )
        .withColumn("shard", F.pmod(F.hash("doc_id"), training.shards))
        .repartitionById(training.shards, "shard")
        .withColumn("copy", F.row_number().over(dedup_window))
        .filter("copy = 1")
        .withColumn(
            "fitted", F.pmod(F.hash("doc_id", F.lit("fitted")), CALIBRATION_ONE_IN) > 0
        )
    )
    ratios = _log_count_ratios(features_df.filter("fitted"), training)
    vectors_df = checkpoint(_with_feature_values(features_df, ratios))
    weights = _train_svm(vectors_df.filter("fitted"), training)
    platt_params = _fit_platt_scaling(vectors_df.filter("NOT fitted"), weights)
    return QualityModel(training.ngrams, ratios, weights, *platt_params)


class _Shard(NamedTuple):
    """One partition's rows sorted by id, with labels encoded as -1 and 1."""

    signs: np.ndarray
    rows: pa.Table

    def vectors(self) -> list[tuple[np.ndarray, np.ndarray]]:
        return list(
            zip(self.rows["features"].to_numpy(), self.rows["values"].to_numpy())
        )


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2


def _sum_over_shards(
    df: DataFrame,
    sizes: Sequence[int],
    func: Callable[..., Sequence[np.ndarray]],
    *args,
) -> list[np.ndarray]:
    """Run ``func(shard, *args)`` on every shard and sum the resulting arrays element-wise.

    ``sizes`` gives the array lengths. Spark performs the aggregation, so the driver collects only
    the non-zero entries of one set of arrays.
    """
    bc_args = df.sparkSession.sparkContext.broadcast(args)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        if batches := [batch for batch in batches if len(batch)]:
            table = pa.Table.from_batches(batches).sort_by("doc_id")
            shard = _Shard(2.0 * table["label"].to_numpy() - 1, table)
            entries = np.concatenate(func(shard, *bc_args.value), dtype=np.float32)
            (indices,) = entries.nonzero()
            yield pa.record_batch(
                {"place": indices.astype(np.int32), "entry": entries[indices]}
            )

    partials_df = df.mapInArrow(process_partition, "place int, entry float")
    sums = (
        partials_df.groupBy("place")
        .agg(F.sum("entry").cast("float").alias("total"))
        .toArrow()
    )
    bc_args.destroy()
    totals = np.zeros(sum(sizes), np.float32)
    totals[sums["place"]] = sums["total"]
    return np.split(totals, np.cumsum(sizes)[:-1])


def _log_count_ratios(df: DataFrame, training: SvmConfig) -> np.ndarray:
    """Compute the smoothed log-count ratio of each feature.

    Smoothing is split in proportion to the class totals, so an unseen n-gram has a log ratio of 0.
    """
    num_features = 1 << training.ngrams.bits

    def count_features(shard: _Shard) -> list[np.ndarray]:
        by_class = [
            shard.rows["features"].filter(shard.signs == sign) for sign in (-1, 1)
        ]
        return [
            np.bincount(pc.list_flatten(features), minlength=num_features)
            for features in by_class
        ]

    neg_counts, pos_counts = _sum_over_shards(
        df, [num_features, num_features], count_features
    )
    neg_total = float(neg_counts.sum() + 1)
    pos_total = float(pos_counts.sum() + 1)
    smoothing = training.smoothing / (neg_total + pos_total)
    return np.log(
        (pos_counts / pos_total + smoothing) / (neg_counts / neg_total + smoothing)
    )


def _with_feature_values(df: DataFrame, ratios: np.ndarray) -> DataFrame:
    """Add the L2-normalised feature ratios as ``values``, and append a bias feature of value 1."""
    bc_ratios = df.sparkSession.sparkContext.broadcast(ratios)

    @F.arrow_udf("array<float>")
    def compute_values(features: pa.Array) -> pa.Array:
        vectors = (
            bc_ratios.value[indices]
            for indices in features.to_numpy(zero_copy_only=False)
        )
        unit_vectors = [vector / (np.linalg.norm(vector) or 1) for vector in vectors]
        return pa.array(unit_vectors, pa.list_(pa.float32()))

    cols_with_bias = {
        "values": F.array_append(compute_values("features"), F.lit(1).cast("float")),
        "features": F.array_append("features", len(ratios)),
    }
    return df.withColumns(cols_with_bias)


def _train_svm(vectors_df: DataFrame, training: SvmConfig) -> np.ndarray:
    """Train the SVM and return its weights, with the bias last."""

    def train_shard(
        shard: _Shard, weights: np.ndarray, duals: np.ndarray
    ) -> list[np.ndarray]:
        example_indices = shard.rows["example"].to_numpy()
        new_duals = np.zeros_like(duals)
        step, new_duals[example_indices], loss = dual_coordinate_descent(
            shard.vectors(), shard.signs, weights, duals[example_indices], training
        )
        return [step, new_duals, loss]

    sizes = [(1 << training.ngrams.bits) + 1, training.max_rows, 1]
    weights, duals, _ = (np.zeros(size, np.float32) for size in sizes)
    for _ in range(training.max_exchanges):
        step, new_duals, (loss,) = _sum_over_shards(
            vectors_df, sizes, train_shard, weights, duals
        )
        penalty = float(weights @ weights) / 2
        primal = penalty + training.cost * loss
        dual = duals.sum() - penalty
        if primal - dual <= training.tolerance * primal:
            break
        weights, duals = weights + step, new_duals
    return weights


def dual_coordinate_descent(
    vectors: list[tuple[np.ndarray, np.ndarray]],
    signs: np.ndarray,
    weights: np.ndarray,
    duals: np.ndarray,
    training: SvmConfig,
) -> list[np.ndarray]:
    """Return one shard's weight update, new dual variables, and hinge loss before the update."""
    margins = np.array([weights.take(indices) @ values for indices, values in vectors])
    loss = np.maximum(1 - signs * margins, 0).sum(keepdims=True)
    local_weights = weights.astype(float)
    duals = duals.astype(float)
    active_rows = np.flatnonzero((duals > 0) | (signs * margins < 1))
    rng = np.random.default_rng(np.count_nonzero(duals))
    for _ in range(training.epochs):
        for row in rng.permutation(active_rows):
            indices, values = vectors[row]
            gradient = signs[row] * (local_weights.take(indices) @ values) - 1
            unclipped_dual = duals[row] - gradient / (
                training.shards * (values @ values)
            )
            if delta := min(max(unclipped_dual, 0), training.cost) - duals[row]:
                duals[row] += delta
                local_weights[indices] += training.shards * delta * signs[row] * values
    return [(local_weights - weights) / training.shards, duals, loss]


def _fit_platt_scaling(vectors_df: DataFrame, weights: np.ndarray) -> list[float]:
    """Fit the Platt scaling slope and intercept, weakly regularised towards the prior."""
    bc_weights = vectors_df.sparkSession.sparkContext.broadcast(weights)

    @F.arrow_udf("double")
    def compute_margin(features: pa.Array, values: pa.Array) -> pa.Array:
        products = bc_weights.value[features.flatten()] * values.flatten().to_numpy()
        return pa.array(
            np.bincount(pc.list_parent_indices(features), products, len(features))
        )

    margins_df = vectors_df.select(
        "example", compute_margin("features", "values").alias("margin"), "label"
    )
    _, margins, labels = map(np.array, margins_df.toArrow().sort_by("example").columns)
    inputs = np.stack([margins, np.ones_like(margins)], axis=1)
    prior = np.array([PRIOR_SLOPE, 0.0])
    penalty = np.diag([0.1, 1.0])
    inv_hessian_bound = np.linalg.inv(inputs.T @ inputs / 4 + penalty)
    params = prior
    for _ in range(2_000):
        gradient = inputs.T @ (_sigmoid(inputs @ params) - labels) + penalty @ (
            params - prior
        )
        params = params - inv_hessian_bound @ gradient
    return params.tolist()
