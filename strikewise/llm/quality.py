"""A document quality classifier: kernel ridge regression with calibrated scores.

Random Fourier features (Rahimi and Recht, 2007) of text statistics approximate a Gaussian kernel.
Each partition computes partial sums of the normal equations, Spark aggregates them, and only the
resulting fixed-size system is solved on the driver. Sums are kept per fold, so the same pass also
produces the cross-validation models. Isotonic regression on their out-of-fold scores calibrates
ridge scores to probabilities. Every labelled row is used.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strikewise.llm.tables import checkpoint_and_clean_shuffle
from strikewise.llm.text_statistics import STATISTICS, text_statistics
from strikewise.llm.words import make_text_udf
from strikewise.runtime import fits_broadcast

FOLDS = 5
ROWS_PER_PARTITION = 50_000
# Calibration bin width for ridge scores, which are clipped to [-0.5, 1.5].
SCORE_STEP = 0.005
# Floor on the standard deviation, so scaling does not amplify near-constant statistics.
MIN_SPREAD = 0.05


@dataclass(frozen=True)
class KernelRidge:
    """Kernel ridge hyperparameters.

    `bandwidth` is the kernel's length scale in standard deviations of the statistics.
    """

    features: int = 256
    bandwidth: float = 5.0
    penalty: float = 0.01
    seed: int = 0


@dataclass(frozen=True)
class FourierFeatures:
    """Maps statistics to features whose inner products approximate the kernel, plus a bias term."""

    frequencies: np.ndarray
    phases: np.ndarray

    @classmethod
    def draw(cls, stddevs: np.ndarray, settings: KernelRidge) -> "FourierFeatures":
        """Sample a random feature map scaled by the statistics' standard deviations."""
        rng = np.random.default_rng(settings.seed)
        scales = settings.bandwidth * np.fmax(stddevs, MIN_SPREAD)
        frequencies = (
            rng.normal(size=(len(stddevs), settings.features)) / scales[:, None]
        )
        return cls(frequencies, rng.uniform(0, 2 * np.pi, settings.features))

    @property
    def width(self) -> int:
        return len(self.phases) + 1

    def __call__(self, statistics: np.ndarray) -> np.ndarray:
        cosines = np.cos(statistics @ self.frequencies + self.phases) * np.sqrt(
            2 / len(self.phases)
        )
        return np.column_stack([cosines, np.ones(len(cosines))])


@dataclass(frozen=True)
class QualityModel:
    """Ridge weights and a monotonic calibration curve from scores (`knots`) to probabilities."""

    features: FourierFeatures
    weights: np.ndarray
    knots: np.ndarray
    probabilities: np.ndarray

    def score(self, text: str = "text") -> Column:
        """Return the probability that a text is high quality.

        Texts are never truncated. Null texts and texts with no words score 0.
        """

        def score_batch(texts):
            rows = list(text_statistics(texts))
            statistics = np.array([row or [0.0] * len(STATISTICS) for row in rows])
            ridge_scores = self.features(statistics) @ self.weights
            calibrated = np.interp(ridge_scores, self.knots, self.probabilities)
            # Round off floating-point noise caused by the order of the distributed sums.
            return (calibrated.round(6) * [row is not None for row in rows]).tolist()

        return make_text_udf(score_batch, "double")(text)


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, settings: KernelRidge = KernelRidge()
) -> QualityModel:
    """Fit a model using only the document text and `labels` (`doc_id`, `quality` 0 or 1).

    Other label values, unmatched labels and texts with no words are ignored. Multiple labels for a
    document are averaged, and documents are not deduplicated. If there are no training examples,
    every text that contains words scores 1.
    """
    examples = _examples(docs, labels)
    stddev_exprs = (
        F.stddev_pop(F.col("statistics")[i]) for i in range(len(STATISTICS))
    )
    count, *stddevs = examples.select(F.count("*"), *stddev_exprs).first()
    features = FourierFeatures.draw(np.array(stddevs, float), settings)
    if not count:
        return QualityModel(features, np.zeros(features.width), np.zeros(1), np.ones(1))

    examples = examples.coalesce(math.ceil(count / ROWS_PER_PARTITION))
    fold_equations = _normal_equations(examples, features)
    total = fold_equations.sum(axis=0)
    out_of_fold_weights = np.array(
        [
            _solve_ridge(total - held_out, settings.penalty)
            for held_out in fold_equations
        ]
    )
    curve = fit_isotonic_curve(
        _aggregate_out_of_fold_labels(examples, features, out_of_fold_weights)
    )
    return QualityModel(features, _solve_ridge(total, settings.penalty), *curve)


def drop_low_quality(
    docs: DataFrame, model: QualityModel, threshold: float = 0.7
) -> DataFrame:
    """Keep rows whose text scores at least `threshold`, preserving all columns and duplicates.

    Null texts and texts with no words score 0, so any positive threshold drops them. Empty input
    produces empty output.
    """
    scored = docs.select(F.struct("*").alias("row"), model.score().alias("score"))
    return scored.filter(F.col("score") >= threshold).select("row.*")


def fit_isotonic_curve(
    bins: list[tuple[float, float, int]],
) -> tuple[np.ndarray, np.ndarray]:
    """Fit an isotonic regression with the pool adjacent violators algorithm (PAVA).

    Each bin is (score, label sum, row count). Returns the sorted scores and their fitted means.
    """
    bins, pools = sorted(bins), []
    for _, label_sum, n_rows in bins:
        n_bins = 1
        while pools and pools[-1][0] / pools[-1][1] >= label_sum / n_rows:
            prev_sum, prev_rows, prev_bins = pools.pop()
            label_sum, n_rows, n_bins = (
                label_sum + prev_sum,
                n_rows + prev_rows,
                n_bins + prev_bins,
            )
        pools.append((label_sum, n_rows, n_bins))
    means = [
        label_sum / n_rows for label_sum, n_rows, n_bins in pools for _ in range(n_bins)
    ]
    return np.array([score for score, _, _ in bins]), np.array(means)


def _examples(docs: DataFrame, labels: DataFrame) -> DataFrame:
    mean_labels = (
        labels.filter("quality IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.avg("quality").alias("label"))
    )
    texts = docs.select("doc_id", "text")
    # Avoid shuffling text: prefilter with a broadcast semi join if the labels are small enough.
    # Larger label tables are joined only to the computed statistics.
    if fits_broadcast(labels.select("doc_id")):
        texts = texts.join(F.broadcast(labels.select("doc_id")), "doc_id", "left_semi")
    statistics = make_text_udf(text_statistics, "array<double>")("text").alias(
        "statistics"
    )
    doc_stats = texts.select("doc_id", statistics).filter("statistics IS NOT NULL")
    fold = F.pmod(F.xxhash64("doc_id"), F.lit(FOLDS)).alias("fold")
    return checkpoint_and_clean_shuffle(
        doc_stats.join(mean_labels, "doc_id").select("statistics", "label", fold)
    )


def _batch_to_arrays(
    batch: pa.RecordBatch, features: FourierFeatures
) -> tuple[np.ndarray, ...]:
    statistics = batch["statistics"].flatten().to_numpy().reshape(-1, len(STATISTICS))
    return features(statistics), batch["label"].to_numpy(), batch["fold"].to_numpy()


def _normal_equations(examples: DataFrame, features: FourierFeatures) -> np.ndarray:
    """Compute the augmented matrix [Z'Z | Z'y] for each fold."""
    shape = FOLDS, features.width, features.width + 1

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(shape)
        for batch in batches:
            feature_matrix, labels, folds = _batch_to_arrays(batch, features)
            for fold in range(FOLDS):
                fold_matrix = feature_matrix[folds == fold]
                sums[fold] += fold_matrix.T @ np.column_stack(
                    [fold_matrix, labels[folds == fold]]
                )
        yield pa.record_batch({"cell": np.arange(sums.size), "amount": sums.ravel()})

    partial_sums = examples.mapInArrow(sum_partition, "cell bigint, amount double")
    cells = partial_sums.groupBy("cell").agg(F.sum("amount").alias("amount")).toArrow()
    return cells.sort_by("cell")["amount"].to_numpy().reshape(shape)


def _solve_ridge(equations: np.ndarray, penalty: float) -> np.ndarray:
    return np.linalg.solve(
        equations[:, :-1] + penalty * np.eye(len(equations)), equations[:, -1]
    )


def _aggregate_out_of_fold_labels(
    examples: DataFrame, features: FourierFeatures, out_of_fold_weights: np.ndarray
) -> list[tuple[float, float, int]]:
    """Bin examples by out-of-fold score and return (score, label sum, row count) for each bin."""

    def score_out_of_fold(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            feature_matrix, labels, folds = _batch_to_arrays(batch, features)
            scores = np.einsum(
                "ij,ij->i", feature_matrix, out_of_fold_weights[folds]
            ).clip(-0.5, 1.5)
            yield pa.record_batch(
                {"step": np.rint(scores / SCORE_STEP), "label": labels}
            )

    scored = examples.mapInArrow(score_out_of_fold, "step double, label double")
    bins = scored.groupBy("step").agg(F.sum("label"), F.count("*")).collect()
    return [
        (bin_idx * SCORE_STEP, label_sum, n_rows) for bin_idx, label_sum, n_rows in bins
    ]
