"""Text quality classifier: kernel ridge regression on text statistics, with isotonic calibration.

Random Fourier features (Rahimi and Recht, 2007) approximate a Gaussian kernel, which reduces
training to one small linear system. Each partition computes partial sums for that system, so all
labelled rows are used without being collected to the driver.
"""

import math
import string
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrow_udf, avg, col, count, expr, stddev_pop

from skyledger.scratch import materialise

# Byte classes whose relative frequencies are included in the text statistics.
_BYTE_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    ".,;:",
    "!?",
    "#*$%&<>",
    "|",
    "\n",
)
_BYTE_CLASS_MATRIX = np.array(
    [[chr(byte) in byte_class for byte_class in _BYTE_CLASSES] for byte in range(256)],
    float,
)
_NUM_STATISTICS = len(_BYTE_CLASSES) + 7
_OUTLIER_Z_SCORE = 6
_CALIBRATION_BINS = 500
_ROW_BATCH_SIZE = 2048


@dataclass(frozen=True)
class FourierFeatures:
    """Feature map whose inner products approximate a Gaussian kernel on standardised inputs."""

    mean: np.ndarray
    deviation: np.ndarray
    frequencies: np.ndarray

    def __call__(self, statistics: np.ndarray) -> np.ndarray:
        """Return the features of each row, with a constant appended for the intercept."""
        z_scores = (statistics - self.mean) / self.deviation
        angles = z_scores.clip(-_OUTLIER_Z_SCORE, _OUTLIER_Z_SCORE) @ self.frequencies
        features = np.hstack([np.cos(angles), np.sin(angles)]) / math.sqrt(
            angles.shape[1]
        )
        return np.column_stack([features, np.ones(len(features))])


@dataclass(frozen=True)
class QualityModel:
    """Ridge ``weights`` over ``features``, with a monotonic probability calibration curve."""

    features: FourierFeatures
    weights: np.ndarray
    knots: np.ndarray
    probabilities: np.ndarray

    def score(self, statistics: Column | str) -> Column:
        """Return the probability that a text is high quality, or 0 if it is null or has no words."""

        @arrow_udf("double")
        def quality_score(column: pa.Array) -> pa.Array:
            raw_scores = np.concatenate(
                [
                    self.features(matrix) @ self.weights
                    for matrix in _to_matrices(column)
                ]
            )
            scores = np.zeros(len(column))
            scores[column.is_valid().to_numpy(False)] = np.interp(
                raw_scores, self.knots, self.probabilities
            )
            return pa.array(scores)

        return quality_score(statistics)


def compute_text_statistics(documents: DataFrame) -> DataFrame:
    """Return each row's ``doc_id`` and ``statistics`` over its full ``text`` (null if no words)."""

    def compute_batch_statistics(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = (
                _extract_statistics(text.as_py() or b"")
                for text in batch["text"].cast(pa.binary())
            )
            statistics = pa.array(rows, pa.list_(pa.float64()))
            yield pa.record_batch({"doc_id": batch["doc_id"], "statistics": statistics})

    texts = documents.select(col("doc_id").cast("long"), "text")
    text_statistics = texts.mapInArrow(
        compute_batch_statistics, "doc_id long, statistics array<double>"
    )
    return materialise(text_statistics, "statistics")


def fit_quality_model(
    examples: DataFrame,
    num_frequencies: int = 128,
    l2_penalty: float = 0.1,
    seed: int = 0,
) -> QualityModel:
    """Train on ``statistics`` with a ``label`` of 0 or 1. With no such rows, texts score 0.5.

    Calibration uses leave-one-out scores, which have a closed form in ridge regression, to avoid
    the optimistic bias of in-sample predictions.
    """
    training_data = examples.where("statistics IS NOT NULL AND label IN (0, 1)")
    training_data = materialise(
        training_data.select("statistics", col("label").cast("double")), "examples"
    )
    stat_columns = [col("statistics")[index] for index in range(_NUM_STATISTICS)]
    moments = training_data.agg(
        array(*map(avg, stat_columns)), array(*map(stddev_pop, stat_columns))
    ).first()
    mean, stddev = np.nan_to_num(np.array(moments, float))
    # The kernel bandwidth is the typical distance of a standardised row from the mean.
    frequencies = np.random.default_rng(seed).normal(
        0, _NUM_STATISTICS**-0.5, (_NUM_STATISTICS, num_frequencies)
    )
    features = FourierFeatures(mean, np.maximum(stddev, 0.02), frequencies)

    num_features = 2 * num_frequencies + 1
    sums = training_data.mapInArrow(
        partial(_accumulate_normal_equations, features), "cell long, value double"
    )
    sums = sums.groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
    normal_equations = np.zeros((num_features, num_features + 1))
    normal_equations.flat[sums["cell"].to_numpy()] = sums["value"].to_numpy()
    # Avoid LU decomposition: its threads can deadlock after a fork, and Spark's launcher forks.
    inverse = np.linalg.pinv(
        normal_equations[:, :-1] + l2_penalty * np.eye(num_features), hermitian=True
    )
    weights = inverse @ normal_equations[:, -1]

    loo_scores = training_data.mapInArrow(
        partial(_leave_one_out_scores, features, inverse, weights),
        "raw double, label double",
    )
    bins = loo_scores.groupBy(
        expr(f"width_bucket(raw, -0.5, 1.5, {_CALIBRATION_BINS})")
    )
    bins = bins.agg(avg("raw"), avg("label"), count("*")).collect()
    knots, probabilities = fit_isotonic_curve(
        [row[1:] for row in bins] or [(0.0, 0.5, 1)]
    )
    return QualityModel(features, weights, knots, probabilities)


def fit_isotonic_curve(
    points: Iterable[tuple[float, float, float]],
) -> tuple[np.ndarray, np.ndarray]:
    """Run pool adjacent violators on (x, y, weight) points and return each pool's mean x and y."""
    pools = []
    for x, y, weight in sorted(points):
        pool = np.array([x * weight, y * weight, weight])
        while pools and pools[-1][1] * pool[2] > pool[1] * pools[-1][2]:
            pool += pools.pop()
        pools.append(pool)
    x_sums, y_sums, weights = np.array(pools).T
    return x_sums / weights, y_sums / weights


def _extract_statistics(text: bytes) -> list[float] | None:
    words = text.split()
    if not words:
        return None
    word_counts = Counter(words)
    word_lengths = np.fromiter(map(len, words), np.int64, len(words))
    trigrams = set(zip(words, words[1:], words[2:], strict=False))
    lines = [line for line in text.splitlines() if line.strip()]
    byte_class_counts = (
        np.bincount(np.frombuffer(text, np.uint8), minlength=256) @ _BYTE_CLASS_MATRIX
    )
    return [
        math.log(len(words)),
        math.log(word_lengths.mean()),
        np.count_nonzero(word_lengths <= 3) / len(words),
        len(word_counts) / len(words),
        max(word_counts.values()) / len(words),
        len(trigrams) / (len(words) - 2) if trigrams else 1.0,
        len(set(lines)) / len(lines),
        *np.sqrt(byte_class_counts / len(text)),
    ]


def _to_matrices(statistics: pa.ListArray) -> list[np.ndarray]:
    """Split the non-null rows into matrices whose features each fit in a few megabytes."""
    rows = statistics.flatten().to_numpy().reshape(-1, _NUM_STATISTICS)
    return np.split(rows, range(_ROW_BATCH_SIZE, len(rows), _ROW_BATCH_SIZE))


def _featurise_batches(
    features: FourierFeatures, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for batch in batches:
        for index, matrix in enumerate(_to_matrices(batch["statistics"])):
            yield features(matrix), batch["label"].slice(
                index * _ROW_BATCH_SIZE, len(matrix)
            ).to_numpy()


def _accumulate_normal_equations(
    features: FourierFeatures, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the flattened entries of a partition's augmented matrix [X'X | X'y]."""
    total = sum(
        x.T @ np.column_stack([x, y]) for x, y in _featurise_batches(features, batches)
    )
    if np.ndim(total):
        yield pa.record_batch({"cell": np.arange(total.size), "value": total.ravel()})


def _leave_one_out_scores(
    features: FourierFeatures,
    inverse: np.ndarray,
    weights: np.ndarray,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for x, y in _featurise_batches(features, batches):
        leverage = (x @ inverse * x).sum(axis=1)
        yield pa.record_batch(
            {"raw": (x @ weights - leverage * y) / (1 - leverage), "label": y}
        )
