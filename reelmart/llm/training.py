"""Training data sampling and logistic regression for the classifiers in this package."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, xxhash64

from reelmart.llm.documents import select_corpus_columns
from reelmart.scratch import materialize

NEWTON_ITERATIONS = 12
CONJUGATE_GRADIENT_ITERATIONS = 12


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, label_col: str, max_rows: int
) -> DataFrame:
    """Sample up to `max_rows` distinct texts, each with a 0/1 `label` and a pseudorandom `draw`.

    Labelled ids present in `docs` are sampled by hash, so the result is deterministic. Null labels
    are dropped, and conflicting labels for an id or text resolve to the maximum. If several texts
    share an id, the first in sort order is used.
    """
    valid_labels = labels.select(
        col("doc_id").cast("long"), col(label_col).cast("int").alias("label")
    )
    valid_labels = (
        valid_labels.dropna().groupBy("doc_id").agg(F.max("label").alias("label"))
    )
    matched_labels = valid_labels.join(
        select_corpus_columns(docs).select("doc_id"), "doc_id", "left_semi"
    )
    sampled_labels = matched_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(
        max_rows
    )
    # Broadcast the sampled labels (at most max_rows) to avoid shuffling the corpus.
    sample = select_corpus_columns(docs).join(broadcast(sampled_labels), "doc_id")
    sample = sample.groupBy("doc_id", "label").agg(F.min("text").alias("text"))
    deduplicated = sample.groupBy("text").agg(
        F.max(col("label") > 0).cast("int").alias("label")
    )
    return materialize(
        deduplicated.withColumn("draw", xxhash64("text").bitwiseAND(0x7FFFFFFF))
    )


@dataclass
class SparseRows:
    """A sparse matrix in coordinate (COO) format, with matrix-vector product and transpose."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    def __matmul__(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, self.values * vector[self.columns], self.shape[0])

    def transpose(self) -> "SparseRows":
        return SparseRows(self.columns, self.rows, self.values, self.shape[::-1])


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def fit_logistic(
    features: np.ndarray | SparseRows,
    targets: np.ndarray,
    prior: np.ndarray,
    penalty: float,
) -> np.ndarray:
    """Fit logistic regression weights with the truncated Newton method.

    Minimises log loss + penalty / 2 * ||weights - prior||^2. Targets must be between 0 and 1.
    Returns the prior if there are no rows.
    """
    transposed = features.transpose()

    def compute_loss(weights: np.ndarray) -> float:
        logits = features @ weights
        l2_term = penalty / 2 * np.sum((weights - prior) ** 2)
        return np.sum(np.logaddexp(0, logits) - targets * logits) + l2_term

    weights = prior.astype(float)
    for _ in range(NEWTON_ITERATIONS):
        probabilities = sigmoid(features @ weights)
        curvature = probabilities * (1 - probabilities)
        residual = transposed @ (targets - probabilities) - penalty * (weights - prior)
        step = np.zeros_like(weights)
        direction = residual
        sq_norm = residual @ residual
        if sq_norm < 1e-6:
            break
        tolerance = sq_norm * 1e-3
        for _ in range(CONJUGATE_GRADIENT_ITERATIONS):
            hessian_product = (
                transposed @ (curvature * (features @ direction)) + penalty * direction
            )
            step_size = sq_norm / (direction @ hessian_product)
            step = step + step_size * direction
            residual = residual - step_size * hessian_product
            prev_sq_norm = sq_norm
            sq_norm = residual @ residual
            if sq_norm < tolerance:
                break
            direction = residual + sq_norm / prev_sq_norm * direction
        current_loss = compute_loss(weights)
        while compute_loss(weights + step) > current_loss and np.abs(step).max() > 1e-9:
            step /= 2
        weights = weights + step
    return weights
