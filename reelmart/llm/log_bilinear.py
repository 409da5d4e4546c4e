"""A class-factored log-bilinear language model, trained by noise-contrastive estimation (NCE).

See Mnih and Teh, "A fast and simple algorithm for training neural probabilistic language models"
(2012). Vocabulary units are partitioned into groups. The embeddings of the last unit and the last
two groups are projected by position-specific matrices and summed into a predicted vector. The model
predicts a group and then a unit within it, so each softmax covers a few hundred outcomes regardless
of vocabulary size. An outcome's logit is its log relative frequency plus the dot product of its
embedding with the predicted vector.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np

from reelmart.llm.words import lengths_to_offsets

CONTEXT_SIZE = 2
# The last component of every predicted vector is 1, so an outcome's last component is its bias.
EMBEDDING_DIM = 16
GROUP_NOISE_SAMPLES = 32
BATCH_SIZE = 1024
POOL_SIZE = 128 * BATCH_SIZE
LEARNING_RATE = 0.2
INITIAL_ACCUMULATOR = 5.0
SETTLING_USES = 8
NORMALISER_ROWS = 256


class OutputVocabulary:
    """Units and groups in a shared id space (units first), with their relative frequencies."""

    def __init__(self, counts: np.ndarray, groups: np.ndarray):
        """`counts` must be positive. `groups` holds each unit's group id; ids must have no gaps."""
        totals = np.bincount(groups, counts).astype(np.int64)
        self.n_units, self.groups = len(counts), groups
        self.members = np.argsort(groups, kind="stable")
        self.starts = lengths_to_offsets(np.bincount(groups))
        self.has_rivals = np.diff(self.starts)[groups] > 1
        self.log_shares = np.log(
            np.append(counts / totals[groups], totals / totals.sum())
        )
        self._unit_ends = np.cumsum(counts[self.members])
        self._group_bounds = lengths_to_offsets(totals)

    def __len__(self) -> int:
        return len(self.log_shares)

    def draw_groups(
        self, rng: np.random.Generator, shape: tuple[int, ...]
    ) -> np.ndarray:
        draws = rng.integers(self._group_bounds[-1], size=shape)
        return np.searchsorted(self._group_bounds[1:], draws, "right")

    def draw_rivals(self, rng: np.random.Generator, units: np.ndarray) -> np.ndarray:
        """Sample a noise unit from the same group for each of `units`, weighted by count."""
        groups = self.groups[units]
        draws = rng.integers(self._group_bounds[groups], self._group_bounds[groups + 1])
        return self.members[np.searchsorted(self._unit_ends, draws, "right")]


@dataclass(frozen=True)
class LogBilinear:
    """`table` stacks the target embeddings, the context embeddings and the position matrices.

    `squares` holds AdaGrad's sum of squared gradients for each row.
    """

    outcomes: OutputVocabulary
    table: np.ndarray
    squares: np.ndarray

    @classmethod
    def initial(cls, vocab: OutputVocabulary) -> "LogBilinear":
        """Create a model initialised to the unigram distribution."""
        n_rows = 2 * len(vocab) + CONTEXT_SIZE * EMBEDDING_DIM
        table = (
            np.random.default_rng(0)
            .normal(0, 0.2, (n_rows, EMBEDDING_DIM))
            .astype(np.float32)
        )
        # Until it is trained, a context unit is represented by its group's embedding alone.
        table[: len(vocab) + vocab.n_units] = 0
        return cls(vocab, table, np.full(n_rows, INITIAL_ACCUMULATOR, np.float32))

    @property
    def mixing(self) -> np.ndarray:
        return self.table[2 * len(self.outcomes) :]

    def log_probabilities(
        self, contexts: np.ndarray, targets: np.ndarray
    ) -> np.ndarray:
        """Return ln P(target | context) = ln P(group | context) + ln P(target | group, context)."""
        vocab = self.outcomes
        vectors = self._target_vectors
        result = np.empty(len(targets))
        (unit_proj, group_proj), groups = self._contributions, vocab.groups[targets]
        # Sorting 16-bit integers takes linear time.
        order = np.argsort(
            groups.astype(np.min_scalar_type(len(group_proj))), kind="stable"
        )
        offsets = lengths_to_offsets(np.bincount(groups))
        for group in np.flatnonzero(np.diff(offsets)):
            indices = order[offsets[group] : offsets[group + 1]]
            last_ids, prev_ids = contexts.take(indices, axis=0).T
            prev_ids = vocab.groups[prev_ids]
            predicted = unit_proj.take(last_ids, axis=0) + group_proj.take(
                prev_ids, axis=0
            )
            log_probs = (
                predicted @ vectors[vocab.n_units + group]
                - self._normalisers[last_ids, prev_ids]
            )
            members = vocab.members[vocab.starts[group] : vocab.starts[group + 1]]
            if len(members) > 1:
                target_indices = np.searchsorted(members, targets[indices])
                log_probs = log_probs + _log_softmax(
                    predicted, vectors[members], target_indices
                )
            result[indices] = log_probs
        return result

    def nce_gradient(
        self,
        contexts: np.ndarray,
        targets: np.ndarray,
        noise_groups: np.ndarray,
        noise_units: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the sparse gradient of two NCE losses as row indices (with repeats) and values.

        The group loss discriminates each target's group from `noise_groups`, which the batch
        shares. The unit loss discriminates each target from its noise unit. `noise_units` has one
        entry per target whose group contains more than one unit.
        """
        table = self.table
        n_units = self.outcomes.n_units
        context_offset = len(self.outcomes)
        unit_rows = context_offset + contexts[:, 0]
        group_rows = context_offset + n_units + self.outcomes.groups.take(contexts)
        context_vectors = table.take(group_rows, axis=0).reshape(
            len(contexts), CONTEXT_SIZE * EMBEDDING_DIM
        )
        context_vectors[:, :EMBEDDING_DIM] += table.take(unit_rows, axis=0)
        predicted = context_vectors @ self.mixing
        predicted[:, -1] = 1

        pos_rows = n_units + self.outcomes.groups.take(targets)
        neg_rows = n_units + noise_groups
        pos_vectors = table.take(pos_rows, axis=0)
        neg_vectors = table.take(neg_rows, axis=0)
        pos_error = (
            _sigmoid(_rowwise_dot(pos_vectors, predicted) - math.log(len(noise_groups)))
            - 1
        )
        neg_error = _sigmoid(predicted @ neg_vectors.T - math.log(len(noise_groups)))
        grad_predicted = (
            np.einsum("i,ij->ij", pos_error, pos_vectors) + neg_error @ neg_vectors
        )

        pair_indices = np.flatnonzero(self.outcomes.has_rivals.take(targets))
        pairs = np.stack([targets[pair_indices], noise_units])
        pair_predicted = predicted.take(pair_indices, axis=0)
        pair_vectors = table.take(pairs, axis=0)
        pair_error = _sigmoid(_rowwise_dot(pair_vectors, pair_predicted))
        pair_error[0] -= 1
        grad_predicted[pair_indices] = grad_predicted.take(
            pair_indices, axis=0
        ) + np.einsum("pi,pij->ij", pair_error, pair_vectors)

        grad_predicted[:, -1] = 0
        grad_context = grad_predicted @ self.mixing.T
        grad_terms = [
            (pos_rows, np.einsum("i,ij->ij", pos_error, predicted)),
            (neg_rows, neg_error.T @ predicted),
            (pairs, np.einsum("pi,ij->pij", pair_error, pair_predicted)),
            (group_rows, grad_context),
            (unit_rows, grad_context[:, :EMBEDDING_DIM]),
            (
                np.arange(2 * context_offset, len(table)),
                context_vectors.T @ grad_predicted,
            ),
        ]
        rows = np.concatenate([rows.ravel() for rows, _ in grad_terms])
        return rows, np.concatenate(
            [values.reshape(-1, EMBEDDING_DIM) for _, values in grad_terms]
        )

    def update_from(self, examples: Iterable[np.ndarray]) -> np.ndarray:
        """Train a replica on `examples` (rows of context and target) and return its update.

        The result depends on the order of the examples, but not on how they are chunked. Sum the
        updates from multiple replicas and pass the total to `updated`.
        """
        replica = LogBilinear(self.outcomes, self.table.copy(), self.squares.copy())
        use_counts = np.zeros(len(self.table), np.float32)
        index_buffer = np.empty(len(self.table), np.intp)
        for pool in _iter_pools(examples):
            rng = np.random.default_rng(int(pool.sum()))
            pool = pool.take(rng.permutation(len(pool)), axis=0)
            batch_starts = range(0, len(pool), BATCH_SIZE)
            noise_groups = self.outcomes.draw_groups(
                rng, (len(batch_starts), GROUP_NOISE_SAMPLES)
            )
            needs_noise_unit = self.outcomes.has_rivals[pool[:, -1]]
            noise_units = self.outcomes.draw_rivals(rng, pool[:, -1][needs_noise_unit])
            noise_units = np.split(
                noise_units, np.cumsum(needs_noise_unit)[BATCH_SIZE - 1 :: BATCH_SIZE]
            )
            for start, *batch_noise in zip(batch_starts, noise_groups, noise_units):
                batch = pool[start : start + BATCH_SIZE]
                replica._step(
                    *replica.nce_gradient(batch[:, :-1], batch[:, -1], *batch_noise),
                    use_counts,
                    index_buffer
                )
        delta = np.column_stack(
            [replica.table - self.table, replica.squares - self.squares]
        )
        return np.column_stack(
            [delta * (SETTLING_USES + use_counts[:, None]), use_counts]
        )

    def updated(self, update_sum: np.ndarray) -> "LogBilinear":
        """Return a new model with the summed replica updates applied.

        Replicas that used a row far more than SETTLING_USES times have each converged on it, so
        their deltas are averaged. Deltas for a rare row are only initial steps, and roughly sum.
        """
        update_sum = update_sum.reshape(len(self.table), -1)
        delta = update_sum[:, :-1] / (SETTLING_USES + update_sum[:, -1:])
        return LogBilinear(
            self.outcomes, self.table + delta[:, :-1], self.squares + delta[:, -1]
        )

    @cached_property
    def _target_vectors(self) -> np.ndarray:
        """Target embeddings, with each outcome's log relative frequency added to its bias."""
        vectors = self.table[: len(self.outcomes)].copy()
        vectors[:, -1] += self.outcomes.log_shares
        return vectors

    @cached_property
    def _contributions(self) -> tuple[np.ndarray, np.ndarray]:
        """The last-unit and second-to-last-group projections that sum to a predicted vector."""
        vocab_size = len(self.outcomes)
        unit_vectors, group_vectors = np.split(
            self.table[vocab_size : 2 * vocab_size], [self.outcomes.n_units]
        )
        unit_proj = (unit_vectors + group_vectors[self.outcomes.groups]) @ self.mixing[
            :EMBEDDING_DIM
        ]
        group_proj = group_vectors @ self.mixing[EMBEDDING_DIM:]
        unit_proj[:, -1], group_proj[:, -1] = 1, 0
        return unit_proj, group_proj

    @cached_property
    def _normalisers(self) -> np.ndarray:
        """Log normalisers of the group softmax, indexed by last unit and second-to-last group.

        Since exp(a + b) = exp(a) * exp(b), all normalisers reduce to one matrix product.
        """

        def compute_shifted_exp(
            projections: np.ndarray,
        ) -> tuple[np.ndarray, np.ndarray]:
            logits = (
                projections @ self._target_vectors[self.outcomes.n_units :].T
            ).astype(np.float64)
            max_logits = logits.max(axis=1, keepdims=True)
            return np.exp(logits - max_logits), max_logits

        unit_proj, group_proj = self._contributions
        (group_exp, group_max), log_normalisers = compute_shifted_exp(
            group_proj
        ), np.empty((len(unit_proj), len(group_proj)), np.float32)
        for start in range(0, len(unit_proj), NORMALISER_ROWS):
            chunk = slice(start, start + NORMALISER_ROWS)
            unit_exp, unit_max = compute_shifted_exp(unit_proj[chunk])
            log_normalisers[chunk] = (
                np.log(unit_exp @ group_exp.T) + unit_max + group_max.T
            )
        return log_normalisers

    def _step(
        self,
        rows: np.ndarray,
        grad_terms: np.ndarray,
        use_counts: np.ndarray,
        index_buffer: np.ndarray,
    ):
        """Apply an in-place AdaGrad step to `rows` and add their occurrences to `use_counts`.

        `index_buffer` is scratch space for deduplicating and indexing the rows without a sort.
        """
        index_buffer[rows] = positions = np.arange(len(rows))
        unique_rows = rows.take(np.flatnonzero(index_buffer.take(rows) == positions))
        index_buffer[unique_rows] = positions[: len(unique_rows)]
        inverse = index_buffer.take(rows)
        gradient = np.zeros((len(unique_rows), EMBEDDING_DIM), np.float32)
        _scatter_add(gradient, inverse, grad_terms)
        accumulator = (
            self.squares.take(unique_rows)
            + _rowwise_dot(gradient, gradient) / EMBEDDING_DIM
        )
        steps = np.einsum("i,ij->ij", LEARNING_RATE / np.sqrt(accumulator), gradient)
        self.table[unique_rows] = self.table.take(unique_rows, axis=0) - steps
        self.squares[unique_rows] = accumulator
        use_counts[unique_rows] += np.bincount(inverse)


def _iter_pools(examples: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    """Rebatch the examples into arrays of POOL_SIZE rows. The last array may be smaller."""
    buffer = np.empty((0, CONTEXT_SIZE + 1), np.int64)
    for chunk in examples:
        buffer = np.concatenate([buffer, chunk])
        while len(buffer) >= POOL_SIZE:
            yield buffer[:POOL_SIZE]
            buffer = buffer[POOL_SIZE:]
    if len(buffer):
        yield buffer


def _log_softmax(
    predicted: np.ndarray, vectors: np.ndarray, target_indices: np.ndarray
) -> np.ndarray:
    """Return each predicted vector's log-softmax over `vectors` at its target index."""
    exp_sums = np.empty(len(predicted))
    ones = np.ones(len(vectors), vectors.dtype)
    with np.errstate(over="ignore", divide="ignore", invalid="ignore"):
        for start in range(0, len(predicted), NORMALISER_ROWS):
            logits = predicted[start : start + NORMALISER_ROWS] @ vectors.T
            exp_sums[start : start + NORMALISER_ROWS] = (
                np.exp(logits, out=logits) @ ones
            )
        log_normalisers = np.log(exp_sums)
    # Training keeps the sums near 1. Near overflow or underflow, use a slower, stable log-sum-exp.
    for row in np.flatnonzero(~(np.abs(log_normalisers) < 60)):
        log_normalisers[row] = np.logaddexp.reduce(
            vectors @ predicted[row], dtype=np.float64
        )
    return (
        _rowwise_dot(predicted, vectors.take(target_indices, axis=0)) - log_normalisers
    )


def _rowwise_dot(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.einsum("...j,...j->...", left, right)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (np.tanh(logits / 2) + 1) / 2


def _scatter_add(table: np.ndarray, rows: np.ndarray, values: np.ndarray) -> None:
    """table[rows] += values, accumulating repeats. Float pairs are viewed as complex for speed."""
    for column, addends in zip(table.view(np.complex64).T, values.view(np.complex64).T):
        np.add.at(column, rows, addends)
