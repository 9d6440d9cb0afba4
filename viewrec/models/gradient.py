"""Biased matrix factorisation by mini-batch Adagrad, with squared, logistic or WARP loss.

An id's state is its bias, its factors, and two squared-gradient accumulators: one for the bias and one shared by
the factors. Block states are averaged, weighted by the squared gradient each accumulated, so a rare programme keeps
the full update from its only block and a popular one does not overshoot. Accumulators are averaged too: summing
them would shrink the step size with every additional block, until training stalled on a large cluster.

Ratings are not normalised. An Adagrad step is bounded regardless of its gradient, so vectors stay in single
precision; only gradient magnitudes are stored as doubles, in a unit derived from the largest rating.
"""

import math
from abc import ABC, abstractmethod
from copy import copy
from dataclasses import dataclass
from typing import ClassVar, NamedTuple, Self

import numpy as np

from viewrec.functions.batches import search_sorted_keys, run_starts

BATCHES_PER_PASS = 8
MIN_BATCH, MAX_BATCH = 32, 1024
MARKS_PER_EXAMPLE = 8

# Negative samples scored for every example; the rest are scored only for examples with no margin violation yet.
INITIAL_DRAWS = 4

# Initial squared-gradient accumulators (bias, factors) for new ids and for previously trained ids.
INITIAL_ACCUMULATORS = (1.0, 0.01)
WARM_START_ACCUMULATORS = (2.0, 0.25)

# The averaging weight of a block that did not update a programme; it matters only if no block updated it.
MIN_SAMPLE_WEIGHT = 1e-12


def gradient_unit(max_value: float) -> float:
    """Return a power-of-two unit in which the squares of both the largest and typical gradients fit in a double.

    Adagrad's steps do not depend on the unit, and dividing by a power of two is exact.
    """
    return 2.0 ** (math.frexp(max(1.0, max_value))[1] // 2)


class EmbeddingStates(NamedTuple):
    """Per-id state: bias and factors, two squared-gradient accumulators, and the factors to regularise towards.

    `anchors` has no columns outside a warm start, and is all zeros for an unanchored id.
    """

    vectors: np.ndarray
    sums: np.ndarray
    anchors: np.ndarray

    def mixed(self, weights: np.ndarray, starts: np.ndarray) -> tuple[Self, np.ndarray]:
        """Return each row segment's weighted mean and total weights, using separate bias and factor `weights`."""
        if len(starts) == len(weights):
            return self, weights
        totals = np.add.reduceat(weights, starts)
        norm_weights = weights / np.repeat(
            totals, np.diff(starts, append=len(weights)), axis=0
        )
        element_weights = np.float32(norm_weights).take(
            [0, *[1] * (self.vectors.shape[1] - 1)], axis=1
        )
        means = np.add.reduceat(
            self.vectors * element_weights, starts
        ), np.add.reduceat(self.sums * norm_weights, starts)
        return type(self)(*means, self.anchors[starts]), totals


class UnpackedStates(NamedTuple):
    """States unpacked into separate contiguous arrays for training, since NumPy is far slower on column slices."""

    bias: np.ndarray
    factors: np.ndarray
    bias_sums: np.ndarray
    factor_sums: np.ndarray
    anchors: np.ndarray

    @classmethod
    def of(cls, states: EmbeddingStates) -> Self:
        parts = (
            states.vectors[:, 0],
            states.vectors[:, 1:],
            *states.sums.T,
            states.anchors,
        )
        return cls(*(np.array(part, order="C") for part in parts))

    def write_to(self, states: EmbeddingStates) -> None:
        states.vectors[:, 0], states.vectors[:, 1:] = self.bias, self.factors
        states.sums[:, 0], states.sums[:, 1] = self.bias_sums, self.factor_sums


@dataclass
class TrainingBlock:
    """One block of training data. Example `n` links state `rows[n]` to state `columns[n]` with `values[n]`.

    Examples are sorted by row, then column, so their row-major flat indices (`cells`) ascend. `pool` holds the
    columns of a uniform random sample of the catalogue's `catalog_size` programmes, for negative sampling.
    A learner's `learn` receives `EmbeddingStates`, and its `slopes` receives `UnpackedStates`.
    """

    subscribers: EmbeddingStates | UnpackedStates
    programs: EmbeddingStates | UnpackedStates
    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    pool: np.ndarray
    catalog_size: int
    unit: float

    def __post_init__(self) -> None:
        self.cells = self.cells_at(self.rows, self.columns)
        self._marks = np.zeros(
            1 << (MARKS_PER_EXAMPLE * len(self.cells)).bit_length(), bool
        )
        self._marks[self.cells & (len(self._marks) - 1)] = True

    def cells_at(self, rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
        """Return flat indices into the block's row-major subscriber-by-programme matrix."""
        return rows * len(self.programs.anchors) + columns

    def has_examples(self, rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
        """Return whether each cell has an example, prefiltering with a bitmap of low index bits before searching."""
        cells = self.cells_at(rows, columns)
        found = self._marks.take(cells & (len(self._marks) - 1))
        candidates = np.flatnonzero(found)
        found[candidates] = search_sorted_keys(self.cells, cells[candidates])[1]
        return found


class SparseGradients(NamedTuple):
    """Gradients for the states at `positions`, which may repeat; `scale` multiplies `factors` and `bias`, if any."""

    positions: np.ndarray
    scale: np.ndarray
    bias: np.ndarray | None
    factors: np.ndarray


def hash_to_uniform(ids: np.ndarray, width: int, salt: int) -> np.ndarray:
    """Hash ids to uniform values in [-0.5, 0.5), independently of which task processes them (SplitMix64)."""
    streams = np.random.default_rng(salt).integers(2**63, size=width, dtype=np.uint64)
    hashes = ids.astype(np.uint64)[:, None] * np.uint64(0x9E3779B97F4A7C15) + streams
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        hashes = (hashes ^ (hashes >> np.uint64(shift))) * np.uint64(multiplier)
    return (hashes >> np.uint64(11)) / 2.0**53 - 0.5


def _scatter_add_rows(
    target: np.ndarray, indices: np.ndarray, deltas: np.ndarray
) -> None:
    """Scatter-add rows in order. Viewing them as complex numbers adds two elements at a time with the same result."""
    if target.shape[1] % 2 == 0:
        target = target.view(np.complex64)
        deltas = deltas.view(np.complex64)
    flat_indices = (indices * target.shape[1])[:, None] + np.arange(target.shape[1])
    np.add.at(target.reshape(-1), flat_indices.ravel(), deltas.ravel())


def _update_adagrad_step_sizes(
    accumulators: np.ndarray,
    indices: np.ndarray,
    scale: np.ndarray,
    squared_grads: np.ndarray,
    learning_rate: float,
) -> np.ndarray:
    """Add the squared gradients to `accumulators` and return the Adagrad multiplier for each gradient."""
    scale = scale * (squared_grads > 0)
    np.add.at(accumulators, indices, scale**2 * squared_grads)
    return np.float32(scale * -learning_rate / np.sqrt(accumulators.take(indices)))


@dataclass(frozen=True)
class GradientLearner(ABC):
    """Base class with the hyperparameters and optimiser shared by all losses.

    `l2` penalises the factors and, in a warm start, `anchoring` penalises a programme's distance from its stored
    factors. Both are applied per example, so their strength relative to the loss is independent of dataset size.
    """

    loss: ClassVar[str]

    components: int
    epochs: int
    bias_rate: float
    factor_rate: float
    l2: float
    min_local_epochs: int = 5
    max_local_epochs: int = 5
    seed: int = 0
    anchoring: float = 0.3

    def __post_init__(self) -> None:
        if self.components < 1 or self.epochs < 0 or self.seed < 0:
            raise ValueError(
                f"a learner needs a component, and neither epochs nor seed may be negative: {self}"
            )

    @abstractmethod
    def slopes(
        self, block: TrainingBlock, batch: np.ndarray, rng: np.random.Generator
    ) -> tuple[SparseGradients, SparseGradients]:
        """Compute the subscriber and programme gradients for the examples in `batch`."""

    def schedule(self) -> list[int]:
        """Return the number of local epochs for each step.

        It doubles from `min_local_epochs` to `max_local_epochs`, since averaging matters most early in training.
        """
        steps: list[int] = []
        while (scheduled := sum(steps)) < self.epochs:
            steps.append(
                min(
                    max(self.min_local_epochs, scheduled),
                    self.max_local_epochs,
                    self.epochs - scheduled,
                )
            )
        return steps or [0]

    def first_states(
        self,
        ids: np.ndarray,
        side: str,
        has_vector: np.ndarray,
        stored_vectors: np.ndarray,
        unit: float,
    ) -> EmbeddingStates:
        """Initialise from `stored_vectors` where `has_vector`; other ids get zero bias and small random factors."""
        factors = (
            hash_to_uniform(ids, self.components, 2 * self.seed + (side == "program"))
            / self.components
        )
        vectors = np.float32(np.column_stack([np.zeros(len(ids)), factors]))
        vectors[has_vector] = stored_vectors
        accumulators = (
            np.where(has_vector[:, None], WARM_START_ACCUMULATORS, INITIAL_ACCUMULATORS)
            / unit**2
        )
        return EmbeddingStates(
            vectors, accumulators, vectors[:, 1:] * has_vector[:, None]
        )

    def learn(
        self, block: TrainingBlock, local_epochs: int, rng: np.random.Generator
    ) -> None:
        """Train on the block's examples in shuffled mini-batches, updating its states in place."""
        batch_size = int(
            np.clip(len(block.values) // BATCHES_PER_PASS, MIN_BATCH, MAX_BATCH)
        )
        unpacked = copy(block)
        unpacked.subscribers, unpacked.programs = UnpackedStates.of(
            block.subscribers
        ), UnpackedStates.of(block.programs)
        for _ in range(local_epochs):
            order = rng.permutation(len(block.values))
            for start in range(0, len(order), batch_size):
                subscriber_grads, program_grads = self.slopes(
                    unpacked, np.sort(order[start : start + batch_size]), rng
                )
                self._descend(unpacked.subscribers, subscriber_grads, block.unit)
                self._descend(unpacked.programs, program_grads, block.unit)
        unpacked.subscribers.write_to(block.subscribers)
        unpacked.programs.write_to(block.programs)

    def _descend(
        self, states: UnpackedStates, gradients: SparseGradients, unit: float
    ) -> None:
        indices, scale, bias_grads, factor_grads = gradients
        scale = scale / unit
        if states.anchors.size:
            anchors = states.anchors[indices]
            factor_grads += (
                self.anchoring
                * (states.factors[indices] - anchors)
                * anchors.any(axis=1, keepdims=True)
            )
        if bias_grads is not None:
            step_sizes = _update_adagrad_step_sizes(
                states.bias_sums, indices, scale, bias_grads**2, self.bias_rate
            )
            np.add.at(states.bias, indices, step_sizes * bias_grads)
        squared_grads = (
            np.einsum("ij,ij->i", factor_grads, factor_grads) / self.components
        )
        step_sizes = _update_adagrad_step_sizes(
            states.factor_sums, indices, scale, squared_grads, self.factor_rate
        )
        _scatter_add_rows(
            states.factors,
            indices,
            np.multiply(factor_grads, step_sizes[:, None], out=factor_grads),
        )


class PointwiseLearner(GradientLearner):
    """Base class for losses computed independently from each example's score."""

    @abstractmethod
    def derivative(self, scores: np.ndarray, values: np.ndarray) -> np.ndarray:
        """Return the derivative of each example's loss with respect to its score."""

    def slopes(
        self, block: TrainingBlock, batch: np.ndarray, rng: np.random.Generator
    ) -> tuple[SparseGradients, SparseGradients]:
        rows = block.rows[batch]
        columns = block.columns[batch]
        subscriber_factors = block.subscribers.factors.take(rows, 0)
        program_factors = block.programs.factors.take(columns, 0)
        scores = (
            block.subscribers.bias[rows]
            + block.programs.bias[columns]
            + np.einsum("ij,ij->i", subscriber_factors, program_factors)
        )
        error = self.derivative(scores, block.values[batch])
        scale = np.maximum(1.0, np.abs(error))
        error = np.float32(error / scale)
        l2 = np.float32(self.l2 / scale)[:, None]
        return (
            SparseGradients(
                rows,
                scale,
                error,
                error[:, None] * program_factors + l2 * subscriber_factors,
            ),
            SparseGradients(
                columns,
                scale,
                error,
                error[:, None] * subscriber_factors + l2 * program_factors,
            ),
        )


@dataclass(frozen=True)
class SquaredError(PointwiseLearner):
    """Predicts each example's value (Koren, Bell and Volinsky 2009)."""

    loss: ClassVar[str] = "squared"

    components: int = 100
    epochs: int = 20
    bias_rate: float = 0.035
    factor_rate: float = 0.025
    l2: float = 0.05

    def derivative(self, scores: np.ndarray, values: np.ndarray) -> np.ndarray:
        return scores - values


@dataclass(frozen=True)
class Logistic(PointwiseLearner):
    """Treats every example as a positive with loss ln(1 + exp(-score)), weighted by its value.

    Without negatives it mostly learns programme popularity, so its recommendations are barely personalised.
    """

    loss: ClassVar[str] = "logistic"

    components: int = 10
    epochs: int = 10
    bias_rate: float = 0.05
    factor_rate: float = 0.005
    l2: float = 0.0

    def derivative(self, scores: np.ndarray, values: np.ndarray) -> np.ndarray:
        return -values * (1 - np.tanh(scores / 2)) / 2


def _count_draws_to_violation(
    block: TrainingBlock,
    rows: np.ndarray,
    subscriber_factors: np.ndarray,
    thresholds: np.ndarray,
    samples: np.ndarray,
) -> np.ndarray:
    """Count the draws each row needs to find an unwatched programme scoring above its threshold; 0 if none does."""
    columns = block.pool.take(samples)
    scores = np.einsum(
        "ij,ikj->ik", subscriber_factors, block.programs.factors.take(columns, 0)
    )
    scores += block.programs.bias.take(columns)
    candidates = np.flatnonzero(scores > thresholds[:, None])
    violations = candidates[
        ~block.has_examples(
            rows[candidates // samples.shape[1]], columns.take(candidates)
        )
    ]
    violating_rows = violations // samples.shape[1]
    starts = run_starts(violating_rows)
    draws = np.zeros(len(rows), np.int64)
    draws[violating_rows[starts]] = (violations - violating_rows * samples.shape[1])[
        starts
    ] + 1
    return draws


@dataclass(frozen=True)
class Warp(GradientLearner):
    """Learns to rank each watched programme above a sampled negative that violates the `margin`.

    The fewer draws it takes to find a violation, the lower the programme is estimated to rank and the
    larger the step (Weston, Bengio and Usunier 2011). An example's value is its weight.
    """

    loss: ClassVar[str] = "warp"

    components: int = 30
    epochs: int = 10
    bias_rate: float = 0.2
    factor_rate: float = 0.1
    l2: float = 0.15
    min_local_epochs: int = 1
    max_local_epochs: int = 3
    margin: float = 1.0
    max_sampled: int = 10

    def slopes(
        self, block: TrainingBlock, batch: np.ndarray, rng: np.random.Generator
    ) -> tuple[SparseGradients, SparseGradients]:
        rows = block.rows.take(batch)
        positive_columns = block.columns.take(batch)
        programs = block.programs
        subscriber_factors = block.subscribers.factors.take(rows, 0)
        positives = programs.factors.take(positive_columns, 0)
        thresholds = (
            programs.bias.take(positive_columns)
            + np.einsum("ij,ij->i", subscriber_factors, positives)
            - self.margin
        )
        samples = rng.integers(
            len(block.pool),
            size=(len(batch), self.max_sampled if len(block.pool) else 0),
        )
        draws = _count_draws_to_violation(
            block, rows, subscriber_factors, thresholds, samples[:, :INITIAL_DRAWS]
        )
        pending = np.flatnonzero(draws == 0)
        extra_draws = _count_draws_to_violation(
            block,
            rows[pending],
            subscriber_factors.take(pending, 0),
            thresholds[pending],
            samples[pending, INITIAL_DRAWS:],
        )
        draws[pending] = (extra_draws + INITIAL_DRAWS) * (extra_draws > 0)

        violating_rows = np.flatnonzero(draws)
        draws = draws[violating_rows]
        estimated_rank = np.maximum(1, (block.catalog_size - 1) // draws)
        weight = block.values[batch[violating_rows]] * (
            np.log1p(estimated_rank) / np.log1p(block.catalog_size)
        )
        columns = np.concatenate(
            [
                positive_columns[violating_rows],
                block.pool[samples[violating_rows, draws - 1]],
            ]
        )
        subscriber_factors = subscriber_factors.take(violating_rows, 0)
        program_grads = programs.factors.take(columns, 0)
        positives = program_grads[: len(violating_rows)]
        negatives = program_grads[len(violating_rows) :]
        subscriber_grads = negatives - positives
        subscriber_grads += self.l2 * subscriber_factors
        program_grads *= self.l2
        positives -= subscriber_factors
        negatives += subscriber_factors
        return (
            SparseGradients(rows[violating_rows], weight, None, subscriber_grads),
            SparseGradients(
                columns,
                np.concatenate([weight, weight]),
                np.float32([-1, 1]).repeat(len(violating_rows)),
                program_grads,
            ),
        )
