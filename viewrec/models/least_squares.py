"""Implicit-feedback alternating least squares (ALS) over all subscriber-programme pairs (Hu, Koren and Volinsky 2008).

A watched pair has preference 1 and confidence 1 plus its rating; every other pair has preference 0 and confidence 1.
Unwatched pairs contribute only through the Gram matrix of the other side, so they are never materialised.

Grouping all viewers of a popular programme in one task would exhaust its memory. Instead, each subscriber block
receives the factors of its programmes, solves for its subscriber factors, and emits partial sums of those programmes'
normal equations. The partial sums are tree-aggregated, so the result matches a single-node solver at any scale.
Gram matrices are shuffled the same way, as rows whose `side` is "gram". Nothing is collected or broadcast.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import asdict, dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewrec.functions.batches import (
    from_matrix,
    offsets,
    pack_ragged,
    run_starts,
    to_matrix,
    to_vector,
    unpack_ragged,
)
from viewrec.functions.numbers import hash_bucket
from viewrec.models.blocks import (
    BlockLayout,
    unpack_examples,
    pack_blocks,
    map_programs_to_blocks,
)
from viewrec.models.factors import SIDE_ID_KEYS, SIDES, FactorModel
from viewrec.models.gradient import hash_to_uniform
from viewrec.operators.pairs import is_watched
from viewrec.sources.scratch import materialize, materialize_all

EXAMPLES_PER_STEP = 8192
SHARES_PER_BLOCK = 100_000
SHARES_PER_SUM = 32
PROGRAMS_PER_PART = 1000
EPOCHS_PER_CHECKPOINT = 3

_TERMS_SCHEMA = "side string, id bigint, block int, terms binary"
_FACTORS_SCHEMA = "id bigint, factors array<float>"


@dataclass(frozen=True)
class ImplicitLeastSquares:
    """Hyperparameters of the implicit ALS model, which has no bias terms."""

    components: int = 30
    epochs: int = 10
    l2: float = 1.0
    seed: int = 0

    def __post_init__(self) -> None:
        if self.components < 1 or self.epochs < 1 or self.l2 <= 0:
            raise ValueError(
                f"least squares needs a component, an epoch and a positive penalty: {self}"
            )


def _iter_normal_equation_terms(
    counts: np.ndarray,
    factor_indices: np.ndarray,
    factors: np.ndarray,
    ratings: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield row indices with their watched pairs' contributions to both sides of the normal equations.

    Row `n` covers the next `counts[n]` entries of `factor_indices` and `ratings`. Rows with the same number of
    entries are stacked, which turns the sums of outer products into batched matrix products.
    """
    starts = offsets(counts)
    for count in np.unique(counts[counts > 0]):
        matching_rows = np.flatnonzero(counts == count)
        batch_size = max(1, EXAMPLES_PER_STEP // count)
        for row_indices in np.split(
            matching_rows, range(batch_size, len(matching_rows), batch_size)
        ):
            entries = starts[row_indices, None] + np.arange(count)
            vectors = factors[factor_indices[entries]]
            weighted = vectors * ratings[entries][:, :, None]
            yield row_indices, weighted.transpose(0, 2, 1) @ vectors, (
                weighted + vectors
            ).sum(axis=1)


def _solve_normal_equations(lhs: np.ndarray, rhs: np.ndarray) -> np.ndarray:
    """Solve a batch of normal equations.

    With a very large weight, the L2 penalty is lost to rounding, which would leave `lhs` singular. Adding diagonal
    jitter the size of that rounding error keeps it solvable and has a negligible effect on other solutions.
    """
    diagonal = np.einsum("nii->ni", lhs)
    diagonal += 4 * np.finfo(float).eps * diagonal.sum(axis=1, keepdims=True)
    return np.linalg.solve(lhs, rhs[:, :, None])[:, :, 0]


def _solve_factors(
    gram: np.ndarray,
    counts: np.ndarray,
    factor_indices: np.ndarray,
    factors: np.ndarray,
    ratings: np.ndarray,
) -> np.ndarray:
    """Solve for each row's factors given the other side's regularised `gram` matrix; rows without pairs get zeros."""
    solved = np.zeros((len(counts), len(gram)))
    for row_indices, lhs, rhs in _iter_normal_equation_terms(
        counts, factor_indices, factors, ratings
    ):
        solved[row_indices] = _solve_normal_equations(gram + lhs, rhs)
    return solved


def _build_terms_batch(
    side: str, ids: np.ndarray, block: int, terms: np.ndarray
) -> pa.RecordBatch:
    keys = {
        "side": pa.repeat(side, len(ids)),
        "id": ids,
        "block": np.full(len(ids), block, np.int32),
    }
    return pa.record_batch(
        keys | {"terms": pack_ragged(terms.ravel(), np.full(*terms.shape))}
    )


def _sum_terms_by_id(
    rows: pa.Table, side: str, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted ids of `side` and their terms, summed in block order."""
    rows = rows.filter(pc.equal(rows["side"], side)).sort_by("block")
    ids, id_indices = np.unique(to_vector(rows["id"]), return_inverse=True)
    terms = unpack_ragged(rows["terms"], np.float64)[0].reshape(-1, width)
    totals = np.zeros((len(ids), width))
    boundaries = run_starts(to_vector(rows["block"]))[1:]
    for block_id_indices, block_terms in zip(
        np.split(id_indices, boundaries), np.split(terms, boundaries)
    ):
        totals[block_id_indices] += block_terms
    return ids, totals


@dataclass(frozen=True)
class _ALSSolver:
    """Executor-side ALS steps. Programmes are hashed into `parts` partitions, each solved by one task.

    A programme's partial sum holds the right-hand side of its equations, then the upper triangle of the left-hand side.
    """

    learner: ImplicitLeastSquares
    parts: int

    @property
    def _width(self) -> int:
        return self.learner.components

    @property
    def _share_width(self) -> int:
        return self._width * (self._width + 3) // 2

    def _gram(self, rows: pa.Table) -> np.ndarray:
        total = _sum_terms_by_id(rows, "gram", self._width**2)[1].sum(axis=0)
        return total.reshape(self._width, -1) + self.learner.l2 * np.eye(self._width)

    def _trait_rows(
        self, rows: pa.Table, ids: np.ndarray, factors: np.ndarray
    ) -> pa.Table:
        gram = _build_terms_batch(
            "gram",
            np.array([rows["group"][0].as_py()]),
            0,
            (factors.T @ factors).reshape(1, -1),
        )
        return pa.Table.from_batches(
            [_build_terms_batch("program", ids, 0, factors), gram]
        )

    def first_traits(self, rows: pa.Table) -> pa.Table:
        ids = np.sort(to_vector(rows["id"]))
        return self._trait_rows(
            rows,
            ids,
            hash_to_uniform(ids, self._width, self.learner.seed)
            / math.sqrt(self._width),
        )

    def _tastes(
        self, examples: np.ndarray, rows: pa.Table
    ) -> tuple[np.ndarray, np.ndarray]:
        program_ids, program_factors = _sum_terms_by_id(rows, "program", self._width)
        subscriber_ids, counts = np.unique(examples["subsr_id"], return_counts=True)
        program_indices = np.searchsorted(program_ids, examples["program_id"])
        return subscriber_ids, _solve_factors(
            self._gram(rows),
            counts,
            program_indices,
            program_factors,
            examples["value"],
        )

    def subscriber_factors(self, packed: pa.Table, rows: pa.Table) -> pa.Table:
        ids, factors = self._tastes(unpack_examples(packed), rows)
        return pa.table({"id": ids, "factors": from_matrix(np.float32(factors))})

    def equation_shares(self, packed: pa.Table, rows: pa.Table) -> pa.Table:
        examples = unpack_examples(packed)
        block = rows["group"][0].as_py()
        upper = np.triu_indices(self._width)
        subscriber_ids, factors = self._tastes(examples, rows)
        examples = examples.take(np.argsort(examples["program_id"], kind="stable"))
        program_ids, viewer_counts = np.unique(
            examples["program_id"], return_counts=True
        )
        subscriber_indices = np.searchsorted(subscriber_ids, examples["subsr_id"])
        partials = np.empty((len(program_ids), self._share_width))
        for row_indices, lhs, rhs in _iter_normal_equation_terms(
            viewer_counts, subscriber_indices, factors, examples["value"]
        ):
            partials[row_indices] = np.column_stack([rhs, lhs[:, *upper]])
        grams = _build_terms_batch(
            "gram",
            np.arange(self.parts),
            block,
            np.tile((factors.T @ factors).ravel(), (self.parts, 1)),
        )
        return pa.Table.from_batches(
            [_build_terms_batch("program", program_ids, block, partials), grams]
        )

    def add_up(self, rows: pa.Table) -> pa.Table:
        block = rows["block"][0].as_py() // SHARES_PER_SUM
        widths = {"program": self._share_width, "gram": self._width**2}
        sums = (
            (side, *_sum_terms_by_id(rows, side, width))
            for side, width in widths.items()
        )
        return pa.Table.from_batches(
            _build_terms_batch(side, ids, block, totals) for side, ids, totals in sums
        )

    def next_traits(self, rows: pa.Table) -> pa.Table:
        ids, totals = _sum_terms_by_id(rows, "program", self._share_width)
        upper = np.triu_indices(self._width)
        lhs_indices = np.zeros((self._width, self._width), int)
        lhs_indices[upper] = lhs_indices.T[upper] = np.arange(
            self._width, self._share_width
        )
        factors = _solve_normal_equations(
            totals.take(lhs_indices, axis=1) + self._gram(rows),
            totals[:, : self._width],
        )
        return self._trait_rows(rows, ids, factors)

    def program_factors(self, rows: pa.Table) -> pa.Table:
        ids, factors = _sum_terms_by_id(self.next_traits(rows), "program", self._width)
        return pa.table({"id": ids, "factors": from_matrix(np.float32(factors))})


def _run_als(
    examples: DataFrame, learner: ImplicitLeastSquares, layout: BlockLayout
) -> list[DataFrame]:
    """Run ALS and return the subscriber and programme tables, each with `id` and `factors`."""
    num_partitions = max(
        1,
        min(layout.tasks, layout.programs),
        math.ceil(layout.programs / PROGRAMS_PER_PART),
    )
    solver = _ALSSolver(learner, num_partitions)
    blocks = pack_blocks(examples, layout)
    program_blocks = map_programs_to_blocks(examples, layout)
    partition_id = F.when(F.col("side") == "gram", F.col("id").cast("int")).otherwise(
        hash_bucket(num_partitions, "id")
    )

    def apply_per_block(factors: DataFrame, func: Callable, schema: str) -> DataFrame:
        target_blocks = F.coalesce(
            "homes", F.sequence(F.lit(0), F.lit(layout.blocks - 1))
        )
        replicated = (
            factors.join(program_blocks, SIDE_ID_KEYS, "left")
            .withColumn("group", F.explode(target_blocks))
            .drop("homes")
        )
        cogrouped = blocks.cogroup(layout.group(replicated, F.col("group")))
        return cogrouped.applyInArrow(lambda packed, rows: func(packed, rows), schema)

    def tree_aggregate(
        partials: DataFrame, finalize: Callable, schema: str
    ) -> DataFrame:
        num_blocks = layout.blocks
        while num_blocks > SHARES_PER_SUM:
            num_blocks = math.ceil(num_blocks / SHARES_PER_SUM)
            group_key = (
                F.floor(F.col("block") / SHARES_PER_SUM).cast("int") * num_partitions
                + partition_id
            )
            partials = layout.group(partials, group_key).applyInArrow(
                lambda rows: solver.add_up(rows), _TERMS_SCHEMA
            )
        return layout.group(partials, partition_id).applyInArrow(
            lambda rows: finalize(rows), schema
        )

    factors = layout.group(program_blocks.drop("homes"), partition_id).applyInArrow(
        lambda rows: solver.first_traits(rows), _TERMS_SCHEMA
    )
    for remaining in reversed(range(learner.epochs - 1)):
        factors = tree_aggregate(
            apply_per_block(factors, solver.equation_shares, _TERMS_SCHEMA),
            solver.next_traits,
            _TERMS_SCHEMA,
        )
        factors = (
            materialize(factors) if remaining % EPOCHS_PER_CHECKPOINT == 0 else factors
        )
    return materialize_all(
        apply_per_block(factors, solver.subscriber_factors, _FACTORS_SCHEMA),
        tree_aggregate(
            apply_per_block(factors, solver.equation_shares, _TERMS_SCHEMA),
            solver.program_factors,
            _FACTORS_SCHEMA,
        ),
    )


def fit_implicit(
    pairs: DataFrame, learner: ImplicitLeastSquares = ImplicitLeastSquares()
) -> FactorModel:
    """Fit ALS on the watched rows of the materialised table `pairs`; ids with no watched pair get zero factors."""
    examples = pairs.filter(is_watched()).withColumn("value", F.col("rating"))
    layout = BlockLayout.of(
        *examples.agg(F.count("*"), F.count_distinct("program_id")).first()
    )
    if layout.programs > SHARES_PER_BLOCK:
        # A block emits one partial sum per programme it contains. The number of blocks does not affect the result.
        layout = replace(
            layout,
            blocks=max(layout.blocks, math.ceil(layout.examples / SHARES_PER_BLOCK)),
        )
    zero = F.lit(0.0).cast("float")
    factors = F.coalesce("factors", F.array_repeat(zero, learner.components)).alias(
        "factors"
    )
    sides = (
        pairs.groupBy(key)
        .agg(F.count_if(is_watched()).alias("examples"))
        .join(solved.withColumnRenamed("id", key), key, "left")
        .select(key, "examples", zero.alias("bias"), factors)
        for key, solved in zip(SIDES.values(), _run_als(examples, learner, layout))
    )
    return FactorModel(
        *sides, learner.components, parameters={"loss": "implicit"} | asdict(learner)
    )


def compute_gram_matrix(df: DataFrame, width: int) -> np.ndarray:
    """Compute the Gram matrix of the `factors` column, summing per batch and then aggregating in Spark."""

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            factors = to_matrix(batch["factors"], width)
            yield pa.record_batch(
                {
                    "cell": np.arange(width * width),
                    "part": (factors.T @ factors).ravel(),
                }
            )

    partials = df.select("factors").mapInArrow(
        compute_partial_sums, "cell bigint, part double"
    )
    sums = partials.groupBy("cell").agg(F.sum("part").alias("total")).toArrow()
    gram = np.zeros(width * width)
    gram[to_vector(sums["cell"])] = to_vector(sums["total"])
    return gram.reshape(width, width)


def fold_in(model: FactorModel, watched: DataFrame, l2: float = 1.0) -> DataFrame:
    """Compute least-squares `factors` for subscribers not in `model` who watched at least one of its programmes."""
    width = model.components
    gram = compute_gram_matrix(model.programs, width) + l2 * np.eye(width)
    new_subscribers = (
        watched.join(model.subscribers, "subsr_id", "left_anti")
        .join(model.programs, "program_id")
        .groupBy("subsr_id")
        .agg(F.collect_list(F.struct("rating", "factors")).alias("viewed"))
    )

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = to_vector(batch["viewed"].value_lengths())
            ratings, factors = batch["viewed"].flatten().flatten()
            vectors = to_matrix(factors, width)
            solved = _solve_factors(
                gram, counts, np.arange(len(vectors)), vectors, to_vector(ratings)
            )
            yield pa.record_batch(
                {"subsr_id": batch["subsr_id"], "factors": from_matrix(solved)}
            )

    return new_subscribers.mapInArrow(solve, "subsr_id bigint, factors array<double>")
