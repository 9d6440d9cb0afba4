"""Distributed training loop for the gradient models: local epochs followed by parameter averaging.

Subscribers are hash-partitioned into blocks with a bounded number of examples. Between steps, the model is a
table of *updates*: weighted states whose mean gives an id's state. In each step:

1. Each block is cogrouped with its subscriber updates and the programme updates, and trains on them.
2. The new updates are averaged per programme, using tree aggregation when there are very many blocks. Each
   subscriber belongs to a single block, so subscriber updates pass through still packed, many per row.

A hot programme is therefore spread over all blocks and costs one update from each. Nothing is collected or
broadcast. Tasks sort their input and use seeded generators, so results are deterministic across task retries
after executor loss and across full reruns.
(McDonald, Hall and Mann 2010, "Distributed Training Strategies for the Structured Perceptron".)
"""

import logging
import math
from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from viewrec.functions.batches import (
    from_matrix,
    pack_ragged,
    run_starts,
    to_matrix,
    to_vector,
    unpack_ragged,
)
from viewrec.functions.numbers import hash_bucket
from viewrec.models.gradient import (
    MIN_SAMPLE_WEIGHT,
    TrainingBlock,
    GradientLearner,
    EmbeddingStates,
)
from viewrec.schemas import PAIR
from viewrec.sources.scratch import materialize

logger = logging.getLogger(__name__)

MIN_BLOCKS = 4
SMALL_BLOCK_EXAMPLES = 30_000
MAX_BLOCK_EXAMPLES = 2_000_000
PROGRAMS_PER_BLOCK = 50_000
EXAMPLES_PER_ROW = 50_000
SUBSCRIBERS_PER_ROW = 1_000
STEPS_PER_CHECKPOINT = 10
MAX_TASKS = 20_000

# Maximum updates per programme that one merge task aggregates, and that a training block averages itself.
REPORTS_PER_SUM = 1024
REPORTS_PER_BLOCK = 4

_EXAMPLE_DTYPE = np.dtype(
    [("subsr_id", np.int64), ("program_id", np.int64), ("value", np.float64)]
)
_UPDATES_SCHEMA = (
    "side string, id bigint, block int, counts binary, vectors binary, sums binary"
)
_FITTED_SCHEMA = (
    "side string, id bigint, examples bigint, bias float, factors array<float>"
)


@dataclass(frozen=True)
class BlockLayout:
    """Partitioning of the training data. It depends only on the data, so every cluster trains the same model."""

    blocks: int
    examples: int
    programs: int

    @classmethod
    def of(cls, examples: int, programs: int) -> Self:
        """Choose a layout, scaling both block count and size up to the size limit, since tiny blocks learn poorly."""
        balanced_blocks = 2 ** math.ceil(
            math.log2(max(1, examples / SMALL_BLOCK_EXAMPLES)) / 2
        )
        required_blocks = math.ceil(
            max(examples / MAX_BLOCK_EXAMPLES, programs / PROGRAMS_PER_BLOCK)
        )
        return cls(
            max(MIN_BLOCKS, balanced_blocks, required_blocks), examples, programs
        )

    @property
    def stride(self) -> int:
        """Each programme is replicated to every `stride`-th block; 1 if the whole catalogue fits in a block."""
        return max(1, math.ceil(self.programs / PROGRAMS_PER_BLOCK))

    @property
    def tasks(self) -> int:
        """The number of tasks that the blocks are distributed across."""
        return min(self.blocks, MAX_TASKS)

    def home(self, key: str = "subsr_id") -> Column:
        """Return the id of the block that `key` hashes to."""
        return hash_bucket(self.blocks, key)

    def group(self, rows: DataFrame, number: Column) -> GroupedData:
        """Group by `number`, partitioning groups round-robin; hashing so few keys would leave some tasks idle."""
        return (
            rows.withColumn("group", number)
            .repartitionById(self.tasks, "group")
            .groupBy("group")
        )


@dataclass(frozen=True)
class TrainingRun:
    """Configuration of a training run: the learner, block layout, gradient unit and warm-start flag."""

    learner: GradientLearner
    layout: BlockLayout
    unit: float
    is_warm_start: bool = False


class _ParameterUpdates(NamedTuple):
    """Task-local updates for one side: one per id, with its source block and example count."""

    side: str
    ids: np.ndarray
    blocks: np.ndarray
    examples: np.ndarray
    states: EmbeddingStates
    weights: np.ndarray

    @classmethod
    def mixed(cls, rows: pa.Table, side: str, components: int) -> Self:
        """Average the updates for each id in block order, so the result is deterministic."""
        rows = rows.filter(pc.equal(rows["side"], side))
        counts, lengths = unpack_ragged(rows["counts"], np.int64)
        (ids, examples), blocks = counts.reshape(-1, 2).T, to_vector(
            rows["block"]
        ).repeat(lengths // 2)
        order = np.lexsort((blocks, ids))
        elements = unpack_ragged(rows["vectors"], np.float32)[0]
        width = len(elements) // len(ids) if len(ids) else 1 + components
        vectors, anchors = np.hsplit(
            elements.reshape(-1, width).take(order, 0), [1 + components]
        )
        sums, weights = np.hsplit(
            unpack_ragged(rows["sums"], np.float64)[0].reshape(-1, 4).take(order, 0), 2
        )
        starts = run_starts(ids[order])
        means = EmbeddingStates(vectors, sums, anchors).mixed(weights, starts)
        return cls(
            side,
            ids[order[starts]],
            blocks[order[starts]],
            np.add.reduceat(examples[order], starts),
            *means,
        )

    def as_rows(self) -> pa.RecordBatch:
        """Serialise to rows whose `counts` hold (id, example count) pairs.

        Subscribers are packed many per row, so they must all belong to the same block.
        """
        starts = np.arange(
            0, len(self.ids), SUBSCRIBERS_PER_ROW if self.side == "subscriber" else 1
        )

        def pack_arrays(*arrays: np.ndarray) -> pa.Array:
            matrix = np.column_stack(arrays)
            return pack_ragged(
                matrix.ravel(), np.diff(starts, append=len(matrix)) * matrix.shape[1]
            )

        return pa.record_batch(
            {
                "side": pa.repeat(self.side, len(starts)),
                "id": self.ids[starts],
                "block": self.blocks[starts].astype(np.int32),
                "counts": pack_arrays(self.ids, self.examples),
                "vectors": pack_arrays(self.states.vectors, self.states.anchors),
                "sums": pack_arrays(self.states.sums, self.weights),
            }
        )


def _distinct_sides(rows: pa.Table) -> list[str]:
    return rows["side"].unique().to_pylist()


def _pack_examples(rows: pa.Table) -> pa.Table:
    """Pack a block's examples into a few binary rows to avoid per-example sorting and conversion in each step."""
    rows = rows.sort_by([(name, "ascending") for name in PAIR])
    examples = np.rec.fromarrays(
        [to_vector(rows[name]) for name in _EXAMPLE_DTYPE.names], _EXAMPLE_DTYPE
    )
    starts = np.arange(0, len(rows), EXAMPLES_PER_ROW)
    chunks = pack_ragged(examples, np.diff(starts, append=len(rows)))
    return pa.table(
        {"home": rows["group"][: len(starts)], "start": starts, "chunk": chunks}
    )


def pack_blocks(examples: DataFrame, layout: BlockLayout) -> GroupedData:
    """Pack the pairs and their `value`, grouped by subscriber block; read a group with `unpack_examples`."""
    by_block = layout.group(
        examples.select(*PAIR, F.col("value").cast("double")), layout.home()
    )
    return layout.group(
        by_block.applyInArrow(_pack_examples, "home int, start bigint, chunk binary"),
        F.col("home"),
    )


def unpack_examples(packed: pa.Table) -> np.ndarray:
    """Unpack a block into records of `subsr_id`, `program_id` and `value`, sorted by both ids."""
    return unpack_ragged(packed.sort_by("start")["chunk"], _EXAMPLE_DTYPE)[0]


def map_programs_to_blocks(examples: DataFrame, layout: BlockLayout) -> DataFrame:
    """Return a scratch table mapping each programme's `side` and `id` to the blocks with its examples (`homes`)."""
    by_program = examples.groupBy(
        F.lit("program").alias("side"), F.col("program_id").alias("id")
    )
    return materialize(by_program.agg(F.collect_set(layout.home()).alias("homes")))


def _initial_updates(training: TrainingRun, rows: pa.Table) -> pa.Table:
    def initialize_side(side: str) -> pa.RecordBatch:
        side_rows = rows.filter(pc.equal(rows["side"], side))
        ids = to_vector(side_rows["id"])
        has_vector = to_vector(pc.list_value_length(side_rows["vector"])) > 0
        stored_vectors = to_matrix(
            side_rows["vector"].filter(has_vector), 1 + training.learner.components
        )
        states = training.learner.first_states(
            ids, side, has_vector, stored_vectors, training.unit
        )
        if not (training.is_warm_start and side == "program"):
            states = states._replace(anchors=states.anchors[:, :0])
        zeros = np.zeros(len(ids), np.int64)
        return _ParameterUpdates(
            side, ids, zeros, zeros, states, np.ones_like(states.sums)
        ).as_rows()

    return pa.Table.from_batches(map(initialize_side, _distinct_sides(rows)))


def _train_block(
    training: TrainingRun, step: int, packed: pa.Table, rows: pa.Table
) -> pa.Table:
    learner = training.learner
    block_id = rows["group"][0].as_py()
    examples = unpack_examples(packed)
    side_updates = [
        _ParameterUpdates.mixed(rows, side, learner.components)
        for side in ("subscriber", "program")
    ]
    side_indices = [
        np.searchsorted(updates.ids, examples[key])
        for updates, key in zip(side_updates, PAIR)
    ]
    side_states = [
        EmbeddingStates(*(np.array(part, order="C") for part in updates.states))
        for updates in side_updates
    ]
    pool = np.searchsorted(
        side_updates[1].ids, np.unique(to_vector(rows["id"].filter(rows["in_pool"])))
    )

    block = TrainingBlock(
        *side_states,
        *side_indices,
        examples["value"].copy(),
        pool,
        training.layout.programs,
        training.unit,
    )
    with np.errstate(over="raise", invalid="raise"):
        learner.learn(
            block,
            learner.schedule()[step],
            np.random.default_rng([learner.seed, step, block_id]),
        )

    return pa.Table.from_batches(
        updates._replace(
            blocks=np.full(len(updates.ids), block_id),
            examples=np.bincount(indices, minlength=len(updates.ids)),
            states=new_states,
            weights=new_states.sums
            - updates.states.sums
            + MIN_SAMPLE_WEIGHT / training.unit**2,
        ).as_rows()
        for updates, indices, new_states in zip(side_updates, side_indices, side_states)
    )


def _fitted_rows(components: int, rows: pa.Table) -> pa.Table:
    def to_record_batch(updates: _ParameterUpdates) -> pa.RecordBatch:
        keys = {
            "side": pa.repeat(updates.side, len(updates.ids)),
            "id": updates.ids,
            "examples": updates.examples,
        }
        vectors = updates.states.vectors
        return pa.record_batch(
            keys | {"bias": vectors[:, 0], "factors": from_matrix(vectors[:, 1:])}
        )

    return pa.Table.from_batches(
        to_record_batch(_ParameterUpdates.mixed(rows, side, components))
        for side in _distinct_sides(rows)
    )


def _average_updates(
    updates: DataFrame, training: TrainingRun, max_updates: int
) -> DataFrame:
    """Average the updates of adjacent blocks by tree aggregation until each programme has at most `max_updates`."""
    layout = training.layout
    components = training.learner.components
    span = 1

    def average_group(rows: pa.Table) -> pa.Table:
        programs = pa.table(
            _ParameterUpdates.mixed(rows, "program", components).as_rows()
        )
        subscribers = rows.filter(pc.equal(rows["side"], "subscriber")).select(
            programs.column_names
        )
        return pa.concat_tables([programs, subscribers.cast(programs.schema)])

    while layout.blocks > span * max_updates:
        span *= REPORTS_PER_SUM
        group_id = (
            F.col("block")
            - F.col("block") % span
            + hash_bucket(min(span, layout.blocks), "id")
        )
        updates = layout.group(updates, group_id).applyInArrow(
            average_group, _UPDATES_SCHEMA
        )
    return updates


def _route_updates(
    updates: DataFrame, layout: BlockLayout, program_blocks: DataFrame | None, step: int
) -> GroupedData:
    """Replicate each update to the blocks that train its id, and flag negative sampling candidates as `in_pool`.

    Every programme is in the pool of every `stride`-th block, starting from an offset that is rehashed each step,
    so negatives are sampled uniformly. `program_blocks` adds the blocks that have examples of a programme.
    """
    offset = (
        hash_bucket(layout.stride, "id", F.lit(step)) if layout.stride > 1 else F.lit(0)
    )
    program_targets = F.sequence(offset, F.lit(layout.blocks - 1), F.lit(layout.stride))
    if program_blocks is not None:
        updates = updates.join(program_blocks, ["side", "id"], "left")
        program_targets = F.array_distinct(
            F.flatten(F.array_compact(F.array(program_targets, "homes")))
        )
    is_program = F.col("side") == "program"
    targets = F.when(is_program, program_targets).otherwise(F.array(layout.home("id")))
    replicated = updates.withColumn("group", F.explode(targets)).drop("homes")
    in_pool = is_program & (F.col("group") % layout.stride == offset)
    return layout.group(replicated.withColumn("in_pool", in_pool), F.col("group"))


def _train_step(
    blocks: GroupedData, updates: GroupedData, training: TrainingRun, step: int
) -> DataFrame:
    def train(packed: pa.Table, rows: pa.Table) -> pa.Table:
        return _train_block(training, step, packed, rows)

    return blocks.cogroup(updates).applyInArrow(train, _UPDATES_SCHEMA)


def train_in_blocks(
    examples: DataFrame, ids: DataFrame, training: TrainingRun
) -> DataFrame:
    """Train and return a scratch table of `side`, `id`, the id's number of `examples`, `bias` and `factors`.

    `examples` has one `value` per pair. `ids` has every `side` and `id` to train, including all those in the
    examples, and the initial `vector` of bias and factors, or null for random initialisation.
    """
    learner = training.learner
    layout = training.layout
    num_steps = len(learner.schedule())
    logger.info(
        "training %s in %d steps over %d blocks", learner, num_steps, layout.blocks
    )
    blocks = pack_blocks(examples, layout)
    program_blocks = (
        map_programs_to_blocks(examples, layout) if layout.stride > 1 else None
    )

    # Null arrays are many times slower to transfer to Python than empty ones.
    ids = ids.withColumn("vector", F.coalesce("vector", F.array()))
    # Without repartitioning, the few programmes would land in one task, which would replicate them to every block.
    updates = layout.group(ids, layout.home("id")).applyInArrow(
        lambda rows: _initial_updates(training, rows), _UPDATES_SCHEMA
    )
    for step in range(num_steps):
        if step:
            updates = _average_updates(updates, training, REPORTS_PER_BLOCK)
            updates = (
                materialize(updates) if step % STEPS_PER_CHECKPOINT == 0 else updates
            )
        updates = _train_step(
            blocks,
            _route_updates(updates, layout, program_blocks, step),
            training,
            step,
        )

    by_id = layout.group(
        _average_updates(updates, training, REPORTS_PER_SUM), layout.home("id")
    )
    return materialize(
        by_id.applyInArrow(
            lambda rows: _fitted_rows(learner.components, rows), _FITTED_SCHEMA
        )
    )
