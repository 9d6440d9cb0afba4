"""An adaptive context-mixing range coder for one block of token ids.

The probability of the next id mixes three predictions: the frequencies of all ids so far (order 0), the
id that usually follows the last one (order 1), and the id that usually follows the last two (order 2).
The mixing weights are learnt online, separately for each confidence level of the predictions.

A block is split into lanes that run in lockstep and share one model, so each step is a few vectorised NumPy
operations over thousands of ids. Every block starts from a fresh model and stores its own checksums.
"""

import struct
import zlib

import numpy as np

MAX_VOCABULARY = 1 << 19
LANE_LENGTH = 512

_MAGIC = b"VRC1"
_HEADER, _HEADER_BYTES = "<4sIII", 16
_FREQUENCY_BITS = 20
_WEIGHT_BITS = 8
_CONTEXT_BITS = 18
_WORD_BITS = 32
_TOTAL_BITS = _FREQUENCY_BITS + _WEIGHT_BITS
_MIN_RANGE = 1 << 30


class CorruptBlockError(ValueError):
    """Raised when a block fails checksum validation."""


class _SuccessorTable:
    """Maps each context to a predicted id and a confidence from 0 to 3, packed as `id * 4 + confidence`."""

    def __init__(self, num_contexts: int):
        self.table = np.zeros(num_contexts, np.int32)

    def predict(self, contexts: np.ndarray) -> None:
        self.contexts, self.entries = contexts, self.table.take(contexts)
        self.ids, self.confidence = self.entries >> 2, self.entries & 3

    def learn(self, ids: np.ndarray, hit: np.ndarray) -> None:
        """Increment the confidence on a hit. On a miss, decrement it, or replace the id if it is already 0."""
        miss = ~hit
        entries = self.entries + (hit & (self.confidence < 3)) - miss
        entries += (miss & (self.confidence == 0)) * ((ids << 2) - entries)
        self.table[self.contexts] = entries


class _MixtureModel:
    """Probability model kept in sync by the encoder and decoder. Each step calls `predict` and then `take`."""

    def __init__(self, vocab_size: int, num_lanes: int):
        self.order1 = _SuccessorTable(vocab_size)
        self.order2 = _SuccessorTable(1 << _CONTEXT_BITS)
        self.last = self.before_last = np.zeros(num_lanes, np.int64)
        self.id_counts = np.zeros(vocab_size, np.int64)
        self.outcome_counts = np.ones((32, 4), np.int64)
        self.unlearnt, self.steps = [], 0
        self._refresh()

    def _refresh(self) -> None:
        """Apply pending updates to the order-0 frequencies and mixing weights, using only integer arithmetic."""
        if self.unlearnt:
            ids, outcomes = map(np.concatenate, zip(*self.unlearnt))
            self.id_counts += np.bincount(ids, minlength=len(self.id_counts))
            self.outcome_counts += np.bincount(
                outcomes, minlength=self.outcome_counts.size
            ).reshape(-1, 4)
        remaining_mass = (1 << _FREQUENCY_BITS) - len(self.id_counts)
        self.frequencies = (
            1 + self.id_counts * remaining_mass // max(1, self.id_counts.sum())
        ).astype(np.int32)
        self.below = np.cumsum(self.frequencies, dtype=np.int32) - self.frequencies
        weights = (
            self.outcome_counts
            * ((1 << _WEIGHT_BITS) - 1)
            // self.outcome_counts.sum(axis=1, keepdims=True)
        )
        self.weights1, self.weights2 = weights[:, 1].astype(np.int32), weights[
            :, 2:
        ].sum(axis=1, dtype=np.int32)
        self.unlearnt, self.id_at = [], None

    def predict(self) -> None:
        """Look up each lane's predictions and the mixing weights for their confidence levels."""
        self.order1.predict(self.last)
        self.order2.predict(
            (self.before_last * 40_503 + self.last) & ((1 << _CONTEXT_BITS) - 1)
        )
        predictions_match = self.order1.ids == self.order2.ids
        self.situation = (
            self.order2.confidence * 8 + self.order1.confidence * 2 + predictions_match
        ).astype(np.int64)
        weight1 = self.weights1.take(self.situation)
        weight2 = self.weights2.take(self.situation)
        self.weight0 = (1 << _WEIGHT_BITS) - weight1 - weight2
        self.mass1, self.mass2 = weight1 << _FREQUENCY_BITS, weight2 << _FREQUENCY_BITS

    def find(self, points: np.ndarray) -> np.ndarray:
        """Return the ids whose intervals contain `points`, by order-0 lookup after subtracting both predicted masses."""
        if self.id_at is None:
            ids = np.arange(len(self.below), dtype=np.min_scalar_type(len(self.below)))
            self.id_at = np.repeat(ids, self.frequencies)
        order2_is_lower = self.order2.ids < self.order1.ids
        start1 = (
            self.below.take(self.order1.ids) * self.weight0
            + self.mass2 * order2_is_lower
        )
        start2 = (
            self.below.take(self.order2.ids) * self.weight0
            + self.mass1 * ~order2_is_lower
        )
        mass_below = np.minimum(np.maximum(points, start1) - start1, self.mass1)
        mass_below += np.minimum(np.maximum(points, start2) - start2, self.mass2)
        return self.id_at.take(
            ((points - mass_below) / self.weight0).astype(np.int64)
        ).astype(np.int32)

    def take(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Compute the start and width of each id's interval in the mixed distribution, then update the model."""
        self.before_last, self.last = self.last, ids.astype(np.int64)
        hit1 = self.order1.ids == ids
        hit2 = self.order2.ids == ids
        start = self.below.take(self.last) * self.weight0
        start += self.mass1 * (self.order1.ids < ids) + self.mass2 * (
            self.order2.ids < ids
        )
        width = (
            self.frequencies.take(self.last) * self.weight0
            + self.mass1 * hit1
            + self.mass2 * hit2
        )
        self.order1.learn(ids, hit1)
        self.order2.learn(ids, hit2)
        self.unlearnt.append(
            (ids, (self.situation.astype(np.uint8) * 2 + hit2) * 2 + hit1)
        )
        self.steps += 1
        if self.steps.bit_count() == 1 and self.steps < LANE_LENGTH:
            self._refresh()
        return start, width


def _lane_shape(count: int) -> tuple[int, int]:
    num_lanes = max(1, -(-count // LANE_LENGTH))
    return num_lanes, -(-count // num_lanes)


def ids_checksum(ids: np.ndarray) -> int:
    """Return the CRC-32 of the ids as little-endian unsigned 32-bit integers."""
    return zlib.crc32(np.ascontiguousarray(ids, "<u4"))


def _append_checksum(content: bytes) -> bytes:
    return content + struct.pack("<I", zlib.crc32(content))


def encode_block(ids: np.ndarray, vocab_size: int) -> bytes:
    """Encode token ids in the range 0 to `vocab_size - 1`.

    The block contains a magic number, the vocabulary size, the number of ids, their CRC-32, the encoded 32-bit
    words in decoding order, and a CRC-32 of all preceding bytes. All fields are little-endian.
    """
    if (
        not 0 < vocab_size <= MAX_VOCABULARY
        or ids.min(initial=0) < 0
        or ids.max(initial=0) >= vocab_size
    ):
        raise ValueError(
            f"ids must lie within a vocabulary of at most {MAX_VOCABULARY}"
        )
    num_lanes, num_steps = _lane_shape(len(ids))
    padded = np.pad(ids, (0, num_lanes * num_steps - len(ids))).reshape(
        num_lanes, num_steps
    )
    model = _MixtureModel(vocab_size, num_lanes)
    low = np.zeros(num_lanes, np.int64)
    range_size = np.full(num_lanes, 1 << _WORD_BITS)
    words = np.empty(num_lanes * (num_steps + 1), np.int64)
    slots = np.arange(num_lanes)
    write_pos = num_lanes
    carries = []
    for column in padded.T.astype(np.int32, order="C"):
        model.predict()
        start, width = model.take(column)
        scale = range_size >> _TOTAL_BITS
        low += scale * start
        range_size = scale * width
        renorm_lanes = np.flatnonzero(range_size < _MIN_RANGE)
        flushed_slots = slots[renorm_lanes]
        words[flushed_slots], low[renorm_lanes] = low[renorm_lanes], 0
        range_size[renorm_lanes] <<= _WORD_BITS
        slots[renorm_lanes] = np.arange(write_pos, write_pos + len(renorm_lanes))
        carries.append((flushed_slots, write_pos))
        write_pos += len(renorm_lanes)
    words[slots] = low
    # Propagate each word's carry to the previous word in the same lane.
    for flushed_slots, offset in reversed(carries):
        words[flushed_slots] += (
            words[offset : offset + len(flushed_slots)] >> _WORD_BITS
        )
    header = struct.pack(_HEADER, _MAGIC, vocab_size, len(ids), ids_checksum(ids))
    return _append_checksum(header + words[:write_pos].astype("<u4").tobytes())


def decode_block(block: bytes) -> np.ndarray:
    """Decode a block into token ids. Raises `CorruptBlockError` if it is truncated or corrupted."""
    if (
        len(block) <= _HEADER_BYTES
        or not block.startswith(_MAGIC)
        or block != _append_checksum(block[:-4])
    ):
        raise CorruptBlockError("the bytes of a token block do not match its checksum")
    _, vocab_size, count, checksum = struct.unpack_from(_HEADER, block)
    num_lanes, num_steps = _lane_shape(count)
    model = _MixtureModel(vocab_size, num_lanes)
    words = np.frombuffer(block, "<u4", offset=_HEADER_BYTES)
    read_pos = num_lanes
    code = words[:num_lanes].astype(np.int64)
    range_size = np.full(num_lanes, 1 << _WORD_BITS)
    columns = np.empty((num_steps, num_lanes), np.min_scalar_type(vocab_size))
    for step in range(num_steps):
        model.predict()
        scale = range_size >> _TOTAL_BITS
        columns[step] = decoded_ids = model.find((code // scale).astype(np.int32))
        start, width = model.take(decoded_ids)
        code -= scale * start
        range_size = scale * width
        renorm_lanes = np.flatnonzero(range_size < _MIN_RANGE)
        code[renorm_lanes] = (
            code[renorm_lanes] << _WORD_BITS
            | words[read_pos : read_pos + len(renorm_lanes)]
        )
        range_size[renorm_lanes] <<= _WORD_BITS
        read_pos += len(renorm_lanes)
    ids = columns.T.astype("<u4", order="C").ravel()[:count]
    if ids_checksum(ids) != checksum:
        raise CorruptBlockError("the ids of a token block do not match its checksum")
    return ids
