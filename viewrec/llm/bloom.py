"""A size-bounded Bloom filter that prunes most non-matching keys at scan time, before a join."""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewrec.functions.batches import to_vector

MAX_BITS = 1 << 28
BITS_PER_KEY = 64

_NUM_HASHES = 4


def _probe_position(
    keys: np.ndarray, number: int, words: int
) -> tuple[np.ndarray, np.ndarray]:
    probe_hashes = keys + number * (keys >> 32)
    return (probe_hashes >> 6) & (words - 1), 1 << (probe_hashes & 63)


@dataclass(frozen=True)
class BloomFilter:
    """Bloom filter of 64-bit hashes, capped at `MAX_BITS`. More keys add false positives, never false negatives."""

    words: np.ndarray

    @classmethod
    def of(cls, hashes: DataFrame) -> Self:
        """Build the filter on the cluster from a materialized single-column DataFrame."""
        num_words = (
            min(MAX_BITS, 1 << max(16, (hashes.count() * BITS_PER_KEY).bit_length()))
            // 64
        )

        def compute_probes(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for i in range(_NUM_HASHES):
                    yield pa.record_batch(
                        list(_probe_position(to_vector(batch[0]), i, num_words)),
                        ["word", "bits"],
                    )

        probes = hashes.mapInArrow(compute_probes, "word bigint, bits bigint")
        nonzero_words = (
            probes.groupBy("word").agg(F.bit_or("bits").alias("bits")).toArrow()
        )
        words = np.zeros(num_words, np.int64)
        words[to_vector(nonzero_words["word"])] = to_vector(nonzero_words["bits"])
        return cls(words)

    def passing(self, keys: np.ndarray) -> np.ndarray:
        """Return the indices of the keys that the filter might contain."""
        indices = np.arange(len(keys))
        for i in range(_NUM_HASHES):
            word_indices, bit_masks = _probe_position(keys, i, len(self.words))
            hits = np.flatnonzero(self.words.take(word_indices) & bit_masks)
            indices, keys = indices[hits], keys[hits]
        return indices
