"""Batched Smith-Waterman local alignment of word sequence pairs."""

import numpy as np

MATCH, MISMATCH, GAP = 2, -1, -1

Ragged = tuple[np.ndarray, np.ndarray]

# Each DP cell packs its alignment's start index into these low bits and its score into the high bits.
_START_BITS = 16


def _pad_sequences(sequences: Ragged) -> tuple[np.ndarray, np.ndarray]:
    words, lengths = sequences
    mask = np.arange(lengths.max(initial=0)) < lengths[:, None]
    padded = np.zeros(mask.shape, words.dtype)
    padded[mask] = words
    return padded, mask


def smith_waterman(
    items: Ragged, passages: Ragged
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each pair's best local alignment score and its word span [`start`, `end`) in the passage.

    Each input holds flattened words and sequence lengths. Items may have up to 4,096 words and
    passages up to 16,384. Ties are broken by the latest start position.
    """
    (item_words, item_mask), (passage_words, passage_mask) = _pad_sequences(
        items
    ), _pad_sequences(passages)
    match, mismatch, gap = (
        np.int32(score << _START_BITS) for score in (MATCH, MISMATCH, GAP)
    )
    positions = np.arange(passage_words.shape[1] + 1, dtype=np.int32)
    dp_row = np.tile(positions, (len(item_words), 1))
    best_by_end = dp_row.copy()
    for words, word_mask in zip(item_words.T, item_mask.T):
        is_match = (passage_words == words[:, None]) & passage_mask & word_mask[:, None]
        diagonal = dp_row[:, :-1] + mismatch + is_match * (match - mismatch)
        dp_row = np.maximum(dp_row + gap, positions)
        np.maximum(dp_row[:, 1:], diagonal, out=dp_row[:, 1:])
        # With a linear gap penalty, extending gaps along a row reduces to a running maximum.
        dp_row = (
            np.maximum.accumulate(dp_row - gap * positions, axis=1) + gap * positions
        )
        np.maximum(best_by_end, dp_row, out=best_by_end)
    best_cells = best_by_end.max(axis=1)
    return (
        best_cells >> _START_BITS,
        best_cells & ((1 << _START_BITS) - 1),
        best_by_end.argmax(axis=1),
    )
