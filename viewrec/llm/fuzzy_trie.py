"""Fuzzy lexicon lookup that traverses a trie with a Levenshtein automaton for each query word."""

from collections.abc import Iterator, Mapping, Sequence

import numpy as np

from viewrec.functions.batches import search_sorted_keys, offsets

MAX_EDITS = 2
MAX_TERM_LETTERS = 29

_WORDS_PER_BATCH = 2048


class FuzzyTrie:
    """A trie of terms, each with its own maximum edit distance. Nodes are numbered in breadth-first order."""

    def __init__(self, allowed_edits: Mapping[str, int]):
        for term, edits in allowed_edits.items():
            if not (0 < len(term) <= MAX_TERM_LETTERS and 0 <= edits <= MAX_EDITS):
                raise ValueError(
                    f"a term has 1 to {MAX_TERM_LETTERS} letters and up to {MAX_EDITS} edits: {term!r}"
                )
        prefixes = {
            "",
            *(
                term[:length]
                for term in allowed_edits
                for length in range(1, len(term) + 1)
            ),
        }
        self.prefixes = sorted(prefixes, key=lambda prefix: (len(prefix), prefix))
        node_ids = {prefix: node for node, prefix in enumerate(self.prefixes)}
        self.children = np.bincount(
            [node_ids[prefix[:-1]] for prefix in self.prefixes[1:]],
            minlength=len(node_ids),
        )
        self.first_child = 1 + offsets(self.children)
        last_letters = [ord(prefix[-1:] or " ") for prefix in self.prefixes]
        self.alphabet, self.letters = np.unique(last_letters, return_inverse=True)
        # Maximum edit distance for the term ending at each node (-1 if none), and across the node's subtree.
        self.edits_here = np.full(len(node_ids), -1)
        self.edits_below = np.zeros(len(node_ids), np.int64)
        for term, edits in allowed_edits.items():
            self.edits_here[node_ids[term]] = edits
            np.maximum.at(
                self.edits_below,
                [node_ids[term[:length]] for length in range(len(term) + 1)],
                edits,
            )
        self.longest_match = len(self.prefixes[-1]) + MAX_EDITS

    def matches(self, words: Sequence[str]) -> Iterator[tuple[str, str, int]]:
        """Yield (word, term, Levenshtein distance) for each match within the term's maximum edit distance."""
        words = [word for word in words if len(word) <= self.longest_match]
        for start in range(0, len(words), _WORDS_PER_BATCH):
            yield from self._walk(words[start : start + _WORDS_PER_BATCH])

    def _letter_masks(self, words: Sequence[str]) -> np.ndarray:
        """Build a bitmask per word and alphabet letter; bit `i` is set if the letter is at one-based position `i`."""
        code_points = (
            np.array(words, f"U{self.longest_match}")
            .view(np.uint32)
            .reshape(len(words), -1)
        )
        masks = np.zeros((len(words), len(self.alphabet)), np.uint32)
        for position, column in enumerate(code_points.T):
            letter_indices, in_alphabet = search_sorted_keys(self.alphabet, column)
            masks[np.flatnonzero(in_alphabet), letter_indices[in_alphabet]] |= (
                2 << position
            )
        return masks

    def _walk(self, words: Sequence[str]) -> Iterator[tuple[str, str, int]]:
        """Traverse the trie breadth-first for all words, pruning a branch once a word's automaton has no active state.

        Bit `i` of `states[e]` is set if the current trie prefix is within `e` edits of the word's first `i` letters.
        """
        masks = self._letter_masks(words)
        accept_masks = np.uint32(1) << np.fromiter(map(len, words), np.uint32)
        rows = np.arange(len(words))
        nodes = np.zeros(len(words), np.int64)
        states = np.repeat(
            (2 << np.arange(MAX_EDITS + 1, dtype=np.uint32))[:, None] - 1,
            len(words),
            axis=1,
        )
        while len(rows):
            fanout = self.children[nodes]
            nodes = np.repeat(
                self.first_child[nodes] - offsets(fanout)[:-1], fanout
            ) + np.arange(fanout.sum())
            rows = np.repeat(rows, fanout)
            prev_states = np.repeat(states, fanout, axis=1)
            states = prev_states << 1 & masks[rows, self.letters[nodes]]
            for edits in range(1, MAX_EDITS + 1):
                states[edits] |= (
                    prev_states[edits - 1]
                    | (prev_states[edits - 1] | states[edits - 1]) << 1
                )
            states &= (accept_masks[rows] << 1) - 1
            active = np.flatnonzero(
                states[self.edits_below[nodes], np.arange(len(nodes))]
            )
            rows = rows[active]
            nodes = nodes[active]
            states = states.take(active, axis=1)
            terminals = np.flatnonzero(self.edits_here[nodes] >= 0)
            distances = (states[:, terminals] & accept_masks[rows[terminals]] == 0).sum(
                axis=0
            )
            accepted = distances <= self.edits_here[nodes[terminals]]
            for terminal, distance in zip(
                terminals[accepted], distances[accepted].tolist()
            ):
                yield words[rows[terminal]], self.prefixes[nodes[terminal]], distance
