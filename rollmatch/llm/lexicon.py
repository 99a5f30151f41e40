"""Fuzzy-match words against a lexicon by running Levenshtein automata over its trie.

Each word has an automaton that accepts strings within a small edit distance of it. The automaton
traverses the trie, and a branch is pruned as soon as no state is active (Schulz and Mihov, "Fast String
Correction with Levenshtein Automata", 2002). States are bit vectors, as in Wu and Manber's "Fast Text
Searching Allowing Errors" (1992), so NumPy can advance the automata of many words at once.
"""

from collections.abc import Iterator, Mapping, Sequence

import numpy as np

from rollmatch.llm.arrays import segment_offsets, segment_ids, concat_ranges

STEM_WILDCARD = "*"
MAX_TERM_LENGTH = 28

# Minimum term lengths for allowing one and two edits. Shorter terms would match too many other words.
EDIT_LENGTH_THRESHOLDS = (5, 9)

_MAX_EDITS = len(EDIT_LENGTH_THRESHOLDS)

# Words are truncated to this length. Longer words can only match a stem, which needs just their prefix.
_WIDTH = MAX_TERM_LENGTH + _MAX_EDITS + 1

_WORDS_PER_TRAVERSAL = 2048


def allowed_edits(term: str) -> int:
    """Return the maximum Levenshtein distance at which a word matches `term`."""
    return (
        0
        if term.endswith(STEM_WILDCARD)
        else sum(len(term) >= length for length in EDIT_LENGTH_THRESHOLDS)
    )


class Lexicon:
    """A trie of weighted terms. A term ending in `STEM_WILDCARD` matches every word with that prefix."""

    def __init__(self, weights: Mapping[str, float]):
        self.terms = sorted(weights)
        self.weights = np.array([weights[term] for term in self.terms], float)
        trie_keys = [term.removesuffix(STEM_WILDCARD) for term in self.terms]
        if not all(0 < len(key) <= MAX_TERM_LENGTH for key in trie_keys):
            raise ValueError(f"a term must have 1 to {MAX_TERM_LENGTH} characters")

        # Nodes are numbered in breadth-first order, so each node's children are contiguous.
        prefixes = {
            key[:length] for key in trie_keys for length in range(1, len(key) + 1)
        }
        paths = ["", *sorted(prefixes, key=lambda path: (len(path), path))]
        node_by_path = {path: node for node, path in enumerate(paths)}
        parents = np.array([node_by_path[path[:-1]] for path in paths[1:]], int)
        self._children = np.bincount(parents, minlength=len(paths))
        self._first_child = segment_offsets(self._children)[:-1] + 1
        edge_labels = [-1, *(ord(path[-1]) for path in paths[1:])]
        self._alphabet, self._letter = np.unique(edge_labels, return_inverse=True)

        self._whole_term, self._stem = np.full((2, len(paths)), -1)
        self._edits_below = np.zeros(len(paths), int)
        self._term_edits = np.array([allowed_edits(term) for term in self.terms], int)
        for term_idx, (term, key) in enumerate(zip(self.terms, trie_keys)):
            (self._whole_term if term == key else self._stem)[
                node_by_path[key]
            ] = term_idx
            path_nodes = [node_by_path[key[:length]] for length in range(len(key) + 1)]
            self._edits_below[path_nodes] = np.maximum(
                self._edits_below[path_nodes], self._term_edits[term_idx]
            )

    def matches(
        self, words: Sequence[str]
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return all matches as arrays of indices into `words`, indices into `terms`, and edit distances."""
        results = [np.empty((3, 0), int)]
        for batch_start in range(0, len(words), _WORDS_PER_TRAVERSAL):
            for word_idx, term_idx, distances in self._walk(
                words[batch_start : batch_start + _WORDS_PER_TRAVERSAL]
            ):
                results.append(np.stack([word_idx + batch_start, term_idx, distances]))
        return tuple(np.concatenate(results, axis=1))

    def _walk(self, words: Sequence[str]) -> Iterator[tuple[np.ndarray, ...]]:
        """Traverse the trie breadth-first, yielding the matches at each level.

        Bit `i` of `states[e]` is set if the path is within `e` edits of the word's first `i` characters.
        """
        word_array = np.array(words, f"<U{_WIDTH}")
        accept_masks = np.uint32(1) << np.strings.str_len(word_array).astype(np.uint32)
        length_masks = accept_masks | (accept_masks - 1)
        char_masks = self._letter_places(
            word_array.view(np.uint32).reshape(len(words), _WIDTH)
        )

        word_idx, nodes = np.arange(len(words)), np.zeros(len(words), int)
        states = [
            length_masks & (2 ** (edits + 1) - 1) for edits in range(_MAX_EDITS + 1)
        ]
        while len(word_idx):
            parent_idx = segment_ids(self._children[nodes])
            word_idx, nodes = word_idx[parent_idx], concat_ranges(
                self._first_child[nodes], self._children[nodes]
            )
            match_bits = char_masks[
                word_idx * len(self._alphabet) + self._letter[nodes]
            ]
            valid_bits = length_masks[word_idx]
            prev_states, states = [state[parent_idx] for state in states], []
            for edits, state in enumerate(prev_states):
                next_state = (state << 1) & match_bits
                if edits:
                    next_state |= prev_states[edits - 1] | (
                        (prev_states[edits - 1] | states[-1]) << 1
                    )
                states.append(next_state & valid_bits)

            min_edits = sum(state == 0 for state in states)
            active = np.flatnonzero(min_edits <= self._edits_below[nodes])
            word_idx, nodes, states = (
                word_idx[active],
                nodes[active],
                [state[active] for state in states],
            )

            stem_matches = np.flatnonzero((self._stem[nodes] >= 0) & (states[0] != 0))
            yield word_idx[stem_matches], self._stem[
                nodes[stem_matches]
            ], np.zeros_like(stem_matches)
            terminals = np.flatnonzero(self._whole_term[nodes] >= 0)
            term_idx = self._whole_term[nodes[terminals]]
            distances = sum(
                (state[terminals] & accept_masks[word_idx[terminals]]) == 0
                for state in states
            )
            is_match = distances <= self._term_edits[term_idx]
            yield word_idx[terminals][is_match], term_idx[is_match], distances[is_match]

    def _letter_places(self, code_points: np.ndarray) -> np.ndarray:
        """Return a bitmask per word and alphabet character, with bit `i` set if it occurs at 1-based position `i`."""
        word_idx, positions = np.nonzero(code_points)
        char_idx = (
            np.searchsorted(self._alphabet, code_points[word_idx, positions], "right")
            - 1
        )
        bits = (2 << positions) * (
            self._alphabet[char_idx] == code_points[word_idx, positions]
        )
        alphabet_size = len(self._alphabet)
        return np.bincount(
            word_idx * alphabet_size + char_idx, bits, len(code_points) * alphabet_size
        ).astype(np.uint32)
