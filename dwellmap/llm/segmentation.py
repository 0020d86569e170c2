"""Marginalize over all segmentations of words into subword pieces from a fixed vocabulary.

Uses the unigram model from Kudo, "Subword Regularization" (2018): a segmentation's probability is
the product of its piece probabilities. Pieces never cross word boundaries, so a text's probability
is the product of its word probabilities, and each distinct word is computed only once per batch.
"""

from collections.abc import Iterable, Iterator
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from dwellmap.llm.arrays import Lists, sizes_to_offsets, ranges
from dwellmap.llm.batches import slice_by_size
from dwellmap.llm.words import LETTERS, Words

# Longer runs of letters, as in scripts without spaces, are split into words of at most this size.
MAX_WORD_BYTES = 63

# Per-byte scaling factor that keeps probabilities within float64 range.
_SCALE = 1e4
_LATTICE_CELLS = 1 << 19
_DEAD, _ROOT = 0, 1


def distinct_words(texts: pa.Array) -> tuple[pa.Array, Lists]:
    """Return the distinct lowercase words, and each text as a list of indices into them."""
    words = Words.of(pc.utf8_lower(texts), LETTERS)
    part_counts = -((words.starts - words.ends) // MAX_WORD_BYTES)
    if part_counts.max(initial=1) > 1:
        starts = np.repeat(words.starts, part_counts) + MAX_WORD_BYTES * ranges(
            0 * part_counts, part_counts
        )
        ends = np.minimum(starts + MAX_WORD_BYTES, np.repeat(words.ends, part_counts))
        words = replace(
            words,
            starts=starts,
            ends=ends,
            bounds=sizes_to_offsets(part_counts)[words.bounds],
        )
    encoded = words.spellings().dictionary_encode()
    return encoded.dictionary, Lists(encoded.indices.to_numpy(), words.bounds)


class PieceTrie:
    """A nibble-indexed trie of the pieces that can occur in a space-prefixed lowercase word.

    Every valid single byte is included as a piece, so any word can be segmented.
    """

    def __init__(self, vocabulary: Iterable[bytes]) -> None:
        letters = bytes(byte for byte in range(256) if LETTERS[byte]).lower()
        valid_pieces = {
            p
            for p in vocabulary
            if p and not p.removeprefix(b" ").translate(None, letters)
        }
        self.pieces = sorted(valid_pieces | {bytes([byte]) for byte in b" " + letters})
        children: dict[int, int] = {}
        terminal_nodes = []
        for piece in self.pieces:
            node = _ROOT
            for nibble in (nibble for byte in piece for nibble in divmod(byte, 16)):
                node = children.setdefault(
                    16 * node + nibble, _ROOT + 1 + len(children)
                )
            terminal_nodes.append(node)
        self.piece_at = np.full(_ROOT + 1 + len(children), -1, np.int32)
        self.piece_at[terminal_nodes] = np.arange(len(terminal_nodes))
        self.children = np.full(16 * len(self.piece_at), _DEAD, np.int32)
        self.children[list(children)] = list(children.values())
        self.scales = _SCALE ** np.array([len(piece) for piece in self.pieces])

    def step(self, nodes: np.ndarray, next_bytes: np.ndarray) -> np.ndarray:
        """Return the trie node reached from each node by consuming its next byte."""
        intermediate_nodes = self.children.take(16 * nodes + (next_bytes >> 4))
        return self.children.take(16 * intermediate_nodes + (next_bytes & 15))

    def log_likelihoods(self, words: pa.Array, probabilities: np.ndarray) -> np.ndarray:
        """Return the log probability of each word under each column of piece probabilities."""
        scaled_probs = probabilities * self.scales[:, None]
        result = np.empty((len(words), probabilities.shape[1]))
        for rows, lattice in self._lattices(words, probabilities.shape[1]):
            totals = lattice.totals(lattice.forward(scaled_probs))
            result[rows] = np.log(totals) - np.log(_SCALE) * lattice.sizes[:, None]
        return result

    def expected_counts(
        self, words: pa.Array, counts: np.ndarray, probabilities: np.ndarray
    ) -> np.ndarray:
        """Compute each piece's expected count over all segmentations using forward-backward."""
        scaled_probs = probabilities * self.scales
        expected = np.zeros(len(self.pieces))
        for rows, lattice in self._lattices(words, 2):
            forward = lattice.forward(scaled_probs[:, None])[:, 0]
            backward = np.zeros_like(forward)
            backward[lattice.ends] = counts[rows] / lattice.totals(forward)
            for sources, targets, piece_ids in reversed(lattice.edges):
                contributions = scaled_probs[piece_ids] * backward[targets]
                backward[sources] += contributions
                np.add.at(expected, piece_ids, forward[sources] * contributions)
        return expected

    def _lattices(
        self, words: pa.Array, width: int
    ) -> Iterator[tuple[np.ndarray, "_Lattice"]]:
        """Yield (word indices, lattice) pairs covering all words in batches of bounded size."""
        sizes = pc.binary_length(words).to_numpy()
        longest_first = np.argsort(-sizes.astype(np.int16), kind="stable")
        for batch_slice in slice_by_size(
            sizes[longest_first] + 2, _LATTICE_CELLS // width
        ):
            rows = longest_first[batch_slice]
            yield rows, _Lattice(self, words.take(rows), sizes[rows])


class _Lattice:
    """A segmentation lattice of all piece matches in a batch of words, sorted longest first.

    There is one cell per word and byte offset, counting the leading space. ``edges`` contains
    (source cells, target cells, piece IDs) arrays in ascending order of byte offset.
    """

    def __init__(
        self, trie: PieceTrie, words: pa.Array, byte_lengths: np.ndarray
    ) -> None:
        word_bytes = np.frombuffer(words.buffers()[2], np.uint8)
        word_starts = sizes_to_offsets(byte_lengths)
        self.sizes = byte_lengths + 1
        words_per_offset = np.searchsorted(
            -self.sizes, -np.arange(self.sizes[0] + 1), "right"
        )
        self.first_cells = sizes_to_offsets(words_per_offset)
        self.ends = self.first_cells[self.sizes] + np.arange(len(words))
        columns = [np.full(len(words), ord(" "), np.uint8)]
        columns += [
            word_bytes[word_starts[:count] + offset]
            for offset, count in enumerate(words_per_offset[2:])
        ]
        self.edges = []
        for start, first_bytes in enumerate(columns):
            rows = np.arange(len(first_bytes))
            nodes = np.full(len(first_bytes), _ROOT, np.int32)
            for end in range(start + 1, len(columns) + 1):
                rows = rows[: np.searchsorted(rows, words_per_offset[end])]
                nodes = trie.step(nodes[: len(rows)], columns[end - 1].take(rows))
                active_indices = np.flatnonzero(nodes)
                if not len(active_indices):
                    break
                rows = rows.take(active_indices)
                nodes = nodes.take(active_indices)
                piece_ids = trie.piece_at.take(nodes)
                match_indices = np.flatnonzero(piece_ids >= 0)
                matched_rows = rows.take(match_indices)
                self.edges.append(
                    (
                        matched_rows + self.first_cells[start],
                        matched_rows + self.first_cells[end],
                        piece_ids[match_indices],
                    )
                )

    def forward(self, probabilities: np.ndarray) -> np.ndarray:
        """Sum the probabilities of all segmentations ending at each cell, for each model."""
        forward_probs = np.zeros((self.first_cells[-1], probabilities.shape[1]))
        forward_probs[: self.first_cells[1]] = 1
        for sources, targets, piece_ids in self.edges:
            contributions = forward_probs.take(sources, axis=0) * probabilities.take(
                piece_ids, axis=0
            )
            forward_probs[targets] = contributions + forward_probs.take(targets, axis=0)
        return forward_probs

    def totals(self, forward: np.ndarray) -> np.ndarray:
        """Return the forward probabilities at the end of each word."""
        return forward[self.ends]
