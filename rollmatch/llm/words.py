"""Vectorized word splitting, shingling and hashing for a block of texts."""

import re
from functools import cached_property

import numpy as np
import pyarrow as pa

from rollmatch.llm.arrays import (
    segment_offsets,
    splitmix64,
    segment_ids,
    concat_ranges,
    select,
)

_GOLDEN_RATIO_64 = 0x9E3779B97F4A7C15


def byte_class(pattern: bytes) -> bytes:
    """Build a `bytes.translate` table that maps bytes in a regex character class to 1 and others to 0."""
    return bytes(
        re.fullmatch(pattern, bytes([byte])) is not None for byte in range(256)
    )


NON_SPACE = byte_class(rb"[^\x20\x09-\x0D]")
ALPHANUMERIC = byte_class(rb"[0-9A-Za-z\x80-\xFF]")


class Words:
    """The words (runs of `word_bytes`) in a block of UTF-8 texts, indexed consecutively across texts.

    Word `i` is `data[starts[i]:stops[i]]`, and text `t` contains words `bounds[t]:bounds[t + 1]`.
    """

    def __init__(self, texts: list[bytes], word_bytes: bytes = NON_SPACE):
        # Newlines separate the texts, and the padding allows any word to be read in 8-byte chunks.
        self.data = b"\n".join([b"", *texts, b"\n" * 8])
        is_word_byte = np.frombuffer(self.data.translate(word_bytes), bool)
        self._edges = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]) + 1
        self.starts, self.stops = self._edges[::2], self._edges[1::2]
        self.bounds = np.searchsorted(
            self.starts, segment_offsets([len(text) + 1 for text in texts])
        )
        self.counts = np.diff(self.bounds)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text containing each word."""
        return segment_ids(self.counts)

    @cached_property
    def remaining(self) -> np.ndarray:
        """The number of words from each word to the end of its text, inclusive."""
        return np.repeat(self.bounds[1:], self.counts) - np.arange(len(self.starts))

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, covering all of its bytes."""
        lengths = self.stops - self.starts
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))

        def read_chunks(
            positions: np.ndarray, remaining_bytes: np.ndarray
        ) -> np.ndarray:
            return uint64_view[positions] << (
                8 * np.maximum(8 - remaining_bytes, 0)
            ).view(np.uint64)

        hashes = splitmix64(read_chunks(self.starts, lengths)) + lengths.view(np.uint64)
        long_words = np.flatnonzero(lengths > 8)
        extra_chunks = (lengths[long_words] - 1) // 8
        indices = np.repeat(long_words, extra_chunks)
        offsets = 8 * concat_ranges(np.ones_like(extra_chunks), extra_chunks)
        chunk_hashes = splitmix64(
            read_chunks(self.starts[indices] + offsets, lengths[indices] - offsets)
        )
        np.add.at(hashes, indices, splitmix64(chunk_hashes + offsets.view(np.uint64)))
        return splitmix64(hashes)

    def run_hashes(self, size: int) -> np.ndarray:
        """Hash the `size`-word n-gram starting at each word, truncated at the end of its text."""
        total = np.zeros(len(self.starts), np.uint64)
        for offset in range(min(size, len(total))):
            stop = len(total) - offset
            term = self.hashes[offset:] * np.uint64(
                pow(_GOLDEN_RATIO_64, offset, 2**64)
            )
            total[:stop] += term * (self.remaining[:stop] > offset)
        return splitmix64(total).view(np.int64)

    def shingles(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashed `size`-word shingles in order, and the offsets of each text's shingles.

        A text shorter than `size` words produces a single shingle, and a text with no words produces none.
        """
        is_complete = self.remaining >= np.minimum(self.counts, size)[self.owners]
        return select(self.run_hashes(size), self.bounds, is_complete)

    def strings(self, indices: np.ndarray | None = None) -> pa.Array:
        """Return the words at `indices` (all words by default) as a binary array."""
        buffers = [
            None,
            pa.py_buffer(np.append(self._edges, len(self.data))),
            pa.py_buffer(self.data),
        ]
        words_and_gaps = pa.Array.from_buffers(
            pa.large_binary(), len(self._edges), buffers
        )
        return words_and_gaps.take(
            2 * (np.arange(len(self.starts)) if indices is None else indices)
        )
