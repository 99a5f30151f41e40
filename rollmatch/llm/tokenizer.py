"""Encode blocks of texts with a pretrained tokenizer from the `tokenizers` library.

A byte-level BPE tokenizer never merges across word boundaries. Texts are split into pieces at those
boundaries, and only pieces missing from the per-process cache are tokenized, which produces the same ids
several times faster. Other tokenizer types receive the full texts.
"""

import json
import os
import re
import sys
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from itertools import batched, chain, compress, islice, pairwise
from pathlib import Path
from threading import Timer
from types import ModuleType

import numpy as np
import pyarrow as pa
import tokenizers
from tokenizers.pre_tokenizers import ByteLevel

from rollmatch.llm.arrays import segment_offsets, concat_ranges
from rollmatch.llm.words import byte_class

DEFAULT_FILE = "byte_bpe_50k.json"

# Larger blocks benefit more from deduplicating pieces.
ENCODING_BLOCK_BYTES = 16 * 2**20

# Per-process piece cache limits: maximum entries and maximum bytes per piece (about 70 MB in total).
_REMEMBERED_PIECES = 600_000
_REMEMBERED_LENGTH = 32
_WORDS_PER_CALL = 32

# Spark reuses Python workers, so unload an idle tokenizer to free memory for later stages.
_IDLE_SECONDS = 10

# A space followed by Latin or Cyrillic letters, which the pre-tokenizer regex would not split.
_PLAIN_WORD = re.compile(rb" (?:[A-Za-z]+|\xC3[^\x97\xB7]|[\xC4-\xC8\xD0\xD1].)++")

# Matches tokens that could span two plain words. A byte-level vocabulary encodes space, tab, LF and CR
# as Ġ, ĉ, Ċ and č; Â is the lead byte of the no-break space and other symbols.
_SPANS_WORDS = re.compile("(?<!Â)[^ĠĉĊč]Ġ")

# It is safe to split before a space followed by the lead byte of a character that cannot be
# whitespace, and between an ASCII letter and a following ASCII non-letter.
_SPACE = byte_class(rb" ")
_STARTS_VISIBLE = byte_class(rb"[\x21-\x7E\xC3-\xE0\xE4-\xF4]")
_LETTER = byte_class(rb"[A-Za-z]")
_OTHER_ASCII = byte_class(rb"[^A-Za-z\x80-\xFF]")


class TokenEncoder:
    """Encoder backed by a tokenizer file, which defaults to `DEFAULT_FILE` under TOKENIZER_DIR.

    The file is read on construction and serialized with each task. No special tokens or truncation are applied.
    """

    def __init__(self, path: str | None = None):
        self.definition = Path(
            path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)
        ).read_text("utf-8")
        self._in_pieces = _splits_at_word_boundaries(json.loads(self.definition))

    @property
    def id_type(self) -> np.dtype:
        """The token id dtype: little-endian uint16 if all ids fit, otherwise uint32."""
        with self._loaded() as tokenizer:
            return tokenizer.id_type

    def encode(self, texts: list[bytes]) -> Iterator[np.ndarray]:
        """Return the token ids of each UTF-8 text. Invalid byte sequences are decoded as U+FFFD."""
        ids, offsets, pieces_by_text = self._encode_pieces(texts)
        lengths = np.diff(offsets)
        return (
            ids[concat_ranges(offsets[pieces], lengths[pieces])]
            for pieces in pieces_by_text
        )

    def count(self, texts: list[bytes]) -> np.ndarray:
        """Return the number of tokens `encode` produces for each text."""
        _, offsets, pieces_by_text = self._encode_pieces(texts)
        lengths = np.diff(offsets)
        return np.array([lengths[pieces].sum() for pieces in pieces_by_text], np.int64)

    def _encode_pieces(
        self, texts: list[bytes]
    ) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
        """Return the token ids of the distinct pieces, their offsets, and each text's piece indices."""
        texts = [
            text if text.isascii() else text.decode(errors="replace").encode()
            for text in texts
        ]
        with self._loaded() as tokenizer:
            if self._in_pieces and any(texts):
                pieces, pieces_by_text = _distinct_pieces(texts, tokenizer.added)
                encoded = tokenizer.piece_ids(pieces)
            else:
                encoded, pieces_by_text = list(map(tokenizer.ids, texts)), list(
                    np.arange(len(texts))[:, None]
                )
        offsets = segment_offsets(list(map(len, encoded))) // tokenizer.id_type.itemsize
        return (
            np.frombuffer(b"".join(encoded), tokenizer.id_type),
            offsets,
            pieces_by_text,
        )

    @contextmanager
    def _loaded(self) -> Iterator["_LoadedTokenizer"]:
        """Yield the process's cached tokenizer, which is evicted after an idle timeout."""
        cache = _get_worker_cache()
        if eviction_timer := cache.pop("expiry", None):
            eviction_timer.cancel()
        tokenizer = cache.pop("loaded", None)
        if tokenizer is None or tokenizer.definition != self.definition:
            tokenizer = _LoadedTokenizer(self.definition)
        yield tokenizer
        eviction_timer = Timer(_IDLE_SECONDS, _unload_tokenizer)
        eviction_timer.daemon = True
        cache.update(loaded=tokenizer, expiry=eviction_timer)
        eviction_timer.start()


def _get_worker_cache() -> dict:
    """Return the per-process cache, kept in `sys.modules` because each task gets a new copy of this module."""
    return vars(
        sys.modules.setdefault(
            "_rollmatch_tokenizer", ModuleType("_rollmatch_tokenizer")
        )
    )


def _unload_tokenizer() -> None:
    """Evict the cached tokenizer and release unused memory from both allocators to the OS."""
    _get_worker_cache().pop("loaded", None)
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


class _LoadedTokenizer:
    """Per-process tokenizer with a cache of encoded pieces. Token ids are returned as `id_type` bytes."""

    def __init__(self, definition: str):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.definition = definition
        self._tokenizer = tokenizers.Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._word_tokenizer = tokenizers.Tokenizer(self._tokenizer.model)
        self._word_tokenizer.pre_tokenizer = ByteLevel(
            add_prefix_space=False, use_regex=False
        )
        self._remembered: dict[bytes, bytes] = {}

        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self.id_type = np.dtype("<u2" if len(self._token_bytes) <= 2**16 else "<u4")
        self.added = [
            token.content.encode()
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]

    def ids(self, text: bytes) -> bytes:
        return self._encode(self._tokenizer, [text]).tobytes()

    def piece_ids(self, pieces: list[bytes]) -> list[bytes]:
        cached = list(map(self._remembered.get, pieces))
        misses = [piece for piece, ids in zip(pieces, cached) if ids is None]
        word_mask = list(map(bool, map(_PLAIN_WORD.fullmatch, misses)))
        word_ids = self._word_ids(list(compress(misses, word_mask)))
        encoded = [
            next(word_ids) if is_word else self.ids(piece)
            for piece, is_word in zip(misses, word_mask)
        ]
        cacheable = (
            entry
            for entry in zip(misses, encoded)
            if len(entry[0]) <= _REMEMBERED_LENGTH
        )
        self._remembered.update(
            islice(cacheable, max(_REMEMBERED_PIECES - len(self._remembered), 0))
        )
        encoded_misses = iter(encoded)
        return [ids or next(encoded_misses) for ids in cached]

    def _word_ids(self, words: list[bytes]) -> Iterator[bytes]:
        """Batch-encode plain words, which need no pre-tokenization, and split the ids using token byte lengths."""
        ids = self._encode(
            self._word_tokenizer, map(b"".join, batched(words, _WORDS_PER_CALL))
        )
        splits = np.searchsorted(
            segment_offsets(self._token_bytes[ids]),
            segment_offsets(list(map(len, words))),
        )
        data = ids.tobytes()
        return (
            data[start:stop]
            for start, stop in pairwise((splits * ids.itemsize).tolist())
        )

    def _encode(
        self, tokenizer: "tokenizers.Tokenizer", texts: Iterable[bytes]
    ) -> np.ndarray:
        encodings = (
            tokenizer.encode_batch_fast([text.decode()], add_special_tokens=False)
            for text in texts
        )
        return np.fromiter(
            chain.from_iterable(encoding.ids for (encoding,) in encodings), self.id_type
        )


def _distinct_pieces(
    texts: list[bytes], added_tokens: list[bytes]
) -> tuple[list[bytes], list[np.ndarray]]:
    """Return the distinct pieces and each text's piece indices. Texts containing an added token are not split."""
    data = b"".join(texts)
    offsets = segment_offsets(list(map(len, texts)))
    byte_classes = (_SPACE, _STARTS_VISIBLE, _LETTER, _OTHER_ASCII)
    is_space, is_visible, is_letter, is_other = (
        np.frombuffer(data.translate(table), bool) for table in byte_classes
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[:-2] = is_space[:-1] & is_visible[1:]
    is_boundary[1:-1] |= is_letter[:-1] & is_other[1:]
    for text, (start, stop) in zip(texts, pairwise(offsets.tolist())):
        if any(token in text for token in added_tokens):
            is_boundary[start:stop] = False
    is_boundary[offsets] = True

    splits = np.flatnonzero(is_boundary)
    buffers = [None, pa.py_buffer(splits), pa.py_buffer(data)]
    pieces = pa.Array.from_buffers(
        pa.large_binary(), len(splits) - 1, buffers
    ).dictionary_encode()
    pieces_by_text = np.split(
        pieces.indices.to_numpy().astype(np.intp),
        np.searchsorted(splits, offsets[1:-1]),
    )
    return pieces.dictionary.to_numpy(zero_copy_only=False).tolist(), pieces_by_text


def _splits_at_word_boundaries(definition: dict) -> bool:
    """Return whether the tokenizer is a plain, lossless byte-level BPE whose tokens never span words."""
    model = definition["model"]
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    return (
        definition.get("normalizer") is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and model.get("type") == "BPE"
        and not any(map(model.get, unsupported_options))
        and model["vocab"].keys() >= set(ByteLevel.alphabet())
        and not any(map(_SPANS_WORDS.search, model["vocab"]))
    )
