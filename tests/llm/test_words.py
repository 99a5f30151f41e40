"""The vectorized text helpers, checked against reference implementations."""

import os
import re
from pathlib import Path

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from rollmatch.llm.arrays import segment_value_counts
from rollmatch.llm.fitting import minimize
from rollmatch.llm.tokenizer import TokenEncoder
from rollmatch.llm.words import ALPHANUMERIC, Words

FRAGMENTS = [
    "a",
    "b",
    "abcdefgh",
    " ",
    "  ",
    "\n",
    "\t",
    "'s",
    "7",
    ".",
    "\x00",
    "é",
    "\xa0",
    "\x85",
    "\x1c",
]
MULTIBYTE_FRAGMENTS = [
    chr(0x2003),
    chr(0x3000),
    chr(0xFEFF),
    "東",
    "😀",
    "×",
    "я",
    "<|endoftext",
    "|>",
    "<|endoftext|>",
]
BLOCKS = st.lists(
    st.lists(st.sampled_from(FRAGMENTS + MULTIBYTE_FRAGMENTS), max_size=25).map(
        "".join
    ),
    max_size=6,
)


@settings(deadline=None)
@given(BLOCKS)
def test_word_splitting_matches_byte_class_regex(texts):
    words = Words([text.encode() for text in texts], ALPHANUMERIC)
    expected = [re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text) for text in texts]
    assert words.counts.tolist() == list(map(len, expected))
    assert [word.decode() for word in words.strings().to_pylist()] == sum(expected, [])


@settings(deadline=None)
@given(BLOCKS, st.integers(1, 4))
def test_shingle_hashes_match_iff_shingles_are_equal(texts, shingle_size):
    utf8_texts = [text.encode() for text in texts]
    shingles = [
        (
            [
                tuple(words[i : i + shingle_size])
                for i in range(max(len(words) - shingle_size + 1, 1))
            ]
            if words
            else []
        )
        for words in map(bytes.split, utf8_texts)
    ]
    hashes, offsets = Words(utf8_texts).shingles(shingle_size)
    assert np.diff(offsets).tolist() == list(map(len, shingles))
    assert (
        len(set(zip(hashes, sum(shingles, []))))
        == len(set(hashes))
        == len(set(sum(shingles, [])))
    )
    assert np.diff(segment_value_counts(hashes, offsets)[2]).tolist() == [
        len(set(segment)) for segment in shingles
    ]


@settings(max_examples=300, deadline=None)
@given(texts=BLOCKS)
def test_piecewise_encoding_matches_full_text_encoding(encoder, plain_ids, texts):
    utf8_texts = [text.encode() for text in texts]
    expected = list(map(plain_ids, texts))
    assert [ids.tolist() for ids in encoder.encode(utf8_texts)] == expected
    assert encoder.count(utf8_texts).tolist() == list(map(len, expected))


def test_default_tokenizer_uses_piecewise_encoding(encoder):
    assert len(encoder._encode_pieces([b"so the the the, so"])[1]) - 1 == len(
        {"so", " the", ",", " so"}
    )


def test_other_tokenizers_encode_full_texts_and_replace_invalid_utf8():
    path = str(Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    # The last text deliberately contains invalid UTF-8.
    texts = [b"Two  WORDS, here", b"", b"caf\xe9 noir"]
    reference = Tokenizer.from_file(path)
    expected = [
        reference.encode(text.decode(errors="replace"), add_special_tokens=False).ids
        for text in texts
    ]
    assert [ids.tolist() for ids in TokenEncoder(path).encode(texts)] == expected


def test_minimize_converges_on_ill_conditioned_quadratic():
    scales = np.array([1.0, 100.0, 0.1])
    optimum = np.array([3.0, -2.0, 5.0])
    solution = minimize(
        lambda x: (scales @ (x - optimum) ** 2, 2 * scales * (x - optimum)), np.zeros(3)
    )
    assert np.allclose(solution, optimum, atol=1e-3)
