"""Line deduplication using content-defined chunking."""

import random
from collections import Counter
from itertools import groupby

import pytest
from hypothesis import given
from hypothesis import strategies as st

from rollmatch.llm import passages as long_passages
from rollmatch.llm.line_dedup import (
    ChunkingConfig,
    chunk_spans,
    drop_repeated_chunks,
    remove_repeated_chunks,
    soft_line_spans,
)
from tests.helpers import to_multiset, get_physical_plan, plans_of_huge_tables
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_preserves_extra_columns,
    corpus,
    lines,
    generate_text,
)

PASSAGE = lines("passage", 30)
ROWS = [
    *(
        (doc_id, "\n".join([*lines(doc_id, doc_id), *PASSAGE, *lines(-doc_id, 3)]))
        for doc_id in range(1, 9)
    ),
    (10, "\n".join(lines("copied", 7)) + "\n"),
    (11, "\n".join(lines("copied", 7)) + "\n"),
    (12, "\n\n".join(lines("échos", 12) * 3)),
    (13, "\n".join([*lines(13, 2), PASSAGE[9], *lines(-13, 2)])),
    (None, "\n".join(PASSAGE)),
    *EDGE_CASE_ROWS,
]


def reference_passage_lines(data: bytes, seen: set) -> set[int]:
    """Return the line indices covered by long runs of `seen` soft lines. Assumes the text has no periods."""
    flagged_spans, removed_lines = [], set()
    for start, stop in soft_line_spans(data):
        flagged_spans.append((data[start:stop] in seen, start, stop))
        seen.add(data[start:stop])
    for is_duplicate, run in groupby(flagged_spans, lambda span: span[0]):
        _, starts, stops = zip(*run)
        if (
            is_duplicate
            and len(starts) >= 2
            and len(data[starts[0] : stops[-1]].split()) >= 25
        ):
            removed_lines |= set(
                range(
                    data.count(b"\n", 0, starts[0]), data.count(b"\n", 0, stops[-1]) + 1
                )
            )
    return removed_lines


def reference_repeated_words(words: list, seen: set) -> set[int]:
    """Return the indices of words covered by a 51-word window already in `seen`."""
    duplicate_indices = set()
    for start in range(len(words) - 50):
        if (window := tuple(words[start : start + 51])) in seen:
            duplicate_indices |= set(range(start, start + 51))
        seen.add(window)
    return duplicate_indices


def reference_dedup(rows: list[tuple], passages: bool = False) -> Counter:
    seen_chunks = set()
    seen_soft_lines = set()
    seen_windows = set()
    results = {}
    for doc_id, text in sorted(
        set(rows), key=lambda row: (row[0] is None, row[0] or 0)
    ):
        data = (text or "").encode()
        removed_lines = (
            reference_passage_lines(data, seen_soft_lines) if passages else set()
        )
        duplicate_indices = (
            reference_repeated_words(data.split(), seen_windows) if passages else set()
        )
        doc_lines, word_indices = data.split(b"\n"), iter(range(len(data)))
        for index, line in enumerate(doc_lines):
            remaining_words = [
                word
                for word in line.split()
                if next(word_indices) not in duplicate_indices
            ]
            if remaining_words != line.split():
                doc_lines[index] = b" ".join(remaining_words)
                removed_lines |= set() if remaining_words else {index}
        for start, stop in chunk_spans(data):
            if (
                data[start:stop] in seen_chunks
                and stop - start >= ChunkingConfig().min_bytes
            ):
                removed_lines |= set(
                    range(data.count(b"\n", 0, start), data.count(b"\n", 0, stop) + 1)
                )
            seen_chunks.add(data[start:stop])
        deduplicated = b"\n".join(
            line for index, line in enumerate(doc_lines) if index not in removed_lines
        )
        results[doc_id, text] = (
            doc_id,
            text and deduplicated.decode(),
            len(removed_lines),
            len(data) - len(deduplicated),
        )
    return Counter(results[row] for row in rows)


def generate_sentences(seed: object, count: int) -> str:
    return " ".join(f"{line}." for line in lines(seed, count, 14))


def reference_passage_dedup(rows: list[tuple]) -> dict[int, str]:
    """Drop runs of two or more previously seen sentences from single-line `generate_sentences` texts."""
    seen, results = set(), {}
    for doc_id, text in sorted(rows):
        flagged = []
        for sentence in text.removesuffix(".").split(". "):
            flagged.append((sentence in seen, f"{sentence}."))
            seen.add(sentence)
        runs = [
            (is_duplicate, [item for _, item in run])
            for is_duplicate, run in groupby(flagged, lambda pair: pair[0])
        ]
        results[doc_id] = " ".join(
            item
            for is_duplicate, run in runs
            if not is_duplicate or len(run) < 2
            for item in run
        )
    return results


def get_deduplicated_texts(
    spark, rows: list[tuple], **config_overrides
) -> dict[int, str]:
    result_df = remove_repeated_chunks(
        corpus(spark, rows), ChunkingConfig(**config_overrides)
    )
    return dict(result_df.select("doc_id", "text").collect())


def test_chunks_cover_text_and_realign_after_shift():
    def get_chunks(doc_lines: list[str]) -> list[str]:
        text = "\n".join(doc_lines)
        return [text[start:stop] for start, stop in chunk_spans(text.encode())]

    body = lines("body", 200)
    assert {line for chunk in get_chunks(body) for line in chunk.split("\n")} == set(
        body
    )
    assert all(
        2 <= len(chunk.split("\n")) <= 16
        for chunk in get_chunks(body) + get_chunks(body[:1] * 99)
    )
    assert get_chunks(body[:1]) == []
    for shift in range(1, 20):
        # This body's hashes allow a chunk boundary after each of lines 2 to 9, so boundaries realign late.
        aligned_chunks = get_chunks(body)[5:]
        assert (
            get_chunks(lines(shift, shift) + body)[-len(aligned_chunks) :]
            == aligned_chunks
        )


@pytest.mark.parametrize("hash_bits", [63, 2])
def test_removes_only_later_exact_duplicates(spark, hash_bits):
    result_df = remove_repeated_chunks(
        corpus(spark, ROWS), ChunkingConfig(passage_words=None, hash_bits=hash_bits)
    )
    actual = to_multiset(
        result_df.select("doc_id", "text", "removed_lines", "removed_bytes")
    )
    assert actual == reference_dedup(ROWS)
    removed_counts = {doc_id: count for doc_id, _, count, _ in actual}
    assert (
        removed_counts[1]
        == removed_counts[10]
        == removed_counts[13]
        == removed_counts[9008]
        == 0
    )
    assert all(20 <= removed_counts[doc_id] <= 30 for doc_id in range(2, 9))
    assert removed_counts[11] == 7 and removed_counts[12] > 0


def test_combines_soft_line_and_chunk_deduplication(spark):
    result_df = remove_repeated_chunks(corpus(spark, ROWS))
    actual = to_multiset(
        result_df.select("doc_id", "text", "removed_lines", "removed_bytes")
    )
    assert actual == reference_dedup(ROWS, passages=True) != reference_dedup(ROWS)
    assert all(count >= 29 for doc_id, _, count, _ in actual if doc_id in range(2, 9))


def test_removes_duplicate_paragraph_and_drops_emptied_documents(spark):
    paragraph = generate_text("paragraph", 51)
    docs_df = corpus(
        spark,
        [
            (1, f"a\n{paragraph}\nb"),
            (2, f"c\n{paragraph}\nd"),
            (3, paragraph),
            (4, ""),
            (5, None),
        ],
    )
    result_df = drop_repeated_chunks(docs_df)
    assert result_df.columns == docs_df.columns
    assert dict(result_df.select("doc_id", "text").collect()) == {
        1: f"a\n{paragraph}\nb",
        2: "c\nd",
        4: "",
        5: None,
    }
    assert_preserves_extra_columns(result_df)


@given(st.text("aé.! \r\n").map(str.encode))
def test_soft_lines_cover_text_and_split_on_whitespace(text):
    next_start = 0
    for start, stop in soft_line_spans(text, ChunkingConfig(min_bytes=3)):
        assert start == next_start and not text[stop : stop + 1].strip()
        next_start = stop + 1
    assert next_start >= len(text)


@pytest.mark.parametrize("hash_bits", [63, 2])
def test_removes_duplicate_passages_within_line(spark, hash_bits):
    rows = [
        (
            doc_id,
            f"{generate_sentences(doc_id, doc_id)} {generate_sentences('quote', doc_id)} {generate_sentences(-doc_id, 2)}",
        )
        for doc_id in range(1, 8)
    ]
    rows += [
        (8, f"{generate_sentences(8, 1)} {generate_sentences('quote', 4)}"),
        (9, " ".join([generate_sentences("écho", 4)] * 3)),
    ]
    actual = get_deduplicated_texts(spark, rows, hash_bits=hash_bits)
    assert actual == reference_passage_dedup(rows)
    assert (
        actual[2] == dict(rows)[2]
        and actual[8] == generate_sentences(8, 1)
        and actual[9] == generate_sentences("écho", 4)
    )


def test_removes_entire_passage_and_preserves_adjacent_lines(spark):
    passage = lines("edges", 9, 14)
    unique_lines = {doc_id: lines(doc_id, 2, 14) for doc_id in range(1, 9)}
    rows = [
        (doc_id, "\n".join([first, *passage, last]))
        for doc_id, (first, last) in unique_lines.items()
    ]
    rows += [
        (
            doc_id,
            f"{generate_sentences(doc_id, 1)} {generate_sentences('quote', 4)}\nThe end",
        )
        for doc_id in (11, 12)
    ]
    actual = get_deduplicated_texts(spark, rows + EDGE_CASE_ROWS)
    assert all(
        actual[doc_id] == "\n".join(unique_lines[doc_id]) for doc_id in range(2, 9)
    )
    assert actual[12] == generate_sentences(12, 1)
    assert all(
        actual[doc_id] == text
        for doc_id, text in [rows[0], rows[-2], *EDGE_CASE_ROWS[:7]]
    )

    rows = [
        (
            doc_id,
            f"{generate_sentences(doc_id, 1)} {generate_sentences('quote', 4)}\n{generate_sentences(-doc_id, 1)}",
        )
        for doc_id in (1, 2)
    ]
    assert (
        get_deduplicated_texts(spark, rows)[2]
        == f"{generate_sentences(2, 1)}\n{generate_sentences(-2, 1)}"
    )


def test_removes_long_passage_without_sentence_boundaries(spark):
    words = [f"é{index}" for index in range(51)]
    passage = " ".join(words)
    short_passage = " ".join(words[:50])
    rewrapped = passage.replace(" é20", "\r\n é20")
    rows = [
        (1, f"a {passage} b"),
        (2, f"c {passage} d"),
        (3, f"e {short_passage} f"),
        (4, f"g {rewrapped} h"),
    ]
    rows += [
        (5, f"i\r\n  {passage} \r\nj"),
        (6, f"{passage} k"),
        (None, f"l {passage}"),
    ]
    expected = {**dict(rows), 2: "c d", 4: "g\nh", 5: "i\r\nj", 6: "k", None: "l"}
    assert get_deduplicated_texts(spark, rows + rows[:2]) == expected


@pytest.mark.parametrize("hash_bits", [63, 2])
def test_long_passage_removal_matches_word_level_reference(spark, hash_bits):
    rng = random.Random(1)
    source_words = generate_text("source", 900).split()
    rows, seen, expected = [], set(), {}
    for doc_id in range(40):
        words = [f"start{doc_id}"]
        for segment in range(3):
            start = rng.randrange(len(source_words))
            words += source_words[
                start : start + rng.choice([3, 30, 50, 51, 52, 90])
            ] * rng.choice([1, 1, 1, 2, 20])
            words += generate_text((doc_id, segment), rng.randrange(30)).split()
        duplicate_indices = reference_repeated_words(words, seen)
        rows.append((doc_id, " ".join(words)))
        expected[doc_id] = " ".join(
            word for index, word in enumerate(words) if index not in duplicate_indices
        )
    assert (
        get_deduplicated_texts(spark, rows, hash_bits=hash_bits)
        == expected
        != dict(rows)
    )


@pytest.mark.parametrize("crowded_bytes", [None, 3000])
def test_aggregates_only_skewed_anchors_without_changing_output(
    spark, monkeypatch, crowded_bytes
):
    aggregation_calls = []
    original_firsts = long_passages._firsts
    monkeypatch.setattr(
        long_passages,
        "_firsts",
        lambda *args: aggregation_calls.append(args) or original_firsts(*args),
    )
    if crowded_bytes:
        monkeypatch.setattr(long_passages, "CROWDED_BYTES", crowded_bytes)
    common = generate_text("common", 90).split()
    rare = generate_text("rare", 70).split()
    rows, seen, expected = [], set(), {}
    for index, doc_id in enumerate([*range(20), None]):
        words = [
            f"start{index}",
            *common[index:] * (1 + index % 3),
            f"end{index}",
            *rare * (index % 20 == 0),
        ]
        duplicate_indices = reference_repeated_words(words, seen)
        rows.append((doc_id, " ".join(words)))
        expected[doc_id] = " ".join(
            word
            for word_index, word in enumerate(words)
            if word_index not in duplicate_indices
        )
    assert get_deduplicated_texts(spark, rows + rows[:2]) == expected
    assert bool(aggregation_calls) == bool(crowded_bytes)


def test_max_passage_share_preserves_near_duplicates(spark):
    original = generate_sentences("original", 10)
    rows = [
        (1, original),
        (2, f"{original} {generate_sentences(2, 1)}"),
        (3, f"{original} {generate_sentences(3, 20)}"),
    ]
    assert get_deduplicated_texts(spark, rows, max_passage_share=0.6) == {
        **dict(rows),
        3: generate_sentences(3, 20),
    }


def test_shuffles_corpus_once(spark, tmp_path):
    corpus(spark, ROWS).write.parquet(f"{tmp_path}/corpus")
    with plans_of_huge_tables(spark):
        result_df = remove_repeated_chunks(spark.read.parquet(f"{tmp_path}/corpus"))
        result_df.collect()
    final_plan = get_physical_plan(result_df).partition("== Initial Plan ==")[0]
    assert final_plan.count("FileScan parquet [doc_id") == 1


def test_empty_input_returns_empty_output(spark):
    assert remove_repeated_chunks(corpus(spark, [])).isEmpty()
