"""Tests for the prefix-filtered decontamination join against a brute-force sliding-window reference."""

import random
import re

import pytest

from rollmatch.llm import decontamination
from rollmatch.llm.decontamination import (
    ContaminationRule,
    drop_contaminated,
    find_contamination,
)
from rollmatch.sources.tables import create_small_dataframe
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_preserves_extra_columns,
    corpus,
    generate_text,
)

QUESTION = generate_text("question", 40)
BENCHMARK_ITEMS = [
    (1, QUESTION),
    (1, QUESTION),
    (10, f"So: {QUESTION}"),
    (2, "Short Item"),
    (3, "東京\xa0😀"),
    (4, None),
]
BENCHMARK_ITEMS += [(5, "?!"), (None, generate_text("unnamed", 6)), (6, "p q " * 10)]


def benchmark(spark, items: list[tuple]):
    return create_small_dataframe(spark, items, "item_id long, text string")


def reference_findings(
    rows: list[tuple], items: list[tuple], rule: ContaminationRule
) -> list[tuple]:
    def tokenize(text: str | None) -> list[bytes]:
        return re.findall(
            rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
        )

    def is_match(item_window: list, doc_window: list) -> bool:
        if rule.containment_percent == 100 and not rule.max_shift:
            return item_window == doc_window
        size = min(rule.shingle_words, len(item_window))
        item_shingles, doc_shingles = (
            [seq[i : i + size] for i in range(len(seq) - size + 1)]
            for seq in (item_window, doc_window)
        )
        nearby = (
            doc_shingles[max(i - rule.max_shift, 0) : i + rule.max_shift + 1]
            for i in range(len(item_shingles))
        )
        return 100 * sum(
            map(list.__contains__, nearby, item_shingles)
        ) >= rule.containment_percent * len(item_shingles)

    item_windows = [
        (item_id, words[i : i + rule.window_words])
        for item_id, words in ((item_id, tokenize(text)) for item_id, text in items)
        for i in range(max(len(words) - rule.window_words + 1, min(len(words), 1)))
    ]
    findings = []
    sizes = {len(item_window) for _, item_window in item_windows}
    for doc_id, words in ((doc_id, tokenize(text)) for doc_id, text in rows):
        hits, item_ids = set(), set()
        doc_windows = {
            size: [words[i : i + size] for i in range(len(words) - size + 1)]
            for size in sizes
        }
        for item_id, item_window in item_windows:
            for start, doc_window in enumerate(doc_windows[len(item_window)]):
                if is_match(item_window, doc_window):
                    hits |= set(range(start, start + len(item_window)))
                    item_ids |= {item_id} - {None}
        findings.append(
            (
                doc_id,
                len(words),
                sorted(hits),
                sorted(item_ids),
                bool(hits) and 20 * len(hits) >= len(words),
            )
        )
    return sorted(findings, key=repr)


def assert_findings_match_reference(
    spark, rows: list[tuple], items: list[tuple], rule: ContaminationRule
) -> None:
    findings = []
    for row in find_contamination(
        corpus(spark, rows), benchmark(spark, items), rule
    ).collect():
        hits = [
            position for span in row.spans for position in range(span.start, span.stop)
        ]
        assert row.n_hit == len(hits)
        findings.append((row.doc_id, row.n_words, hits, row.item_ids, row.contaminated))
    assert sorted(findings, key=repr) == reference_findings(rows, items, rule)
    assert {finding[-1] for finding in findings} == {True, False}


def test_matches_reference_for_verbatim_passages_short_items_and_edge_cases(spark):
    words = QUESTION.split()
    rows = [
        (1, QUESTION.upper().replace(" ", ", ")),
        (2, f"{generate_text(2, 247)} {' '.join(words[5:18])}"),
        (3, f"{' '.join(words[5:18])} {generate_text(3, 248)}"),
        (4, " ".join(words[5:17])),
        (
            5,
            f"short-item {generate_text(5, 9)} SHORT item short {generate_text('unnamed', 6)}",
        ),
        (6, "q p " * 7),
        (7, "p q " * 6),
        (None, QUESTION),
        (None, QUESTION),
        *EDGE_CASE_ROWS,
    ]
    assert_findings_match_reference(spark, rows, BENCHMARK_ITEMS, ContaminationRule())


@pytest.mark.parametrize(
    "rule", [ContaminationRule(6, 2, 80, 1), ContaminationRule(7, 3, 60, 7)]
)
def test_partial_containment_matches_reference_with_saturated_filter(
    spark, monkeypatch, rule
):
    monkeypatch.setattr(decontamination, "_MOST_CELLS", 1)
    rng = random.Random(3)
    rows = [
        (doc_id, " ".join(rng.choices("abcd", k=doc_id % 30))) for doc_id in range(150)
    ]
    items = [
        (item_id, " ".join(rng.choices("abcd", k=4 + item_id))) for item_id in range(9)
    ]
    assert_findings_match_reference(spark, rows, items, rule)


def test_drop_contaminated_preserves_clean_rows_and_extra_columns(spark):
    docs = corpus(
        spark, [(1, QUESTION), (1, "fine"), (1, "fine"), (None, QUESTION), (None, None)]
    )
    clean_docs = drop_contaminated(docs, benchmark(spark, BENCHMARK_ITEMS))
    assert sorted(row.text or "" for row in clean_docs.collect()) == [
        "",
        "fine",
        "fine",
    ]
    assert_preserves_extra_columns(clean_docs)


def test_handles_empty_corpus_and_empty_benchmark(spark):
    assert find_contamination(
        corpus(spark, []), benchmark(spark, BENCHMARK_ITEMS)
    ).isEmpty()
    findings = find_contamination(corpus(spark, [(1, QUESTION)]), benchmark(spark, []))
    assert findings.collect() == [(1, 40, 0, [], [], False)]
