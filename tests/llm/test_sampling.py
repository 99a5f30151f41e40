"""Bounded sampling of model training data."""

from rollmatch.llm.sampling import SampleBounds, collect_sample
from tests.llm.corpora import EDGE_CASE_ROWS, corpus, generate_text

ROWS = [
    (doc_id, generate_text(doc_id, 20 + doc_id), doc_id % 3) for doc_id in range(200)
]


def collect_sample_rows(
    spark, rows: list[tuple], bounds: SampleBounds
) -> list[tuple[bytes, int]]:
    docs_df = corpus(spark, rows, "grade int")
    return list(
        zip(*collect_sample(docs_df, docs_df.select("doc_id", "grade"), bounds))
    )


def test_max_bytes_keeps_longest_sample_prefix_that_fits(spark):
    full_sample = collect_sample_rows(spark, ROWS, SampleBounds())
    assert sorted(full_sample) == sorted(
        (text.encode(), grade) for _, text, grade in ROWS
    )

    capped_sample = collect_sample_rows(
        spark, ROWS[::-1], SampleBounds(max_bytes=20_000)
    )
    sizes = [len(text) for text, _ in full_sample[: len(capped_sample) + 1]]
    assert capped_sample == full_sample[: len(capped_sample)]
    assert sum(sizes[:-1]) <= 20_000 < sum(sizes)


def test_deduplicates_and_skips_null_ids_and_empty_or_oversized_texts(spark):
    valid_texts = {
        text.encode()
        for doc_id, text in EDGE_CASE_ROWS
        if doc_id and text and len(text) < 5_000
    }
    sample = collect_sample_rows(
        spark, [(*row, 1) for row in EDGE_CASE_ROWS], SampleBounds(max_bytes=20_000)
    )
    assert sorted(text for text, _ in sample) == sorted(valid_texts)
    assert collect_sample_rows(spark, [], SampleBounds()) == []
