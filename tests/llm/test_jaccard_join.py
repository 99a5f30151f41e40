"""Tests for the filtered Jaccard similarity join against a brute-force all-pairs reference."""

import random
from collections import Counter
from itertools import combinations

import pytest

from rollmatch.llm import jaccard_join
from rollmatch.llm.jaccard_join import (
    SimilarityConfig,
    count_links,
    drop_near_duplicates,
    find_near_duplicate_groups,
    similar_pairs,
)
from tests.helpers import to_multiset, plans_of_huge_tables
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_preserves_extra_columns,
    corpus,
    generate_text,
)


def generate_near_duplicate_rows() -> list[tuple]:
    """Generate near-duplicate clusters by substituting, inserting or deleting words in earlier texts."""
    rng, texts = random.Random(4), []
    for cluster_id in range(12):
        variants = [
            f"all rights reserved by us {generate_text(cluster_id, 2 + 9 * cluster_id)}".split()
        ]
        for _ in range(20):
            words = list(rng.choice(variants))
            position = rng.randrange(len(words))
            words[position : position + rng.randint(0, 1)] = rng.choices(
                ["x", "y"], k=rng.randint(0, 2)
            )
            variants.append(words)
        texts += map(" ".join, variants)
    rng.shuffle(texts)
    return [
        *enumerate(texts),
        (500, "ONE\n"),
        (501, ""),
        (None, texts[0] + " z"),
        *EDGE_CASE_ROWS,
    ]


def shingle_set(text: str | None, size: int) -> frozenset:
    words = (text or "").encode().lower().split()
    return frozenset(
        tuple(words[i : i + size])
        for i in range(max(len(words) - size + 1, min(len(words), 1)))
    )


def reference_similar_pairs(
    texts: set, similarity: SimilarityConfig
) -> dict[frozenset, tuple[int, int]]:
    shingles = {text: shingle_set(text, similarity.shingle_words) for text in texts}
    pairs = {}
    for left, right in combinations(texts, 2):
        intersection = len(shingles[left] & shingles[right])
        union = len(shingles[left]) + len(shingles[right]) - intersection
        if intersection and 100 * intersection >= similarity.percent * union:
            pairs[frozenset((left, right))] = intersection, union
    return pairs


def get_min_doc_id(rows: list[tuple], texts: set) -> int | None:
    return min(
        (doc_id for doc_id, text in rows if text in texts and doc_id is not None),
        default=None,
    )


@pytest.mark.parametrize(
    "similarity", [SimilarityConfig(4, 85), SimilarityConfig(2, 60, orders=1)]
)
def test_groups_are_connected_components_of_similar_pairs(spark, similarity):
    rows = generate_near_duplicate_rows()
    groups = {text: {text} for _, text in rows}
    for left, right in reference_similar_pairs(set(groups), similarity):
        groups |= dict.fromkeys(merged := groups[left] | groups[right], merged)
    expected = Counter(
        (
            (
                doc_id,
                size,
                get_min_doc_id(rows, groups[text]),
                get_min_doc_id(rows, {text}),
            )
            if size
            else (doc_id, 0, doc_id, doc_id)
        )
        for doc_id, text in rows
        for size in [len(shingle_set(text, similarity.shingle_words))]
    )
    assert (
        to_multiset(find_near_duplicate_groups(corpus(spark, rows), similarity))
        == expected
    )


def test_similar_pairs_match_reference_with_tiled_join(spark):
    rows = generate_near_duplicate_rows()
    expected_pairs = reference_similar_pairs(
        {text for _, text in rows}, SimilarityConfig()
    )
    assert any(
        5 * intersection == 4 * union for intersection, union in expected_pairs.values()
    )
    with plans_of_huge_tables(spark):
        pairs = similar_pairs(corpus(spark, rows)).collect()
    actual = Counter(
        (frozenset((row.doc_id, row.other_id)), row.intersection, row.union)
        for row in pairs
    )
    assert actual == Counter(
        (frozenset(get_min_doc_id(rows, {text}) for text in texts), *sizes)
        for texts, sizes in expected_pairs.items()
    )


def test_counts_exact_and_near_duplicates_per_row(spark):
    rows = generate_near_duplicate_rows()
    expected_pairs = reference_similar_pairs(
        {text for _, text in rows}, SimilarityConfig()
    )

    def count_duplicates(text: str | None) -> int:
        num_matches = sum(
            other == text or frozenset((text, other)) in expected_pairs
            for _, other in rows
        )
        return (
            num_matches - 1
            if shingle_set(text, SimilarityConfig().shingle_words)
            else 0
        )

    assert to_multiset(count_links(corpus(spark, rows))) == Counter(
        (doc_id, count_duplicates(text)) for doc_id, text in rows
    )


def test_deduplicates_large_cluster_to_one_row_with_bounded_comparisons(
    spark, monkeypatch
):
    candidate_counts = []
    original_verify = jaccard_join._verify

    def verify_spy(pairs, *args):
        candidate_counts.append(pairs.count())
        return original_verify(pairs, *args)

    monkeypatch.setattr(jaccard_join, "_verify", verify_spy)
    words = generate_text("crowd", 150).split()
    cluster = [
        (i, " ".join([*words[: i % 150], f"w{i}", *words[i % 150 :]]))
        for i in range(1200)
    ]
    other_rows = [
        (2000, " ".join(words[:75])),
        (2001, " ".join(words[75:])),
        (2002, None),
        (2003, None),
    ]
    deduplicated = drop_near_duplicates(
        corpus(spark, [*cluster, cluster[0], (None, cluster[0][1]), *other_rows])
    )
    assert to_multiset(deduplicated.select("doc_id", "text")) == Counter(
        [cluster[0], *other_rows]
    )
    assert sum(candidate_counts) < 10 * len(cluster)
    assert_preserves_extra_columns(deduplicated)


def test_empty_input_returns_empty_result(spark):
    assert find_near_duplicate_groups(corpus(spark, [])).isEmpty()
    assert count_links(corpus(spark, [])).isEmpty()
