"""Tests for text quality signals and host-level filtering."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit

from rollmatch.llm.host_rules import (
    SIGNALS,
    fit_beta_prior,
    host_name,
    apply_host_rules,
    text_signals,
)
from rollmatch.sources.tables import create_small_dataframe
from tests.helpers import to_multiset, evaluate, get_physical_plan
from tests.llm.corpora import EDGE_CASE_ROWS, corpus, generate_text


def reference_signals(text: str | None) -> tuple:
    text, word_pattern = text or "", r"[^\x20\x09-\x0D]+"
    words = re.findall(word_pattern, text)
    nonblank_lines = [
        line for line in text.split("\n") if re.search(word_pattern, line)
    ]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    num_symbols = len(re.findall(r"[#*$%&|<>]", text))
    failed = len(words) < 50 or 2 * len(repeated_positions) > len(words)
    return (
        len(words),
        len("".join(words)),
        num_symbols,
        len(nonblank_lines) - len(set(nonblank_lines)),
        len(repeated_positions),
        failed,
    )


def test_signals_match_reference(spark):
    rng = random.Random(1)
    fragments = ["a ", "b ", "A ", "a\n", "\n", " \n", "\r\n", "#<", "é😀 "]
    rows = [
        (doc_id, "".join(rng.choices(fragments, k=doc_id % 90)))
        for doc_id in range(300)
    ]
    half_repeated = (
        f"{generate_text(1, 15)} {generate_text(2, 30)} {generate_text(1, 15)}"
    )
    rows += [
        (301, half_repeated),
        (302, generate_text(3, 49)),
        (303, generate_text(3, 50)),
        (304, "a a a a"),
        *EDGE_CASE_ROWS,
    ]
    docs = corpus(spark, rows).withColumn("source", lit(None).cast("string"))
    result = apply_host_rules(docs)
    expected = Counter((doc_id, *reference_signals(text)) for doc_id, text in rows)
    assert to_multiset(result.select("doc_id", *SIGNALS, "base_failed")) == expected
    assert result.filter(
        "kept = base_failed OR host_failure_rate IS NOT NULL"
    ).isEmpty()
    assert "Python" not in get_physical_plan(text_signals(docs))


def test_smoothed_failure_rate_rejects_large_failing_host_but_not_small_one(spark):
    counts_by_host = {f"ok{host}.test": (host % 4, 20) for host in range(30)}
    counts_by_host |= {"spam.test": (90, 100), "tiny.test": (2, 3)}
    rows = [
        (
            page,
            "too short" if page < num_failures else generate_text((host, page), 60),
            f"https://www.{host}/{page}",
        )
        for host, (num_failures, num_pages) in counts_by_host.items()
        for page in range(num_pages)
    ]
    result = apply_host_rules(corpus(spark, rows, "url string"), origin="url").collect()
    assert len(result) == len(rows)
    assert {
        row.host: (row.host_failures, row.host_documents) for row in result
    } == counts_by_host
    assert all(
        row.kept == (not row.base_failed and row.host != "spam.test") for row in result
    )
    rates = {row.host: row.host_failure_rate for row in result}
    assert 0 < rates["ok0.test"] < rates["tiny.test"] < 0.5 < rates["spam.test"] < 0.9


def test_beta_prior_recovers_host_failure_rate_distribution(spark):
    rng = random.Random(2)
    host_sizes = [rng.randint(1, 30) for _ in range(8000)]
    host_counts = [
        (size, rng.binomialvariate(size, rng.betavariate(2, 8))) for size in host_sizes
    ]
    df = create_small_dataframe(
        spark, [*host_counts, (10**9, 10**9)], "documents long, failures long"
    )
    assert fit_beta_prior(df) == pytest.approx((2, 8), rel=0.12)


def test_extracts_normalized_host_names(spark):
    origins = [
        "HTTPS://me@WWW.Site.test:80/a?b",
        "site.test/x",
        " src3 ",
        "http://[::1]/",
        "",
        None,
    ]
    expected = ["site.test", "site.test", "src3", "[::1]", None, None]
    assert evaluate(spark, lambda origin: host_name(col(origin)), origins) == expected


def test_empty_input_returns_empty_result(spark):
    assert apply_host_rules(corpus(spark, [], "source string")).isEmpty()
