"""Rule-based quality filters for documents and their hosts. No Python runs on executors.

A host's raw failure rate is noisy when it has few documents, so rates use empirical Bayes shrinkage.
A beta prior is fitted across all hosts, and each host is scored by its posterior mean: small hosts
shrink toward the prior mean, while large hosts stay close to their observed rate.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_size,
    avg,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    flatten,
    get,
    lit,
    lower,
    monotonically_increasing_id,
    nullif,
    octet_length,
    pmod,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    trim,
    var_samp,
    when,
    xxhash64,
)

from rollmatch.operators.joins import lookup_join
from rollmatch.sources.scratch import materialize

SIGNALS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

_WORD = r"[^\x20\x09-\x0D]+"
_SYMBOLS = r"[#*$%&|<>]+"

# Minimum and maximum prior strength, as an equivalent number of documents.
_PRIOR_STRENGTHS = (2.0, 1000.0)


@dataclass(frozen=True)
class HostRules:
    """Quality thresholds. The first two reject a document; any failed rule counts against its host."""

    min_words: int = 50
    max_repeat_percent: int = 50
    max_symbols_per_word: float = 0.1
    max_dup_lines_per_word: float = 0.05
    mean_word_length: tuple[float, float] = (2.0, 15.0)
    max_host_failure_rate: float = 0.5


def apply_host_rules(
    docs: DataFrame, origin: str = "source", rules: HostRules = HostRules()
) -> DataFrame:
    """Return one row per row of `docs`, with its `SIGNALS` and document- and host-level quality flags.

    The column `origin` holds a URL or a host name. The result has `doc_id`, the signals, `base_failed`
    (too short or too repetitive), `kept` (not `base_failed` or `host_rejected`), `host`, `host_documents`,
    `host_failures`, `host_failure_rate` (smoothed) and `host_rejected` (that rate exceeds the threshold).

    A null text has no words and fails. Documents without an origin are not grouped into a host: their host
    statistics are null and only document-level rules apply. Duplicate rows are each counted and returned,
    null ids are preserved, other columns are ignored, and an empty input gives an empty result.
    """
    # Salt the host key with one bucket per shuffle partition to avoid join skew.
    n_salts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salt = pmod(xxhash64(monotonically_increasing_id()), lit(n_salts))
    with_host = docs.select("doc_id", "text", host_name(col(origin)).alias("host"))
    signals = text_signals(with_host, "doc_id", "host").withColumn("salt", salt)
    with_flags = materialize(signals, "signals").withColumns(_failure_conditions(rules))

    groups = with_flags.dropna(subset="host").groupBy("host", "salt")
    counts = groups.agg(
        count("*").alias("documents"), count_if("any_failed").alias("failures")
    )
    host_stats = _with_host_failure_rates(materialize(counts, "host-counts"))
    is_host_rejected = coalesce(
        col("host_failure_rate") > rules.max_host_failure_rate, lit(False)
    )
    return lookup_join(with_flags, host_stats, ["host", "salt"]).select(
        "doc_id",
        *SIGNALS,
        "base_failed",
        (~col("base_failed") & ~is_host_rejected).alias("kept"),
        "host",
        "host_documents",
        "host_failures",
        "host_failure_rate",
        is_host_rejected.alias("host_rejected"),
    )


def host_name(origin: Column) -> Column:
    """Extract the lowercase host, without "www.", from a URL or bare host name; null if there is none."""
    host_pattern = (
        r"^\s*(?:[a-z][a-z0-9+.-]*://|//)?(?:[^/?#@]*@)?(?:www\.)?(\[[^\]]*\]|[^/?#:]*)"
    )
    return nullif(
        trim(regexp_extract(lower(origin.cast("string")), host_pattern, 1)), lit("")
    )


def text_signals(docs: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return `passthrough_cols` and the `SIGNALS` of each row's text, computed without a shuffle.

    `word_chars` counts the code points in words, `n_symbols` the characters in `#*$%&|<>`, `n_dup_lines`
    the non-blank lines that duplicate an earlier line, and `n_repeat_words` the words in any trigram
    that occurs more than once in the text.
    """
    text = coalesce(col("text").cast("string"), lit(""))
    # Keep each array in its own column, or Spark would recompute it for every element inside a lambda.
    words = col("words")
    trigrams = col("triples")
    sorted_trigrams = col("ordered")
    tokenized = docs.select(
        *passthrough_cols,
        regexp_extract_all(text, lit(_WORD), 0).alias("words"),
        F.filter(split(text, "\n"), lambda line: line.rlike(_WORD)).alias("lines"),
        (octet_length(text) - octet_length(regexp_replace(text, _SYMBOLS, ""))).alias(
            "n_symbols"
        ),
    )
    starts = when(size(words) > 3, sequence(lit(0), size(words) - 3))

    def build_trigram(start: Column) -> Column:
        return concat(
            words[start], lit(" "), words[start + 1], lit(" "), words[start + 2]
        )

    with_counts = tokenized.select(
        *passthrough_cols,
        size(words).alias("n_words"),
        F.length(concat_ws("", words)).alias("word_chars"),
        "n_symbols",
        (size("lines") - size(array_distinct("lines"))).alias("n_dup_lines"),
        transform(starts, build_trigram).alias("triples"),
    )
    indexed_trigrams = transform(
        trigrams, lambda trigram, i: struct(trigram.alias("triple"), i.alias("at"))
    )
    has_duplicates = size(array_distinct(trigrams)) < size(trigrams)
    with_sorted = with_counts.withColumn(
        "ordered", when(has_duplicates, sort_array(indexed_trigrams))
    ).drop("triples")

    def equals_neighbor(entry: Column, index: Column) -> Column:
        prev_trigram, next_trigram = (
            get(sorted_trigrams, index + offset)["triple"] for offset in (-1, 1)
        )
        return (entry["triple"] == prev_trigram) | (entry["triple"] == next_trigram)

    duplicates = F.filter(sorted_trigrams, equals_neighbor)
    covered_positions = array_distinct(
        flatten(transform(duplicates["at"], lambda i: sequence(i, i + 2)))
    )
    signals = with_sorted.withColumn(
        "n_repeat_words", coalesce(array_size(covered_positions), lit(0))
    )
    return signals.select(
        *passthrough_cols, *(col(name).cast("long") for name in SIGNALS)
    )


def fit_beta_prior(hosts: DataFrame) -> tuple[float, float]:
    """Estimate alpha and beta from each host's `documents` and `failures` by the method of moments.

    Hosts are weighted equally so that a large one cannot dominate the prior. Sampling variance is
    subtracted. If fewer than two hosts have multiple documents, the prior is uniform.
    """
    rate = col("failures") / col("documents")
    sampling_variance = rate * (1 - rate) / (col("documents") - 1)
    moments = avg(rate), var_samp(rate) - avg(sampling_variance)
    mean, variance = hosts.filter("documents > 1").select(*moments).first()
    if variance is None:
        return 1.0, 1.0
    min_strength, max_strength = _PRIOR_STRENGTHS
    strength = (
        min(max(mean * (1 - mean) / variance - 1, min_strength), max_strength)
        if variance > 0
        else max_strength
    )
    return mean * strength, (1 - mean) * strength


def _failure_conditions(rules: HostRules) -> dict[str, Column]:
    n_words = col("n_words")
    base_failed = (n_words < rules.min_words) | (
        100 * col("n_repeat_words") > rules.max_repeat_percent * n_words
    )
    secondary_failed = (
        (col("n_symbols") > rules.max_symbols_per_word * n_words)
        | (col("n_dup_lines") > rules.max_dup_lines_per_word * n_words)
        | ~col("word_chars").between(
            *(length * n_words for length in rules.mean_word_length)
        )
    )
    return {"base_failed": base_failed, "any_failed": base_failed | secondary_failed}


def _with_host_failure_rates(counts: DataFrame) -> DataFrame:
    """Add host-level totals and the smoothed host failure rate to each salted group."""
    count_cols = ("documents", "failures")
    host_window = Window.partitionBy("host")
    alpha, beta = fit_beta_prior(
        counts.groupBy("host").agg(*(F.sum(name).alias(name) for name in count_cols))
    )
    totals = (
        F.sum(name).over(host_window).alias(f"host_{name}") for name in count_cols
    )
    rate = (col("host_failures") + alpha) / (col("host_documents") + alpha + beta)
    return counts.select("host", "salt", *totals).withColumn("host_failure_rate", rate)
