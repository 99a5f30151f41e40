"""Score document toxicity using fuzzy, context-aware lexicon matching.

Each word that matches the `Lexicon` is a hit. Its evidence is the term's weight, discounted per edit
and adjusted for context: a quoted hit or one after a reporting word counts as a mention, and one near
"you" as directed at someone. Logistic regression converts a document's evidence into a probability.
The lexicon, its false-positive allowlist and the coefficients are learned from labelled documents.
"""

import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, desc, log, when

from rollmatch.llm.arrays import to_list_array, segment_ids, segment_value_counts
from rollmatch.llm.documents import map_text_blocks, with_text_results
from rollmatch.llm.fitting import minimize, sigmoid
from rollmatch.llm.lexicon import MAX_TERM_LENGTH, STEM_WILDCARD, Lexicon
from rollmatch.llm.sampling import sample_labelled_documents
from rollmatch.llm.words import Words, byte_class
from rollmatch.operators.ordering import first_per_key
from rollmatch.sources.scratch import materialize_with_cleanup, scratch_scope

# Cue words for reported speech or discussion of a word, and for direct address, in four languages.
REPORTING_WORDS = frozenset(
    "said says wrote writes called quoted quote word words term slur insult "
    "sagte schrieb nannte zitat wort begriff "
    "dit écrit traité citation mot terme "
    "dijo escribió llamó cita palabra término".split()
)
SECOND_PERSON_WORDS = frozenset(
    "you your yours yourself du dich dir dein euch tu toi vous votre tú eres usted vosotros".split()
)

_WORD_BYTES = byte_class(rb"[0-9a-z\x01\x80-\xFF]")
# Non-ASCII symbols, symbols that mask a letter (as in "id*ot"), and single quotes that are not apostrophes.
_UNICODE_SYMBOL = re.compile(
    "[\xa0-\xbf\U00002000-\U0000206f\U00003000-\U00003011\U0001f000-\U0001faff]"
)
_UNICODE_QUOTES = "«»“”„「」"
_OBFUSCATION_CHAR = re.compile(rb"[*@$!](?<=[a-z].)(?=[a-z])")
_SINGLE_QUOTE = re.compile(rb"'(?:(?<![0-9a-z\x80-\xFF]')|(?![0-9a-z\x80-\xFF]))")
_QUOTATION = re.compile(rb'"[^"\n]*"')

_STEM_LENGTHS = (5, 7)

# During mining, a document counts fully towards a term that occurs at least once per this many words.
_FULL_DENSITY_WORDS = 400

# Each distinct word in a block is looked up in the trie once, so larger blocks save more lookups.
_BLOCK_BYTES = 8 * 2**20

_HIT_SCHEMA = "struct<position: long, word: string, term: string, edits: long, mentioned: boolean, evidence: double>"


@dataclass(frozen=True)
class ContextConfig:
    """Context window size (words on each side of a hit), evidence multipliers and cue words."""

    window_words: int = 4
    per_edit: float = 0.6
    mentioned: float = 0.1
    addressed: float = 1.5
    reporting_words: frozenset[str] = REPORTING_WORDS
    addressing_words: frozenset[str] = SECOND_PERSON_WORDS


@dataclass(frozen=True)
class MiningConfig:
    """Training size limits and thresholds for adding a word or stem to the lexicon.

    A term must be at least `min_lift` times as frequent in toxic documents as in clean ones, with a
    log-likelihood ratio of at least `min_significance`.
    """

    max_rows: int = 30_000
    max_terms: int = 2_000
    max_harmless: int = 50_000
    min_lift: float = 12.0
    min_significance: float = 6.0


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon with weights up to 1, a false-positive allowlist (`harmless`), and regression coefficients.

    `curve` holds the intercept and the coefficients for log1p of a text's total evidence, evidence per
    hundred words, and maximum evidence in a window. The defaults suit a hand-curated lexicon.
    """

    lexicon: Lexicon
    harmless: frozenset[str] = frozenset()
    context: ContextConfig = ContextConfig()
    curve: tuple[float, ...] = (-3.5, 2.5, 4.0, 2.5)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.3
) -> DataFrame:
    """Add `score` (0 to 1), `predicted` (1 if score >= `threshold`, else 0) and `hits` columns.

    Each hit has the zero-based word `position`, the `word`, the best-matching `term`, the number of `edits`,
    whether it is only `mentioned`, and its `evidence`. Ties between terms are broken alphabetically. A null
    or empty text scores like any text with no hits. Rows are scored independently on their full text,
    so duplicates are preserved and empty input gives empty output. Existing columns with these three
    names are overwritten; all others pass through.
    """

    def score_texts(texts: list[bytes]) -> tuple:
        features, hits = _extract_features_and_hits(texts, model)
        return sigmoid(features @ model.curve), hits

    scored_df = with_text_results(
        docs, score_texts, f"score double, hits array<{_HIT_SCHEMA}>", _BLOCK_BYTES
    )
    return scored_df.withColumn("predicted", (col("score") >= threshold).cast("int"))


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    known_terms: Mapping[str, float] | None = None,
    mining: MiningConfig = MiningConfig(),
    context: ContextConfig = ContextConfig(),
) -> ToxicityModel:
    """Fit a model to `labels` (doc_id, toxic 0 or 1) on a sample of at most `mining.max_rows` documents.

    `known_terms` are added to the lexicon unchanged. Label rows containing nulls are ignored. Exact and most
    near duplicates are removed so that rare words in a heavily duplicated text do not appear toxic. Unless
    both classes are present, no terms are mined and the default coefficients are used.
    """
    spark = docs.sparkSession
    labelled_df = sample_labelled_documents(
        docs, labels.select("doc_id", col("toxic").cast("boolean")), mining.max_rows
    )
    with scratch_scope(spark):
        sample_df = materialize_with_cleanup(
            spark, lambda: _deduplicate_by_minhash(labelled_df), "sample"
        )
        n_toxic, n_clean = sample_df.select(
            count_if("label"), count_if(~col("label"))
        ).first()
        if not n_toxic or not n_clean:
            return ToxicityModel(Lexicon(known_terms or {}), context=context)
        doc_freqs = materialize_with_cleanup(
            spark, lambda: _count_document_frequencies(sample_df), "term-presence"
        )
        lexicon = Lexicon(
            {**_mine_terms(doc_freqs, n_toxic, n_clean, mining), **(known_terms or {})}
        )
        model = ToxicityModel(
            lexicon,
            _find_false_positive_words(doc_freqs, lexicon, mining.max_harmless),
            context,
        )
        return replace(
            model, curve=_fit_logistic_regression(sample_df, model, mining.max_rows)
        )


def _words(texts: list[bytes]) -> Words:
    """Split texts into lowercase words, normalizing quotes and replacing masked letters with a placeholder."""

    def normalize(text: bytes) -> bytes:
        if not text.isascii():
            lowercased = text.decode(errors="replace").lower()
            text = _UNICODE_SYMBOL.sub(
                lambda match: '"' if match[0] in _UNICODE_QUOTES else " ", lowercased
            ).encode()
        return _SINGLE_QUOTE.sub(b'"', _OBFUSCATION_CHAR.sub(b"\x01", text.lower()))

    return Words([normalize(text) for text in texts], _WORD_BYTES)


def _build_vocabulary(words: Words) -> tuple[pa.Array, np.ndarray]:
    """Return the distinct words and the vocabulary index of each word occurrence."""
    encoded = words.strings().dictionary_encode()
    return encoded.dictionary.cast(pa.string()), encoded.indices.to_numpy()


def _extract_features_and_hits(
    texts: list[bytes], model: ToxicityModel
) -> tuple[np.ndarray, pa.Array]:
    """Return the regression features and lexicon hits for each text."""
    words, context = _words(texts), model.context
    vocabulary, word_ids = _build_vocabulary(words)

    def build_vocabulary_mask(word_set: frozenset[str]) -> np.ndarray:
        return pc.is_in(vocabulary, pa.array(word_set, pa.string())).to_numpy(
            zero_copy_only=False
        )

    candidate_ids, term_ids, edits = model.lexicon.matches(
        vocabulary.to_numpy(zero_copy_only=False)
    )
    weights = model.lexicon.weights[term_ids] * context.per_edit**edits
    match_order = np.lexsort((term_ids, -weights))
    matched_ids, first_indices = np.unique(
        candidate_ids[match_order], return_index=True
    )
    best_match = np.full(len(vocabulary), -1)
    best_match[matched_ids] = match_order[first_indices]
    best_match[build_vocabulary_mask(model.harmless)] = -1

    hit_indices = np.flatnonzero((best_match >= 0)[word_ids])
    match_ids = best_match[word_ids[hit_indices]]
    text_ids = np.searchsorted(words.bounds, hit_indices, "right") - 1
    window_start = np.maximum(
        hit_indices - context.window_words, words.bounds[text_ids]
    )
    window_stop = np.minimum(
        hit_indices + context.window_words + 1, words.bounds[text_ids + 1]
    )

    def has_cue(
        cues: frozenset[str], start: np.ndarray, stop: np.ndarray
    ) -> np.ndarray:
        cue_indices = np.flatnonzero(build_vocabulary_mask(cues)[word_ids])
        return np.searchsorted(cue_indices, start) < np.searchsorted(cue_indices, stop)

    quote_offsets = [
        offset
        for quotation in _QUOTATION.finditer(words.data)
        for offset in quotation.span()
    ]
    is_quoted = (
        np.searchsorted(quote_offsets, words.starts[hit_indices], "right") % 2 == 1
    )
    is_addressed = has_cue(context.addressing_words, window_start, window_stop)
    is_mention = is_quoted | (
        has_cue(context.reporting_words, window_start, hit_indices) & ~is_addressed
    )
    evidence = weights[match_ids] * np.select(
        [is_mention, is_addressed], [context.mentioned, context.addressed], 1
    )

    total = np.bincount(text_ids, evidence, len(texts))
    window_max = np.zeros(len(texts))
    window_bounds = np.searchsorted(
        hit_indices, np.stack([window_start, window_stop], axis=1).ravel()
    )
    np.maximum.at(
        window_max,
        text_ids,
        np.add.reduceat(np.append(evidence, 0), window_bounds)[::2],
    )
    features = np.log1p(
        np.column_stack([total, 100 * total / (words.counts + 100), window_max])
    )
    hits = {
        "position": hit_indices - words.bounds[text_ids],
        "word": pc.replace_substring(
            vocabulary.take(word_ids[hit_indices]), "\x01", "*"
        ),
        "term": pa.array(model.lexicon.terms, pa.string()).take(term_ids[match_ids]),
        "edits": edits[match_ids],
        "mentioned": is_mention,
        "evidence": evidence,
    }
    hits_by_text = to_list_array(
        pa.record_batch(hits).to_struct_array(),
        np.searchsorted(hit_indices, words.bounds),
    )
    return np.column_stack([np.ones(len(texts)), features]), hits_by_text


def _deduplicate_by_minhash(sample_df: DataFrame) -> DataFrame:
    """Deduplicate texts by label and minimum shingle hash."""

    def compute_minhashes(texts: list[bytes]) -> list:
        hashes, offsets = Words(texts).shingles(3)
        return [
            [
                text_hashes.min(initial=2**63 - 1)
                for text_hashes in np.split(hashes, offsets[1:-1])
            ]
        ]

    hashed_df = with_text_results(sample_df, compute_minhashes, "family long")
    return first_per_key(hashed_df, ["family", "label"], ["rank", "text"])


def _count_document_frequencies(sample_df: DataFrame) -> DataFrame:
    """Compute the `toxic` and `clean` document frequencies of each word and stem.

    Long documents contain many rare words by chance, so terms with a low density get a fractional count.
    """

    def count_terms(texts: list[bytes], batch: pa.RecordBatch) -> Iterator[tuple]:
        words = _words(texts)
        is_toxic = batch["label"].to_numpy(zero_copy_only=False)
        vocabulary, word_ids = _build_vocabulary(words)
        for stem_length in (None, *_STEM_LENGTHS):
            encoded = pc.utf8_slice_codeunits(
                vocabulary, 0, stem_length
            ).dictionary_encode()
            term_ids, counts, offsets = segment_value_counts(
                encoded.indices.to_numpy()[word_ids], words.bounds
            )
            text_ids, terms = segment_ids(np.diff(offsets)), encoded.dictionary
            weights = np.minimum(
                counts * _FULL_DENSITY_WORDS / words.counts[text_ids], 1
            )
            sums = [
                np.bincount(term_ids, weights * mask[text_ids], len(terms))
                for mask in (is_toxic, ~is_toxic)
            ]
            term_lengths = pc.utf8_length(terms).to_numpy()
            is_valid = (
                term_lengths == stem_length
                if stem_length
                else term_lengths <= MAX_TERM_LENGTH
            )
            patterns = pc.binary_join_element_wise(
                terms.filter(is_valid), STEM_WILDCARD if stem_length else "", ""
            )
            yield patterns, sums[0][is_valid], sums[1][is_valid]

    schema = "term string, toxic float, clean float"
    counts_df = map_text_blocks(
        sample_df.select("text", "label"), count_terms, schema, _BLOCK_BYTES
    )
    totals = (F.sum(label).cast("float").alias(label) for label in ("toxic", "clean"))
    return counts_df.groupBy("term").agg(*totals)


def _mine_terms(
    doc_freqs: DataFrame, n_toxic: int, n_clean: int, mining: MiningConfig
) -> dict[str, float]:
    """Return terms that indicate toxicity, weighted by the smoothed fraction of their documents that are toxic.

    Stems dominated by a single word, as "worth" might be by "worthless", are excluded.
    """
    toxic, clean = col("toxic"), col("clean")

    def log_likelihood_term(observed: Column, n_docs: int) -> Column:
        expected = (toxic + clean) * n_docs / (n_toxic + n_clean)
        return when(observed > 0, observed * log(observed / expected)).otherwise(0)

    significance = log_likelihood_term(toxic, n_toxic) + log_likelihood_term(
        clean, n_clean
    )
    high_lift_df = doc_freqs.filter(
        toxic / n_toxic >= mining.min_lift * clean / n_clean
    )
    ranked_df = high_lift_df.filter(significance >= mining.min_significance).orderBy(
        significance.desc(), "term"
    )
    terms = ranked_df.limit(mining.max_terms).collect()
    words = sorted(
        (row.toxic, row.term) for row in terms if not row.term.endswith(STEM_WILDCARD)
    )
    max_count_by_stem = {
        word[:length] + STEM_WILDCARD: count
        for count, word in words
        for length in _STEM_LENGTHS
    }
    return {
        row.term: row.toxic / (row.toxic + row.clean + 2)
        for row in terms
        if row.toxic > 1.5 * max_count_by_stem.get(row.term, 0)
    }


def _find_false_positive_words(
    doc_freqs: DataFrame, lexicon: Lexicon, limit: int
) -> frozenset[str]:
    """Return the most frequent clean words that match a term without being one, e.g. "crash" for "trash"."""

    def match_lexicon(words: list[bytes]) -> list:
        return [
            np.isin(
                np.arange(len(words)),
                lexicon.matches([word.decode() for word in words])[0],
            )
        ]

    clean_words_df = doc_freqs.filter(~col("term").endswith(STEM_WILDCARD)).filter(
        "clean > toxic"
    )
    flagged_df = with_text_results(
        clean_words_df.withColumnRenamed("term", "text"),
        match_lexicon,
        "matches boolean",
    )
    top_matches_df = (
        flagged_df.filter("matches").orderBy(desc("clean"), "text").limit(limit)
    )
    return frozenset(row.text for row in top_matches_df.collect()) - set(lexicon.terms)


def _fit_logistic_regression(
    sample_df: DataFrame, model: ToxicityModel, max_rows: int
) -> tuple[float, ...]:
    """Fit a logistic regression with L2 regularization towards the model's current coefficients."""

    def extract_features(texts: list[bytes]) -> list:
        return [_extract_features_and_hits(texts, model)[0].tolist()]

    features_df = with_text_results(
        sample_df, extract_features, "measures array<double>", _BLOCK_BYTES
    ).drop("text")
    table = features_df.orderBy("rank", "label", "measures").limit(max_rows).toArrow()
    prior = np.array(model.curve)
    features = np.array(table["measures"].to_pylist())
    labels = table["label"].to_numpy()

    def objective(coefficients: np.ndarray) -> tuple[float, np.ndarray]:
        logits = features @ coefficients
        delta = coefficients - prior
        loss = (np.logaddexp(0, logits) - labels * logits).sum() + delta @ delta / 2
        return loss, features.T @ (sigmoid(logits) - labels) + delta

    return tuple(minimize(objective, prior).tolist())
