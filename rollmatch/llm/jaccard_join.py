"""Exact Jaccard self-join on word shingles, using prefix filtering under multiple global orderings.

Under any global ordering of shingles, two similar sets share a shingle in their prefixes. A pair that
shares one by chance rarely does so under another ordering, so a candidate must pass every prefix filter
before its sets are compared (Rong et al., "Efficient and Scalable Processing of String Similarity Join",
2013). Each ordering puts rarer shingles first and permutes those of similar frequency differently.

1. Deduplicate identical texts.
2. Filter out texts that provably have too many unique shingles to match any other text.
3. Count and sort the shingles of the remaining texts.
4. Join on the first ordering's prefixes, applying size and positional filters.
5. Filter the candidates on the other orderings' prefixes, then verify the rest on their full sets.

Grouping does not require every similar pair. Each text is first compared with a few hubs, which connects
a cluster of near-duplicates in linear time. Step 4 then pairs only texts that are not yet connected.

Shingles are compared by 58-bit hashes; the collision probability for two 1,000-word texts is 1 in 10^11.
"""

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_intersect,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    first,
    floor,
    least,
    lit,
    log,
    log2,
    monotonically_increasing_id,
    posexplode,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    transform,
    xxhash64,
    zip_with,
)

from rollmatch.llm.arrays import to_list_array, select, segment_value_counts
from rollmatch.llm.documents import document_key, id_order, with_text_results
from rollmatch.llm.words import Words
from rollmatch.operators.graph import with_connected_component
from rollmatch.operators.joins import (
    compute_join_stats,
    count_rows_per_key,
    lookup_join,
    prefilter_by_keys,
    tiled_join,
)
from rollmatch.sources.scratch import (
    ScratchTable,
    materialize_with_cleanup,
    materialize,
)

# A token packs a shingle's frequency class above its hash bits, so tokens sort rarest first.
_HASH_BITS = 58


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity settings. Two texts are linked if their Jaccard similarity is at least `percent` percent.

    Words are split on ASCII whitespace, with A-Z lowercased. A text's shingle set holds its distinct
    n-grams of `shingle_words` words, or a single shingle of all its words if it has fewer. `orders` is the
    number of global orderings and affects only performance.
    """

    shingle_words: int = 5
    percent: int = 80
    orders: int = 3

    def __post_init__(self) -> None:
        if not 0 < self.percent <= 100 or min(self.shingle_words, self.orders) < 1:
            raise ValueError(
                f"counts must be positive and the percentage at most 100: {self}"
            )

    def least_overlap(self) -> Column:
        """Return the minimum overlap a set of `size` shingles needs to meet the similarity threshold."""
        return expr(f"int((size * {self.percent} + 99) div 100)")


def find_near_duplicate_groups(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and `representative_id` for each row of `docs`.

    `component_id` is the smallest id in the connected component, and `representative_id` is the smallest
    id with identical text. A null text or one without words has no shingles and no links, so both are its
    own id. Rows with a null id still connect other rows, and a group whose ids are all null gets null.
    Duplicate rows are preserved, different texts with the same id are evaluated separately, other columns
    are ignored, and empty input gives empty output.
    """
    return _assign_duplicate_groups(docs, similarity).select(
        "document.doc_id",
        col("size").alias("n_shingles"),
        col("leader.doc_id").alias("component_id"),
        col("representative.doc_id").alias("representative_id"),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the smallest id in each `find_near_duplicate_groups` group, with all its columns.

    Rows with the same id and text are deduplicated. Texts without words have no links, so they are kept.
    """
    duplicate_keys = (
        _assign_duplicate_groups(docs, similarity)
        .filter("document != leader")
        .select("document")
        .distinct()
    )
    keyed_docs = docs.select(document_key().alias("document"), struct("*").alias("row"))
    return (
        keyed_docs.dropDuplicates(["document"])
        .join(duplicate_keys, "document", "left_anti")
        .select("row.*")
    )


def similar_pairs(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each similar pair of distinct texts once.

    Texts are identified by their `representative_id` from `find_near_duplicate_groups`. The columns are
    `doc_id` and `other_id`, their exact-copy counts `copies` and `other_copies`, and the `intersection` and
    `union` sizes of their shingle sets. A cluster of n near-duplicates produces about n^2 / 2 pairs.
    """

    def build_pairs() -> DataFrame:
        texts, sets = _prepare_shingle_sets(docs, similarity)
        representatives = texts.select("text_id", "document.doc_id", "copies")
        return (
            _find_similar_pairs(sets, similarity)
            .join(representatives, "text_id")
            .join(
                representatives.toDF("other_text_id", "other_id", "other_copies"),
                "other_text_id",
            )
            .select(
                "doc_id", "other_id", "copies", "other_copies", "intersection", "union"
            )
        )

    return materialize_with_cleanup(docs.sparkSession, build_pairs, "similar-pairs")


def count_links(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return `doc_id` and `n_links`, the number of other similar rows, for each row of `docs`.

    Exact copies and duplicate rows are counted without generating pairs; distinct texts cost the same as in
    `similar_pairs`. A null text or one without words has no links, and empty input gives empty output.
    """

    def count_per_text() -> DataFrame:
        texts, sets = _prepare_shingle_sets(docs, similarity)
        symmetrize_expr = "stack(2, text_id, other_text_id, other_text_id, text_id) AS (text_id, partner)"
        edges = _find_similar_pairs(sets, similarity).selectExpr(symmetrize_expr)
        copy_counts = texts.filter("may_link").selectExpr(
            "text_id AS partner", "copies"
        )
        neighbor_counts = (
            lookup_join(edges, copy_counts, ["partner"], "inner")
            .groupBy("text_id")
            .agg(F.sum("copies").alias("near"))
        )
        texts_with_counts = texts.filter("size > 0").join(
            neighbor_counts, "text_id", "left"
        )
        return texts_with_counts.selectExpr(
            "document.digest", "copies - 1 + coalesce(near, 0) AS n_links"
        )

    doc_keys = docs.select(document_key().alias("document")).select("document.*")
    link_counts = materialize_with_cleanup(
        docs.sparkSession, count_per_text, "link-counts"
    )
    return lookup_join(doc_keys, link_counts, ["digest"]).selectExpr(
        "doc_id", "coalesce(n_links, 0) AS n_links"
    )


def _find_similar_pairs(sets: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    postings = _build_prefix_postings(sets, similarity).withColumn("lane", lit(True))
    return _verify(_join_postings(postings, postings), sets, similarity)


def _assign_duplicate_groups(
    docs: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return each row's `document` key, shingle set `size`, and `representative` and group `leader` keys."""

    def group_texts() -> DataFrame:
        texts, sets = _prepare_shingle_sets(docs, similarity)
        members = materialize(
            texts.join(_connected_components(sets, similarity), "text_id"), "members"
        )
        leaders = members.groupBy("component").agg(
            F.min(id_order())["document"].alias("leader")
        )
        leader_by_text = lookup_join(members, leaders, ["component"]).select(
            "text_id", "leader"
        )
        return (
            texts.filter("size > 0")
            .join(leader_by_text, "text_id", "left")
            .select(
                "document.digest",
                "size",
                col("document").alias("representative"),
                "leader",
            )
        )

    doc_keys = docs.select(document_key().alias("document")).select(
        "document", "document.digest"
    )
    return lookup_join(
        doc_keys,
        materialize_with_cleanup(docs.sparkSession, group_texts, "text-groups"),
        ["digest"],
    ).select(
        "document",
        coalesce("size", lit(0)).alias("size"),
        coalesce("representative", "document").alias("representative"),
        coalesce("leader", "representative", "document").alias("leader"),
    )


def _with_shingles(
    df: DataFrame, shingle_words: int, sample_fraction: float = 1.0
) -> DataFrame:
    """Replace `text` with its set `size` and its `shingles` in the lowest `sample_fraction` of the hash range."""
    max_hash = min(int(sample_fraction * 2**64), 2**64 - 1) - 2**63

    def compute_shingles(texts: list[bytes]) -> tuple:
        hashes, _, offsets = segment_value_counts(
            *Words([text.lower() for text in texts]).shingles(shingle_words)
        )
        return np.diff(offsets), to_list_array(
            *select(hashes, offsets, hashes <= max_hash)
        )

    return with_text_results(
        df, compute_shingles, "size long, shingles array<long>"
    ).drop("text")


def _prepare_shingle_sets(
    docs: DataFrame, similarity: SimilarityConfig
) -> tuple[DataFrame, DataFrame]:
    """Return all distinct texts, and the ordered shingle sets of those that pass the prefilter."""
    keyed_docs = docs.select(document_key().alias("document"), "text")
    texts = materialize_with_cleanup(
        docs.sparkSession, lambda: _prefilter_texts(keyed_docs, similarity), "texts"
    )
    candidate_keys = texts.filter("may_link").select("document", "text_id")
    candidate_docs = (
        prefilter_by_keys(keyed_docs, candidate_keys, ["document"])
        .dropDuplicates(["document"])
        .join(candidate_keys, "document")
    )
    shingle_table = ScratchTable(
        _with_shingles(candidate_docs.drop("document"), similarity.shingle_words),
        "shingles",
    )
    sets = materialize(_ordered_sets(shingle_table.rows, similarity), "sets")
    shingle_table.free()
    return texts, sets


def _prefilter_texts(keyed_docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return one row per distinct text, with a `may_link` flag.

    A text can match another only if nearly all its shingles also occur elsewhere. Counting the shingles in
    a fixed hash range across all texts finds enough unique ones to rule out most texts. The count is a
    lower bound, so the prefilter has no false negatives.
    """
    sample_fraction = 1.5 * (100 - similarity.percent) / 100 + 0.01
    distinct_texts = (
        _with_shingles(keyed_docs, similarity.shingle_words, sample_fraction)
        .groupBy("document.digest", "size")
        .agg(
            F.min("document.doc_id").alias("doc_id"),
            count("*").alias("copies"),
            first("shingles").alias("shingles"),
        )
    )
    texts = materialize(
        distinct_texts.withColumn("text_id", monotonically_increasing_id()),
        "distinct-texts",
    )
    singleton_counts = (
        texts.select("text_id", explode("shingles").alias("shingle"))
        .groupBy("shingle")
        .agg(count("*").alias("texts"), F.min("text_id").alias("text_id"))
        .filter("texts = 1")
        .groupBy("text_id")
        .agg(count("*").alias("lone"))
    )
    max_overlap = col("size") - coalesce("lone", lit(0))
    may_link = ((col("size") > 0) & (max_overlap >= similarity.least_overlap())).alias(
        "may_link"
    )
    document = struct("doc_id", "digest").alias("document")
    return texts.join(singleton_counts, "text_id", "left").select(
        "text_id", document, "copies", "size", may_link
    )


def _ordered_sets(shingled_texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return each set's `tokens` in the first ordering, its `prefix_length`, and its `prefixes` in the others.

    Shingles unique to one text would sort first in every ordering. They are omitted, and the prefixes are
    shortened by the same count.
    """
    text_shingles = shingled_texts.select(
        "text_id", explode("shingles").alias("shingle")
    )
    shared_shingles = text_shingles.groupBy("shingle").count().filter("count > 1")
    frequency_classes = shared_shingles.select(
        "shingle", least(floor(log2("count")), lit(31)).alias("class")
    )
    sets = (
        lookup_join(text_shingles, frequency_classes, ["shingle"], "inner")
        .groupBy("text_id")
        .agg(
            sort_array(collect_list(_encode_token(col("class"), col("shingle")))).alias(
                "tokens"
            )
        )
        .join(shingled_texts.select("text_id", "size"), "text_id")
    )
    prefix_length = size("tokens") - similarity.least_overlap() + 1

    def build_prefix(ordering: int) -> Column:
        def rehash_token(token: Column) -> Column:
            return _encode_token(
                shiftright(token, _HASH_BITS), xxhash64(token, lit(ordering))
            )

        return F.slice(sort_array(transform("tokens", rehash_token)), 1, prefix_length)

    prefixes = array(*map(build_prefix, range(1, similarity.orders))).cast(
        "array<array<long>>"
    )
    return sets.filter(prefix_length > 0).withColumns(
        {"prefix_length": prefix_length, "prefixes": prefixes}
    )


def _encode_token(frequency_class: Column, shingle_hash: Column) -> Column:
    return shiftleft(frequency_class, _HASH_BITS) + shiftrightunsigned(
        shingle_hash, 64 - _HASH_BITS
    )


def _build_prefix_postings(sets: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Build an inverted index with one row per `token` in each set's first prefix.

    `reach` is the positional filter bound: the size of the largest set this one can match if that token is
    the first they share. It is derived from the number of tokens remaining from that position.
    """
    prefix_tokens = posexplode(F.slice("tokens", 1, col("prefix_length"))).alias(
        "place", "token"
    )
    postings = sets.select(
        "text_id", "size", size("tokens").cast("long").alias("shared"), prefix_tokens
    )
    max_match_size = expr(
        f"(shared - place) * {100 + similarity.percent} div {similarity.percent} - size"
    )
    return postings.withColumn("reach", max_match_size).drop("place")


def _connected_components(sets: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return the connected `component` of each `text_id` in `sets`."""
    postings = materialize(_build_prefix_postings(sets, similarity), "postings")
    hub_edges = _verify(_hub_candidates(postings, similarity), sets, similarity).select(
        "text_id", "other_text_id"
    )
    initial_components = materialize(
        with_connected_component(sets.select("text_id"), "text_id", hub_edges, "crowd"),
        "crowds",
    )

    cross_edges = _verify(
        _cross_component_candidates(postings.join(initial_components, "text_id")),
        sets,
        similarity,
    )
    return with_connected_component(
        initial_components,
        "crowd",
        cross_edges.select("crowd", "other_crowd"),
        "component",
    ).drop("crowd")


def _hub_candidates(postings: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Pair each text with one hub per prefix token.

    The hub is the text in the same size band with the highest fraction of shared shingles. Size bands are
    staggered across tokens so that they overlap.
    """
    band_width = math.log(101 / similarity.percent)
    banded_postings = postings.withColumn(
        "band", floor(log("size") / band_width + col("token") % 2 / 2)
    )
    hub_sort_key = struct(
        (col("shared") / col("size")).alias("plainness"), "text_id", "size", "reach"
    )
    hubs = banded_postings.groupBy("token", "band").agg(
        F.max(hub_sort_key).alias("hub")
    )
    pairs = lookup_join(banded_postings, hubs, ["token", "band"], "inner")
    candidates = pairs.filter(
        "text_id != hub.text_id AND size <= hub.reach AND hub.size <= reach"
    )
    return candidates.select(
        "text_id", col("hub.text_id").alias("other_text_id")
    ).distinct()


def _cross_component_candidates(postings: DataFrame) -> DataFrame:
    """Return all candidate pairs whose texts are in different initial components (`crowd`).

    The extra join key `lane` avoids self-joining a token's largest component. Its members are indexed under
    true, which only the other texts probe. The other texts are indexed under false, which every text probes.
    """
    component_sizes = postings.groupBy("token", "crowd").count()
    largest_component = F.max(struct("count", "crowd"))["crowd"].alias("largest")
    shared_tokens = (
        component_sizes.groupBy("token")
        .agg(largest_component, count("*").alias("crowds"))
        .filter("crowds > 1")
    )
    flagged_postings = lookup_join(
        postings, shared_tokens, ["token"], "inner"
    ).withColumn("lane", expr("crowd = largest"))
    index = materialize(flagged_postings.drop("largest", "crowds"), "contested")
    probes = index.withColumn(
        "lane", expr("explode(if(lane, array(false), array(false, true)))")
    )
    return _join_postings(probes, index, apart="crowd")


def _join_postings(
    probes: DataFrame, index: DataFrame, apart: str = "text_id"
) -> DataFrame:
    """Return distinct pairs that match on `token` and `lane`, differ in `apart`, and pass the positional filter.

    The smaller set of a pair comes from `index`, so only postings with `reach >= size` are kept on that side.
    """
    join_keys = ["token", "lane"]
    id_cols = sorted({"text_id", apart})
    other_cols = (
        col(name).alias(f"other_{name}") for name in (*id_cols, "size", "reach")
    )
    index = index.filter("reach >= size").select(*join_keys, *other_cols)
    bound_aggs = F.min("other_size").alias("smallest"), F.max("other_reach").alias(
        "furthest"
    )
    probes_with_bounds = lookup_join(
        probes, index.groupBy(*join_keys).agg(*bound_aggs), join_keys, "inner"
    )
    filtered_probes = probes_with_bounds.filter(
        "smallest <= least(size, reach) AND size <= furthest"
    )
    probes = materialize(
        filtered_probes.select(*join_keys, *id_cols, "size", "reach"), "probes"
    )
    return (
        tiled_join(
            index,
            probes,
            join_keys,
            compute_join_stats(count_rows_per_key(index, probes, join_keys)),
        )
        .filter("other_size < size OR other_size = size AND other_text_id < text_id")
        .filter(
            f"other_size <= reach AND size <= other_reach AND {apart} != other_{apart}"
        )
        .select(*id_cols, *(f"other_{name}" for name in id_cols))
        .distinct()
    )


def _verify(
    candidates: DataFrame, sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return candidates that meet the threshold. Full sets are joined only after all prefix filters pass."""

    def join_set_columns(pairs: DataFrame, *columns: str) -> DataFrame:
        left_sets = sets.select("text_id", *columns)
        right_sets = left_sets.toDF(*(f"other_{name}" for name in left_sets.columns))
        return lookup_join(
            lookup_join(pairs, left_sets, ["text_id"], "inner"),
            right_sets,
            ["other_text_id"],
            "inner",
        )

    def intersection_size(left: Column, right: Column) -> Column:
        return size(array_intersect(left, right))

    all_prefixes_overlap = ~array_contains(
        zip_with("prefixes", "other_prefixes", intersection_size), 0
    )
    filtered_pairs = (
        join_set_columns(candidates, "prefixes")
        .filter(all_prefixes_overlap)
        .select(candidates.columns)
    )
    return (
        join_set_columns(filtered_pairs, "size", "tokens")
        .withColumn(
            "intersection",
            intersection_size(col("tokens"), col("other_tokens")).cast("long"),
        )
        .filter(
            f"intersection * {100 + similarity.percent} >= {similarity.percent} * (size + other_size)"
        )
        .selectExpr(
            *candidates.columns,
            "intersection",
            "size + other_size - intersection AS `union`",
        )
    )
