"""Input profiling to assess data quality and cost before a linking run."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    desc,
    expr,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    isnull,
    length,
    lit,
    min_by,
    percentile_approx,
    shiftrightunsigned,
    struct,
    upper,
    when,
    xxhash64,
)

from rollmatch.functions.address import (
    clean_street,
    clean_unit,
    clean_zip,
    in_area,
    street_name,
    zip_key,
)
from rollmatch.functions.text import empty_to_null, null_to_empty, upper_or_null
from rollmatch.operators.blocking import (
    BLOCK,
    NAME_PASSES,
    block_sizes,
    prepare_contact_side,
    voter_blocks,
    prepare_voter_side,
)
from rollmatch.operators.columns import unknown_contacts
from rollmatch.operators.joins import lookup_join
from rollmatch.operators.labelling import party_label
from rollmatch.operators.ordering import with_exclusive_prefix_sum
from rollmatch.rules import DEFAULT_RULES, LinkRules
from rollmatch.sources.scratch import materialize
from rollmatch.sources.tables import create_small_dataframe, repartition_for_parallelism

QUANTILE_PERCENTS = (25, 50, 75, 90, 95, 99)

# 2**14 registers give a relative standard error of about 0.8%.
_SKETCH_BITS = 14
_BUCKET_BITS = 15


def _count_spellings(
    contacts: DataFrame, contact_col: Column, voters: DataFrame, voter_col: Column
) -> DataFrame:
    """Return the `row_count` per `side` and `spelling`, so each distinct value is cleaned only once."""
    combined = contacts.select(lit("contact"), contact_col).union(
        voters.select(lit("voter"), voter_col)
    )
    return combined.groupBy(1, 2).count().toDF("side", "spelling", "row_count").dropna()


def profile_street_spellings(contacts: DataFrame, voters: DataFrame) -> DataFrame:
    """Return each contact and voter street spelling with its normalized form and row count."""
    spellings = _count_spellings(
        contacts, street_name("contact_address1"), voters, upper("rstreetname")
    )
    cleaned = spellings.select(
        "side", "spelling", clean_street("spelling"), "row_count"
    )
    return cleaned.toDF("side", "street_name", "street_name_clean", "row_count")


def profile_unit_spellings(contacts: DataFrame, voters: DataFrame) -> DataFrame:
    """Return each contact and voter apartment spelling with its normalized unit code and row count."""
    spellings = _count_spellings(
        contacts, col("contact_address2"), voters, col("rapartment")
    )
    cleaned = spellings.select("side", "spelling", clean_unit("spelling"), "row_count")
    return cleaned.toDF("side", "unit_text", "unit_clean", "row_count")


def summarize_enrollment_by_county(voters: DataFrame) -> DataFrame:
    """Return each party's record count, voter count and share of records per county."""
    party_counts = voters.groupBy(
        "countycode", party_label("enrollment").alias("party_label")
    ).agg(
        count("*").alias("record_count"), count_distinct("sboeid").alias("voter_count")
    )
    # Window partitions stay small: one row per party label, regardless of county size.
    county_total = F.sum("record_count").over(Window.partitionBy("countycode"))
    return party_counts.withColumn("county_share", col("record_count") / county_total)


def check_service_area_by_county(
    voters: DataFrame, rules: LinkRules = DEFAULT_RULES
) -> DataFrame:
    """Check whether the served county list and the ZIP ranges are consistent for each county.

    The two are configured independently. Contacts from an unserved county inside the ZIP ranges can
    never be matched, and those from a served county outside them are only ever labelled ineligible.
    """
    is_served = coalesce(col("countycode").isin(*rules.counties), lit(False))
    in_area_count = when(
        in_area(clean_zip("rzip5"), rules.zip_ranges), col("count")
    ).otherwise(0)
    return (
        voters.groupBy("countycode", "rzip5")
        .count()
        .groupBy("countycode")
        .agg(
            F.sum("count").alias("record_count"),
            F.sum(in_area_count).alias("records_in_area"),
        )
        .withColumn("is_served", is_served)
        .withColumn(
            "settings_disagree",
            expr("is_served != (2 * records_in_area > record_count)"),
        )
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Profile the completeness, cardinality and mode of each column of an all-string table in one scan."""
    unpivoted = repartition_for_parallelism(df).unpivot(
        [], df.columns, "column_name", "value"
    )
    frequencies = unpivoted.groupBy("column_name", "value").count()
    zero_counts = [(name, None, 0) for name in df.columns]
    defaults = create_small_dataframe(
        df.sparkSession, zero_counts, "column_name string, value string, count bigint"
    )

    def count_where(condition: Column) -> Column:
        return when(condition, col("count")).otherwise(0)

    non_empty_value = col("filled")
    non_empty_count = count_where(isnotnull(non_empty_value))
    return (
        frequencies.union(defaults)
        .withColumn("filled", empty_to_null("value"))
        .groupBy("column_name")
        .agg(
            F.sum(count_where(isnull("value"))).alias("null_count"),
            F.sum(count_where(col("value") == "")).alias("empty_count"),
            (F.sum(non_empty_count) / greatest(F.sum("count"), lit(1))).alias(
                "filled_share"
            ),
            count(non_empty_value).alias("distinct_count"),
            F.max(length(non_empty_value)).alias("max_length"),
            min_by(non_empty_value, struct(-non_empty_count, non_empty_value)).alias(
                "top_value"
            ),
            F.max(non_empty_count).alias("top_count"),
        )
    )


def profile_block_sizes(
    contacts: DataFrame, voters: DataFrame, rules: LinkRules = DEFAULT_RULES
) -> DataFrame:
    """Return each block's candidate pair count, with its share and rank within its blocking pass."""
    join_sides = prepare_contact_side(unknown_contacts(contacts)), prepare_voter_side(
        voters, rules.counties
    )
    blocks = materialize(block_sizes(*join_sides), "block-sizes")
    size_keys = ["pass_name", "pair_count"]
    # Blocks of equal size share a rank, so only the distinct sizes need ranking.
    size_offsets = with_exclusive_prefix_sum(
        blocks.groupBy(size_keys).count(),
        ["pass_name", desc("pair_count")],
        "count",
        "earlier",
    )
    pass_stats = size_offsets.groupBy("pass_name").agg(
        F.min("earlier").alias("pass_start"),
        expr("sum(pair_count * count) AS pass_pairs"),
    )
    return lookup_join(
        blocks, lookup_join(size_offsets, pass_stats, ["pass_name"]), size_keys
    ).selectExpr(
        "pass_name",
        "block_name",
        "nullif(block_zip, '') AS zip_key",
        "contact_rows",
        "voter_rows",
        "pair_count",
        "pair_count / pass_pairs AS pair_share",
        "earlier - pass_start + 1 AS size_rank",
    )


def estimate_candidate_quantiles(
    contacts: DataFrame,
    voters: DataFrame,
    rules: LinkRules = DEFAULT_RULES,
    percentiles: Sequence[int] = QUANTILE_PERCENTS,
) -> DataFrame:
    """Estimate quantiles of the candidate count per unknown contact row, for each blocking pass."""
    voter_counts = (
        voter_blocks(prepare_voter_side(voters, rules.counties)).groupBy(*BLOCK).count()
    )
    name_columns = [
        col(name_pass.contact_column).alias(name_pass.name) for name_pass in NAME_PASSES
    ]
    contact_blocks = prepare_contact_side(unknown_contacts(contacts)).unpivot(
        "block_zip", name_columns, *BLOCK[:2]
    )
    pass_stats = (
        lookup_join(contact_blocks, voter_counts, BLOCK)
        .fillna(0, "count")
        .groupBy("pass_name")
        .agg(
            count("*").alias("contact_rows"),
            F.max("count").alias("max_candidates"),
            percentile_approx(
                "count", [percentile / 100 for percentile in percentiles]
            ).alias("quantiles"),
        )
    )
    pass_percentiles = [
        (name_pass.name, *entry)
        for name_pass in NAME_PASSES
        for entry in enumerate(percentiles)
    ]
    return (
        create_small_dataframe(
            contacts.sparkSession,
            pass_percentiles,
            "pass_name string, place int, quantile_pct int",
        )
        .join(pass_stats, "pass_name", "left")
        .selectExpr(
            "pass_name",
            "quantile_pct",
            "coalesce(contact_rows, 0) AS contact_rows",
            "max_candidates",
            "quantiles[place] AS approx_candidates",
        )
    )


def estimate_registry_cardinalities(voters: DataFrame) -> DataFrame:
    """Estimate distinct voter, surname and block counts per county and statewide.

    Only fixed-size HyperLogLog sketches are shuffled. County sketches are merged for the state totals.
    """
    zip_code = null_to_empty(zip_key("rzip5"))
    last_name = upper_or_null("lastname")
    first_name = upper_or_null("firstname")
    sketch_inputs = {
        "approx_voters": xxhash64("sboeid"),
        "approx_surnames": last_name,
        "approx_last_blocks": when(isnotnull(last_name), xxhash64(last_name, zip_code)),
        "approx_first_blocks": when(
            isnotnull(first_name), xxhash64(first_name, zip_code)
        ),
    }
    sketches = [
        hll_sketch_agg(value, _SKETCH_BITS).alias(name)
        for name, value in sketch_inputs.items()
    ]
    county_sketches = voters.groupBy("countycode").agg(
        count("*").alias("record_count"), *sketches
    )
    state_sketches = county_sketches.agg(
        expr("coalesce(sum(record_count), 0) AS record_count"),
        *(hll_union_agg(name).alias(name) for name in sketch_inputs),
    )
    return (
        county_sketches.withColumn("is_total", lit(False))
        .unionByName(
            state_sketches.withColumn("is_total", lit(True)), allowMissingColumns=True
        )
        .select(
            "is_total",
            "countycode",
            "record_count",
            *(hll_sketch_estimate(name).alias(name) for name in sketch_inputs),
        )
    )


def find_frequent_keys(voters: DataFrame, inverse_support: int = 1000) -> DataFrame:
    """Return ZIPs, names and addresses that occur in more than 1 / `inverse_support` of registry rows.

    The first scan counts a fixed number of hash buckets instead of all distinct values (Park, Chen
    and Yu, 1995). A frequent value must hash to a frequent bucket, so the second scan counts only
    values in those buckets. Each key kind has fewer than `inverse_support` such buckets, so they
    are safe to broadcast.
    """
    zip_code = upper(zip_key("rzip5"))
    separator = lit("|")
    address = concat(
        zip_code,
        separator,
        upper_or_null("raddnumber"),
        separator,
        upper_or_null("rstreetname"),
    )
    voter_keys = voters.select(
        zip_code.alias("zip"),
        upper_or_null("lastname").alias("last_name"),
        upper_or_null("firstname").alias("first_name"),
        address.alias("address"),
    )
    bucketed_keys = (
        voter_keys.unpivot([], voter_keys.columns, "key_kind", "key_value")
        .dropna()
        .withColumn(
            "bucket", shiftrightunsigned(xxhash64("key_value"), 64 - _BUCKET_BITS)
        )
    )
    is_frequent = col("count") * inverse_support > voters.count()
    frequent_buckets = (
        bucketed_keys.groupBy("key_kind", "bucket").count().filter(is_frequent)
    )
    return (
        bucketed_keys.join(
            broadcast(frequent_buckets), ["key_kind", "bucket"], "left_semi"
        )
        .groupBy("key_kind", "key_value")
        .count()
        .filter(is_frequent)
        .withColumnRenamed("count", "approx_count")
    )
