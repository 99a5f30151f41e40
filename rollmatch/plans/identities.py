"""Entity resolution: identify records that belong to the same person or household."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    concat,
    count,
    count_distinct,
    count_if,
    desc,
    expr,
    lit,
    posexplode,
    sort_array,
    struct,
)

from rollmatch.functions.address import (
    clean_street,
    clean_unit,
    house_number,
    street_name,
    zip_key,
)
from rollmatch.functions.rows import ascending, count_non_null
from rollmatch.functions.text import (
    ColumnOrName,
    email_key,
    name_key,
    null_to_empty,
    phone_key,
    upper_or_null,
)
from rollmatch.operators.assignment import OFFER, assign_greedily
from rollmatch.operators.columns import evaluate_once, union_all, filter_non_empty
from rollmatch.operators.graph import edges_within_groups, with_connected_component
from rollmatch.operators.joins import semi_join, lookup_join, prefilter_by_keys
from rollmatch.operators.ordering import first_per_key
from rollmatch.operators.shortlist import build_assignment_inputs
from rollmatch.operators.sides import prepare_link_inputs
from rollmatch.plans.linking import find_confident_matches, build_unknown_contact_blocks
from rollmatch.plans.registry import standardize_voter_records
from rollmatch.rules import DEFAULT_RULES, PERFECT_MATCH, LinkRules
from rollmatch.schemas import CONTACT_COLUMNS, CONTACT_TEXT_COLUMNS
from rollmatch.sources.scratch import materialize
from rollmatch.sources.tables import repartition_for_parallelism, write_parquet

# Earlier birth dates are placeholders.
EARLIEST_BIRTH_DATE = "19000101"

# An email or phone number shared by more contacts than this is treated as a placeholder.
MAX_CONTACTS_PER_KEY = 10

_PERSON_KEYS = ["voter_last", "voter_first", "dob"]
_HOUSEHOLD_KEYS = ["zip_key", "house_number", "street_name_clean", "unit_clean"]


def _get_valid_registrations(voters: DataFrame) -> DataFrame:
    """Return registry rows that have a first name, last name and valid birth date, with normalized names."""
    is_valid_dob = col("dob").rlike(r"^[0-9]{8}\z") & (
        col("dob") >= EARLIEST_BIRTH_DATE
    )
    name_keys = {
        "voter_last": name_key("lastname"),
        "voter_first": name_key("firstname"),
    }
    return (
        repartition_for_parallelism(voters)
        .filter(is_valid_dob)
        .withColumns(name_keys)
        .dropna(subset=_PERSON_KEYS)
    )


def detect_duplicate_registrations(voters: DataFrame) -> DataFrame:
    """Find name and birth date combinations registered under multiple voter ids.

    Rows are deduplicated by voter id first, so `collect_list` holds only the ids that appear in the result.
    """
    registrations = _get_valid_registrations(voters).select(
        *_PERSON_KEYS, "sboeid", "status", zip_key("rzip5").alias("zip")
    )
    registrations = materialize(registrations, "registrations")
    duplicates = lookup_join(
        registrations,
        registrations.groupBy(*_PERSON_KEYS).count().filter("count > 1"),
        _PERSON_KEYS,
        "left_semi",
    )
    ids_per_person = (
        duplicates.groupBy(*_PERSON_KEYS, "sboeid")
        .agg(expr("count_if(status = 'A') > 0 AS is_active"))
        .groupBy(*_PERSON_KEYS)
        .agg(
            sort_array(collect_list("sboeid")).alias("sboeids"),
            count("*").alias("id_count"),
            count_if("is_active").alias("active_ids"),
        )
    )
    zip_counts = duplicates.groupBy(*_PERSON_KEYS).agg(
        count_distinct("zip").alias("zip_count")
    )
    return ids_per_person.filter("id_count > 1").join(zip_counts, _PERSON_KEYS)


def summarize_households(voters: DataFrame, contacts: DataFrame) -> DataFrame:
    """Count the voters, surnames and contacts at each standardized address with at least one voter."""

    def build_address_key(*parts: ColumnOrName) -> Column:
        return struct(
            *(
                null_to_empty(part).alias(name)
                for part, name in zip(parts, _HOUSEHOLD_KEYS)
            )
        )

    voter_address = build_address_key(
        "voter_zip",
        "voter_house_number",
        "voter_street_name_clean",
        "voter_apt_num_clean",
    )
    contact_address = build_address_key(
        zip_key("contact_zip5"),
        house_number("contact_address1"),
        clean_street(street_name("contact_address1")),
        clean_unit("contact_address2"),
    )
    keyed_voters = evaluate_once(
        standardize_voter_records(voters), "home", voter_address
    )
    keyed_contacts = evaluate_once(contacts, "home", contact_address)
    residents = union_all(
        [
            keyed_voters.select("home.*", "sboeid", "voter_last"),
            keyed_contacts.select("home.*", "contact_id"),
        ]
    )
    return (
        filter_non_empty(residents, _HOUSEHOLD_KEYS[:3])
        .groupBy(*_HOUSEHOLD_KEYS)
        .agg(
            count_distinct("sboeid").alias("voter_count"),
            count_distinct("voter_last").alias("surname_count"),
            count_distinct("contact_id").alias("contact_count"),
        )
        .filter("voter_count > 0")
    )


def cluster_contacts(
    contacts: DataFrame, max_contacts_per_key: int = MAX_CONTACTS_PER_KEY
) -> DataFrame:
    """Cluster contact ids into connected components linked by shared emails and phone numbers."""
    key_columns = ["kind", "value"]
    email_and_phone = array(
        email_key("contact_email"), phone_key("contact_phone_number")
    )
    contact_keys = contacts.select(
        "contact_id", posexplode(email_and_phone).alias(*key_columns)
    )
    contact_keys = materialize(contact_keys.dropna().distinct(), "key-holders")
    shared_keys = (
        contact_keys.groupBy(*key_columns)
        .agg(count("*").alias("holders"), F.min("contact_id").alias("first_holder"))
        .filter(col("holders").between(2, max_contacts_per_key))
    )
    edges = lookup_join(contact_keys, shared_keys, key_columns, "inner").select(
        "contact_id", "first_holder"
    )
    contact_ids = contacts.select("contact_id").distinct()
    members = materialize(
        with_connected_component(contact_ids, "contact_id", edges, "cluster_id"),
        "members",
    )
    cluster_sizes = members.groupBy("cluster_id").agg(count("*").alias("cluster_size"))
    return lookup_join(members, cluster_sizes, ["cluster_id"])


def merge_contacts(contacts: DataFrame, target: str) -> DataFrame:
    """Deduplicate each cluster to its most complete row, and flag clusters with multiple voter ids.

    Writes `<target>/contacts`, which is returned, and `<target>/survivors`, which maps each
    contact id to the id of its surviving record.
    """
    clusters = cluster_contacts(contacts)
    clustered = lookup_join(contacts, clusters, ["contact_id"])
    clustered = materialize(
        clustered.withColumn("non_null_count", count_non_null(CONTACT_COLUMNS)),
        "clustered",
    )
    survivorship_order = [
        desc("non_null_count"),
        desc("contact_id"),
        *ascending(CONTACT_TEXT_COLUMNS),
    ]
    voter_id_counts = clustered.groupBy("cluster_id").agg(
        count_distinct(name_key("contact_boe_id")).alias("noted_ids")
    )
    merged = (
        first_per_key(clustered, ["cluster_id"], survivorship_order)
        .join(voter_id_counts, "cluster_id")
        .select(
            "cluster_id",
            "cluster_size",
            *CONTACT_COLUMNS,
            "non_null_count",
            "noted_ids",
        )
        .withColumn("needs_review", col("noted_ids") > 1)
    )
    merged = write_parquet(merged, f"{target}/contacts")
    survivors = merged.selectExpr("cluster_id", "contact_id AS survivor_id")
    id_mapping = lookup_join(clusters, survivors, ["cluster_id"]).select(
        "contact_id", "survivor_id"
    )
    write_parquet(id_mapping, f"{target}/survivors")
    return merged


def person_keys(
    contacts: DataFrame,
    voters: DataFrame,
    nicknames: DataFrame,
    rules: LinkRules = DEFAULT_RULES,
) -> DataFrame:
    """Assign a person key to every contact (node `C:<id>`) and voter (node `V:<id>`).

    A person is a connected component linked by recorded voter ids, perfect matches and duplicate registrations.
    """

    def build_voter_node(voter_id_column: str) -> Column:
        return concat(lit("V:"), upper_or_null(voter_id_column)).alias("node_id")

    contact_node = concat(lit("C:"), "contact_id")
    voter_nodes = voters.select(build_voter_node("sboeid")).dropna()
    recorded_links = contacts.select(
        contact_node, build_voter_node("contact_boe_id")
    ).dropna(subset="node_id")
    confident_matches = find_confident_matches(contacts, voters, nicknames, rules)
    perfect_matches = confident_matches.filter(col("match_type") == PERFECT_MATCH)
    registrations = (
        _get_valid_registrations(voters)
        .select(*_PERSON_KEYS, build_voter_node("sboeid"))
        .dropna()
    )
    edge_sources = [
        semi_join(
            recorded_links,
            prefilter_by_keys(voter_nodes, recorded_links, ["node_id"]),
            ["node_id"],
        ),
        perfect_matches.select(contact_node, build_voter_node("voter_boe_id")),
        edges_within_groups(registrations, _PERSON_KEYS, "node_id"),
    ]
    edges = union_all(df.toDF("one", "other") for df in edge_sources)

    nodes = voter_nodes.union(contacts.select(contact_node)).distinct()
    members = materialize(
        with_connected_component(nodes, "node_id", edges, "person_key"), "members"
    )
    component_sizes = members.groupBy("person_key").agg(
        count_if(col("node_id").startswith("C:")).alias("contact_count"),
        count_if(col("node_id").startswith("V:")).alias("voter_count"),
    )
    return lookup_join(members, component_sizes, ["person_key"])


def match_one_to_one(
    contacts: DataFrame,
    voters: DataFrame,
    nicknames: DataFrame,
    rules: LinkRules = DEFAULT_RULES,
) -> DataFrame:
    """Greedily select strong pairs by descending score, using each contact and voter at most once.

    `is_fallback` marks contacts whose top-scoring voter was assigned to another contact.
    """
    link_inputs = prepare_link_inputs(
        build_unknown_contact_blocks(contacts, voters, rules)
    )
    assigned = assign_greedily(
        *build_assignment_inputs(link_inputs, rules.strong_score, nicknames, rules)
    )
    return assigned.selectExpr(*OFFER, "match_strength < best_strength AS is_fallback")
