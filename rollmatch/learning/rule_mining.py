"""Mine blocking rules from labeled pairs, and missing nicknames from contacts with known voter ids."""

from fractions import Fraction
from itertools import combinations

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit

from rollmatch.functions.address import zip_key
from rollmatch.functions.rows import agree
from rollmatch.functions.text import name_key
from rollmatch.operators.joins import lookup_join, prefilter_by_keys, tiled_join
from rollmatch.operators.nicknames import alias_pairs
from rollmatch.operators.scoring import standardize_pairs
from rollmatch.sources.scratch import materialize
from rollmatch.sources.tables import create_small_dataframe, write_parquet

# Thresholds for proposing a nickname: distinct supporting voters, and share of all uses of that name.
MIN_NICKNAME_SUPPORT = 2
MIN_NICKNAME_SHARE = 0.5


def mine_blocking_rules(pairs: DataFrame) -> DataFrame:
    """Greedily select two-field blocking rules that cover the most new matches per non-match.

    Spark counts the labeled pairs by label and field agreement pattern, so the greedy set cover
    runs on at most 64 counts.
    """
    agreements = {
        "first": agree("contact_first_name", "voter_first"),
        "house": agree("contact_house_num", "voter_house_number"),
        "last": agree("contact_last_name", "voter_last"),
        "street": agree("contact_street_name_clean", "voter_street_name_clean"),
        "zip": agree(zip_key("contact_zip5"), zip_key("voter_zip")),
    }
    uncovered = (
        standardize_pairs(pairs.dropna(subset="is_match"))
        .groupBy(
            "is_match",
            *(condition.alias(field) for field, condition in agreements.items()),
        )
        .agg(count("*").alias("pairs"))
        .collect()
    )

    def covers(rule: tuple[str, ...], pattern: Row) -> bool:
        return all(pattern[field] for field in rule)

    def count_newly_covered(rule: tuple[str, ...], label: bool) -> int:
        return sum(
            row.pairs
            for row in uncovered
            if row.is_match == label and covers(rule, row)
        )

    def score_rule(rule: tuple[str, ...]) -> Fraction:
        return Fraction(
            count_newly_covered(rule, True), count_newly_covered(rule, False) + 1
        )

    rules = list(combinations(sorted(agreements), 2))
    total_matches = count_newly_covered((), True)
    covered_matches = 0
    steps = []
    while score_rule(best_rule := max(rules, key=score_rule)) > 0:
        new_counts = count_newly_covered(best_rule, True), count_newly_covered(
            best_rule, False
        )
        covered_matches += new_counts[0]
        steps.append(
            (
                len(steps) + 1,
                "+".join(best_rule),
                *new_counts,
                covered_matches / total_matches,
            )
        )
        uncovered = [pattern for pattern in uncovered if not covers(best_rule, pattern)]
    schema = "step_no int, rule_name string, new_matches bigint, new_nonmatches bigint, total_recall double"
    return create_small_dataframe(pairs.sparkSession, steps, schema)


def nickname_evidence(
    contacts: DataFrame, voters: DataFrame, nicknames: DataFrame
) -> DataFrame:
    """Return first names that known contacts use instead of their registered ones, with support counts."""

    def select_distinct_names(
        df: DataFrame, id_col: str, last_col: str, first_col: str, first_alias: str
    ) -> DataFrame:
        names = df.select(id_col, name_key(last_col), name_key(first_col)).toDF(
            "sboeid", "surname", first_alias
        )
        return materialize(names.dropna(subset="sboeid").distinct(), "people").dropna()

    contact_names = select_distinct_names(
        contacts,
        "contact_boe_id",
        "contact_last_name",
        "contact_first_name",
        "used_name",
    )
    referenced_voters = prefilter_by_keys(voters, contact_names, ["sboeid"])
    voter_names = select_distinct_names(
        referenced_voters, "sboeid", "lastname", "firstname", "given_name"
    )
    pair_cols = ["given_name", "used_name"]
    support = materialize(
        tiled_join(contact_names, voter_names, ["sboeid", "surname"])
        .filter("given_name != used_name")
        .groupBy(pair_cols)
        .agg(count_distinct("sboeid").alias("support_count")),
        "nickname-support",
    )
    usage_counts = support.groupBy("used_name").agg(
        F.sum("support_count").alias("uses")
    )
    known_aliases = (
        alias_pairs(nicknames).toDF(*pair_cols).withColumn("is_listed", lit(True))
    )
    is_supported = (col("support_count") >= MIN_NICKNAME_SUPPORT) & (
        col("name_share") >= MIN_NICKNAME_SHARE
    )
    return (
        lookup_join(
            lookup_join(support, usage_counts, ["used_name"]), known_aliases, pair_cols
        )
        .selectExpr(
            *pair_cols,
            "support_count",
            "support_count / uses AS name_share",
            "is_listed",
        )
        .fillna(False, "is_listed")
        .withColumn("is_proposed", is_supported & ~col("is_listed"))
    )


def extend_nicknames(
    nicknames: DataFrame, evidence: DataFrame, output_path: str
) -> DataFrame:
    """Write a copy of the nickname table with the proposed pairs appended in lowercase."""
    proposed = evidence.filter("is_proposed").selectExpr(
        "lower(given_name) AS given_name", "lower(used_name) AS nickname"
    )
    return write_parquet(nicknames.unionByName(proposed), output_path)
