"""DuckDB reference SQL for the queries in `learned`."""

from rollmatch.queries import shared_sql as sql
from rollmatch.schemas import SIGNALS

_AGREEMENTS = " UNION ALL ".join(f"""
    SELECT '{signal}' AS signal_name,
        count(*) FILTER (is_match AND {signal} = 1) AS match_agreements,
        count(*) FILTER (NOT is_match AND {signal} = 1) AS nonmatch_agreements,
        (match_agreements + 1) / (count(*) FILTER (is_match) + 2) AS m_probability,
        (nonmatch_agreements + 1) / (count(*) FILTER (NOT is_match) + 2) AS u_probability
    FROM judged""" for signal in SIGNALS)
LEARN_SIGNAL_WEIGHTS_SQL = f"""
    WITH judged AS MATERIALIZED ({sql.SCORED_PROPOSALS})
    SELECT *, log2(m_probability / u_probability) AS agree_weight,
        log2((1 - m_probability) / (1 - u_probability)) AS disagree_weight
    FROM ({_AGREEMENTS})"""


def _count_voters_with_name(voter_column: str, contact_column: str) -> str:
    return f"""(SELECT count(DISTINCT sboeid) FROM voters
        WHERE {sql.name_key(voter_column)} = {sql.name_key(contact_column)})"""


def _bits(contact_column: str, voter_column: str, frequency_column: str) -> str:
    return f"""if({sql.name_key(contact_column)} = {sql.name_key(voter_column)},
        log2((SELECT count(DISTINCT sboeid) + 1 FROM voters) / ({frequency_column} + 1)), 0)"""


WEIGH_NAME_RARITY_SQL = f"""
    SELECT *, last_name_bits + first_name_bits AS name_bits FROM (
        SELECT pair_id, last_name_voters, first_name_voters,
            {_bits("contact_last_name", "voter_last", "last_name_voters")} AS last_name_bits,
            {_bits("contact_first_name", "voter_first", "first_name_voters")} AS first_name_bits
        FROM (
            SELECT *, {_count_voters_with_name("lastname", "contact_last_name")} AS last_name_voters,
                {_count_voters_with_name("firstname", "contact_first_name")} AS first_name_voters
            FROM review_pairs))"""

MINE_NICKNAMES_SQL = f"""
    WITH support AS (
        SELECT {sql.name_key("firstname")} AS given_name,
            {sql.name_key("contact_first_name")} AS used_name, count(DISTINCT sboeid) AS support_count
        FROM contacts JOIN voters ON contact_boe_id = sboeid
            AND {sql.name_key("contact_last_name")} = {sql.name_key("lastname")}
        WHERE given_name <> used_name GROUP BY ALL)
    SELECT *, NOT is_listed AND support_count >= 2 AND name_share >= 0.5 AS is_proposed FROM (
        SELECT *, support_count / sum(support_count) OVER (PARTITION BY used_name) AS name_share,
            {sql.is_nickname_pair("support.given_name", "used_name")} AS is_listed
        FROM support)"""
