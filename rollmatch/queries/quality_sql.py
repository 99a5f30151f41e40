"""DuckDB SQL equivalents of the queries in `quality`."""

from rollmatch.queries import shared_sql as sql
from rollmatch.schemas import SIGNALS

_CONFIRMED_CONTACTS = f"SELECT * FROM contacts WHERE contact_boe_id IN (SELECT sboeid FROM ({sql.SERVED_VOTERS}))"

COUNT_ROWS_BY_STAGE_SQL = f"""
    WITH pairs AS ({sql.candidate_pairs()}), matches AS ({sql.MATCHES})
    SELECT 'voters_loaded' AS stage, count(*) AS row_count FROM voters
    UNION ALL SELECT 'voters_in_counties', count(*) FROM ({sql.SERVED_VOTERS})
    UNION ALL SELECT 'contacts_loaded', count(*) FROM contacts
    UNION ALL SELECT 'contacts_unknown', count(*) FROM ({sql.UNKNOWN_CONTACTS})
    UNION ALL SELECT 'last_name_pairs', count(*) FROM pairs WHERE pass_name = 'last_name'
    UNION ALL SELECT 'first_name_pairs', count(*) FROM pairs WHERE pass_name = 'first_name'
    UNION ALL SELECT 'distinct_pairs', count(DISTINCT (contact_id, voter_boe_id)) FROM pairs
    UNION ALL SELECT 'best_rows', count(*) FROM matches
    UNION ALL SELECT 'contacts_linked', count(DISTINCT contact_id) FROM matches"""

MEASURE_BLOCKING_RECALL_SQL = f"""
    WITH links AS (SELECT DISTINCT contact_id, contact_boe_id AS sboeid, 1 AS hit FROM ({_CONFIRMED_CONTACTS})),
    found AS (
        SELECT contact_id, sboeid,
            unnest(list(DISTINCT pass_name) || ['either']
                || if(count(DISTINCT pass_name) = 2, ['both'], [])) AS rule_name
        FROM ({sql.candidate_pairs(_CONFIRMED_CONTACTS)}) GROUP BY contact_id, sboeid)
    SELECT *, links_found / nullif(true_links, 0) AS recall,
        links_found / nullif(candidate_count, 0) AS pair_precision
    FROM (
        SELECT rule_name, (SELECT count(*) FROM links) AS true_links,
            count(contact_id) AS candidate_count, count(hit) AS links_found
        FROM (VALUES ('last_name'), ('first_name'), ('either'), ('both')) r(rule_name)
        LEFT JOIN found USING (rule_name) LEFT JOIN links USING (contact_id, sboeid)
        GROUP BY rule_name)"""

MEASURE_SCORE_THRESHOLDS_SQL = f"""
    SELECT *, true_positives / nullif(true_positives + false_positives, 0) AS pair_precision,
        true_positives / nullif(true_positives + false_negatives, 0) AS recall,
        2 * true_positives / nullif(2 * true_positives + false_positives + false_negatives, 0) AS f1
    FROM (
        SELECT min_score::INT AS min_score,
            count(*) FILTER (match_strength >= min_score AND is_match) AS true_positives,
            count(*) FILTER (match_strength >= min_score AND NOT is_match) AS false_positives,
            count(*) FILTER (match_strength < min_score AND is_match) AS false_negatives,
            count(*) FILTER (match_strength < min_score AND NOT is_match) AS true_negatives
        FROM range(8) t(min_score) LEFT JOIN ({sql.SCORED_PROPOSALS}) ON true GROUP BY min_score)"""

MEASURE_NICKNAME_GAIN_SQL = f"""
    SELECT a.match_type AS match_type_without, b.match_type AS match_type_with,
        count(*) AS contact_count,
        count(*) FILTER (b.match_strength > a.match_strength) AS score_raised,
        count(*) FILTER (a.voter_boe_id IS DISTINCT FROM b.voter_boe_id) AS voter_changed
    FROM ({sql.linked(use_nicknames=False)}) a JOIN ({sql.MATCHES}) b USING (contact_id)
    WHERE a.is_duplicate = 0 AND b.is_duplicate = 0 GROUP BY ALL"""

BACKTEST_LINKING_SQL = f"""
    WITH truth AS (
        SELECT contact_id, list(upper(contact_boe_id)) AS ids FROM ({_CONFIRMED_CONTACTS}) GROUP BY ALL),
    judged AS (
        SELECT contact_id,
            coalesce(any_value(match_type) FILTER (is_duplicate = 0), 'No candidate') AS match_type,
            bool_or(list_contains(ids, voter_boe_id) AND is_duplicate = 0) AS first_is_right,
            bool_or(list_contains(ids, voter_boe_id)) AS one_is_right
        FROM truth LEFT JOIN ({sql.linked(_CONFIRMED_CONTACTS)}) USING (contact_id) GROUP BY ALL)
    SELECT match_type, count(*) AS contact_count, count(*) FILTER (first_is_right) AS primary_right,
        count(*) FILTER (one_is_right) AS any_right, primary_right / contact_count AS accuracy
    FROM judged GROUP BY match_type"""

COUNT_SIGNAL_PATTERNS_SQL = f"""
    SELECT {sql.comma_separated(SIGNALS)}, match_strength, count(*) AS pair_count,
        count(DISTINCT contact_id) AS contact_count, count(*) FILTER (is_top) AS top_pairs
    FROM (
        SELECT *, match_strength = max(match_strength) OVER (PARTITION BY contact_id) AS is_top
        FROM (
            SELECT DISTINCT contact_id, voter_boe_id, {sql.comma_separated(SIGNALS)}, match_strength
            FROM ({sql.scored(sql.candidate_pairs())})))
    GROUP BY ALL"""
