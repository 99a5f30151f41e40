"""DuckDB SQL equivalents of the queries in `proposed_pairs`."""

from rollmatch.queries import shared_sql as sql
from rollmatch.schemas import BEST_PAIR_COLUMNS, PAIR_VOTER_SOURCES, SIGNALS

SURNAME_SIMILARITY_SQL = f"""
    WITH surnames AS (
        SELECT pair_id, upper(contact_last_name) AS a, upper(voter_last) AS b FROM review_pairs)
    SELECT pair_id, coalesce(similarity, 0) AS similarity,
        (coalesce(similarity, 0) >= 80)::INT AS fuzzy_last_name_match
    FROM surnames LEFT JOIN ({sql.compute_similarities("SELECT a, b FROM surnames")}) USING (a, b)"""

NICKNAME_AGREEMENT_SQL = f"""
    SELECT pair_id, (basis <> 'none')::INT AS nickname_match, basis FROM (
        SELECT pair_id, {sql.name_match_basis("contact_first_name", "voter_first")} AS basis
        FROM review_pairs)"""

UNIT_MATCH_STATUS_SQL = f"""
    SELECT pair_id, contact_apt_num_clean, voter_apt_num_clean,
        CASE WHEN contact_apt_num IS NULL THEN 'missing'
            WHEN contact_apt_num_clean = voter_apt_num_clean THEN 'match' ELSE 'differ' END
            AS unit_status
    FROM ({sql.standardize_pairs("SELECT * FROM review_pairs")})"""

SCORE_PAIR_SIGNALS_SQL = f"""
    SELECT pair_id, contact_id, contact_house_num, contact_street_name, contact_street_name_clean,
        voter_street_name_clean, contact_apt_num_clean, voter_apt_num_clean, {sql.comma_separated(SIGNALS)},
        match_strength
    FROM ({sql.SCORED_PROPOSALS})"""

_VOTER_COLUMNS = [*PAIR_VOTER_SOURCES, "voter_street_name_clean", "voter_apt_num_clean"]
_MASKS = sql.comma_separated(
    f"if(match_strength > 1, {name}, NULL) AS {name}"
    for name in _VOTER_COLUMNS
    if name not in ("voter_street_name", "voter_apt_num_clean")
)
_MASKED_PAIRS = f"""
    SELECT * REPLACE ({_MASKS}) FROM ({sql.SCORED_PROPOSALS})
    QUALIFY match_strength > 0
        OR pair_id = min(pair_id) OVER (PARTITION BY contact_id, match_strength)"""

MASK_WEAK_PAIRS_SQL = f"""
    SELECT pair_id, contact_id, match_strength, {sql.comma_separated(_VOTER_COLUMNS)} FROM ({_MASKED_PAIRS})"""

SELECT_BEST_PAIRS_SQL = f"""
    SELECT {sql.comma_separated(BEST_PAIR_COLUMNS)} FROM ({sql.select_best(sql.SCORED_PROPOSALS)})"""

RANK_BEST_PAIRS_SQL = f"""
    SELECT row_number() OVER (ORDER BY match_strength DESC, non_null_count DESC, contact_id,
            is_duplicate, voter_boe_id) AS list_position,
        contact_id, voter_boe_id, match_strength, non_null_count, is_duplicate,
        CASE WHEN match_strength >= 5 THEN 'strong' WHEN match_strength >= 1 THEN 'some'
            ELSE 'none' END AS score_band
    FROM ({SELECT_BEST_PAIRS_SQL})"""

LABEL_REVIEW_PAIRS_SQL = f"SELECT * EXCLUDE (best_rows) FROM ({sql.label_pairs(sql.select_best(_MASKED_PAIRS))})"

FIND_CONFLICTING_VERDICTS_SQL = f"""
    SELECT contact_id, voter_boe_id, count(*) FILTER (is_match) AS match_verdicts,
        count(*) FILTER (NOT is_match) AS nonmatch_verdicts,
        last(is_match ORDER BY proposed_at, pair_id) AS latest_verdict, max(match_strength) AS match_strength
    FROM ({sql.SCORED_PROPOSALS}) WHERE is_match IS NOT NULL
    GROUP BY contact_id, voter_boe_id HAVING count(DISTINCT is_match) = 2"""
