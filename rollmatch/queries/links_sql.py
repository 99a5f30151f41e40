"""DuckDB reference SQL for the queries in `links`."""

from rollmatch.queries import shared_sql as sql
from rollmatch.queries.downloads_sql import SPLIT_DOWNLOADED_CONTACTS_SQL
from rollmatch.queries.voter_files_sql import (
    LOAD_VOTER_FILE_SQL,
    MERGE_VOTER_DELIVERY_SQL,
)
from rollmatch.schemas import MATCH_SUMMARY_COLUMNS, PAIR_COLUMNS

_MATCH_STATE_COLUMNS = (
    "voter_boe_id",
    "match_strength",
    "match_type",
    "registration_outcome",
)

BUILD_CANDIDATE_PAIRS_SQL = (
    f"SELECT {sql.comma_separated(PAIR_COLUMNS)} FROM ({sql.candidate_pairs()})"
)

LINK_CONTACTS_SQL = f"SELECT * EXCLUDE (best_rows) FROM ({sql.MATCHES})"

_DOWNLOADED_UNKNOWN = f"""
    SELECT * FROM ({SPLIT_DOWNLOADED_CONTACTS_SQL}) WHERE NOT is_known AND contact_id IS NOT NULL"""
LINK_FROM_RAW_SOURCES_SQL = f"""
    SELECT contact_id, voter_boe_id, contact_zip5, match_strength, non_null_count, is_duplicate,
        match_type, registration_outcome
    FROM ({sql.linked(_DOWNLOADED_UNKNOWN, LOAD_VOTER_FILE_SQL)})"""

_SIGNUPS_AS_CONTACTS = """
    SELECT contact_id, signup_first_name AS contact_first_name,
        signup_last_name AS contact_last_name, signup_phone_number AS contact_phone_number,
        signup_email AS contact_email, signup_address AS contact_address1,
        NULL::VARCHAR AS contact_address2, signup_zip_code AS contact_zip5
    FROM people"""
LINK_SIGNUPS_SQL = f"""
    WITH people AS MATERIALIZED (
        SELECT *, row_number() OVER () AS contact_id FROM (
            SELECT signup_first_name, signup_last_name, signup_phone_number, signup_email,
                signup_address, signup_zip_code, count(*) AS signup_rows
            FROM signups GROUP BY ALL))
    SELECT people.* EXCLUDE (contact_id), coalesce(best_rows, 0) AS best_rows, {sql.comma_separated(_MATCH_STATE_COLUMNS)}
    FROM people LEFT JOIN ({sql.linked(_SIGNUPS_AS_CONTACTS)}) m
        ON m.contact_id = people.contact_id AND is_duplicate = 0"""

LINK_WITHOUT_MISSING_CREDIT_SQL = f"""
    SELECT {sql.comma_separated(MATCH_SUMMARY_COLUMNS)}
    FROM ({sql.linked(missing_agrees=False)}) WHERE is_duplicate = 0"""

WRITE_BACK_MATCHES_SQL = f"""
    SELECT c.* REPLACE (
            coalesce(registration_outcome, contact_registration_status) AS contact_registration_status,
            coalesce(voter_boe_id, contact_boe_id) AS contact_boe_id),
        voter_boe_id IS NOT NULL AS was_filled
    FROM contacts c LEFT JOIN ({sql.MATCHES}) m
        ON m.contact_id = c.contact_id AND c.contact_boe_id IS NULL AND best_rows = 1
        AND match_type IN ('Perfect match', 'Strong match') AND voter_boe_id IS NOT NULL"""

_MERGED_SERVED = (
    f"SELECT * FROM ({MERGE_VOTER_DELIVERY_SQL}) WHERE {sql.SERVED_COUNTY_FILTER}"
)
RELINK_AFTER_DELIVERY_SQL = f"""
    WITH o AS (SELECT * FROM ({sql.MATCHES}) WHERE is_duplicate = 0),
    n AS (SELECT * FROM ({sql.linked(voters=_MERGED_SERVED)}) WHERE is_duplicate = 0)
    SELECT coalesce(o.contact_id, n.contact_id) AS contact_id,
        CASE WHEN o.contact_id IS NULL THEN 'gained' WHEN n.contact_id IS NULL THEN 'lost'
            ELSE 'changed' END AS change_kind,
        {sql.comma_separated(f"o.{name} AS old_{name}" for name in _MATCH_STATE_COLUMNS)},
        {sql.comma_separated(f"n.{name} AS new_{name}" for name in _MATCH_STATE_COLUMNS)}
    FROM o FULL JOIN n ON o.contact_id = n.contact_id
    WHERE {" OR ".join(f"o.{name} IS DISTINCT FROM n.{name}" for name in _MATCH_STATE_COLUMNS)}"""

_NON_REJECTED_PAIRS = (
    "SELECT * EXCLUDE (voter, is_match) FROM judged WHERE is_match IS NOT false"
)
RESUME_LINKS_WITH_VERDICTS_SQL = f"""
    WITH verdicts AS (
        SELECT *, upper(voter_boe_id) AS voter FROM review_pairs
        WHERE is_match IS NOT NULL AND voter_boe_id <> ''
        QUALIFY row_number() OVER (PARTITION BY contact_id, voter ORDER BY proposed_at DESC, pair_id DESC) = 1),
    confirmed AS (
        FROM verdicts WHERE is_match
        QUALIFY row_number() OVER (PARTITION BY contact_id ORDER BY proposed_at DESC, pair_id DESC) = 1),
    judged AS MATERIALIZED (
        SELECT s.*, voter, is_match FROM ({BUILD_CANDIDATE_PAIRS_SQL}) s
        LEFT JOIN verdicts v ON v.contact_id = s.contact_id AND voter = upper(s.voter_boe_id)),
    chosen AS (FROM ({sql.label_pairs(sql.select_best(sql.scored(_NON_REJECTED_PAIRS)))}) WHERE is_duplicate = 0)
    SELECT contact_id, coalesce(c.voter, m.voter_boe_id) AS voter_boe_id,
        if(c.voter IS NULL, coalesce(match_type, 'No match'), 'Confirmed') AS match_type,
        if(c.voter IS NULL, coalesce(registration_outcome, 'Not Registered'),
            {sql.party_label("c.party_enrollment")}) AS registration_outcome,
        coalesce(rejected, 0) AS rejected_voters
    FROM (SELECT contact_id, count(DISTINCT voter) FILTER (NOT is_match) AS rejected FROM judged GROUP BY ALL)
    FULL JOIN confirmed c USING (contact_id) LEFT JOIN chosen m USING (contact_id)"""
