"""DuckDB SQL equivalents of the final `streams` results, computed over the full tables."""

from rollmatch.queries import shared_sql as sql
from rollmatch.schemas import CONTACT_COLUMNS, MATCH_SUMMARY_COLUMNS

STREAM_VOTER_FILE_LOAD_SQL = (
    f"SELECT * FROM ({sql.LATEST_LINES}) WHERE {sql.SERVED_COUNTY_FILTER}"
)

_IDENTITY_JOIN_CONDITION = f"""
    contact_first_name = upper(firstname) AND contact_last_name = upper(lastname)
    AND contact_zip5 = {sql.zip_key("rzip5")}"""
STREAM_WAITING_CONTACT_ALERTS_SQL = f"""
    WITH waiting AS (
        SELECT * FROM ({sql.prepare_contacts(sql.UNKNOWN_CONTACTS)})
        ANTI JOIN ({sql.SERVED_VOTERS}) ON {_IDENTITY_JOIN_CONDITION})
    SELECT DISTINCT contact_id, line_id, sboeid, enrollment, issued_at
    FROM waiting JOIN ({sql.VALID_LINES}) ON {_IDENTITY_JOIN_CONDITION} WHERE {sql.SERVED_COUNTY_FILTER}"""

STREAM_CONTACT_SPLIT_SQL = f"""
    SELECT {sql.comma_separated(CONTACT_COLUMNS)}, is_known, fetched_at,
        count(*) OVER (PARTITION BY contact_id) AS version_count
    FROM ({sql.contact_records(sql.CONTACT_PAGES)}) WHERE contact_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY contact_id
        ORDER BY fetched_at DESC, page_id DESC, record_no DESC) = 1"""

STREAM_NEW_SIGNUPS_SQL = f"""
    SELECT email_key, signup_first_name, signup_last_name, signup_zip_code,
        min(fetched_at) OVER email AS first_seen_at, max(fetched_at) OVER email AS last_seen_at,
        count(*) OVER email AS sightings
    FROM (
        SELECT *, {sql.email_key("signup_email")} AS email_key
        FROM ({sql.signup_records(sql.SIGNUP_PAGES)}))
    WHERE email_key IS NOT NULL WINDOW email AS (PARTITION BY email_key)
    QUALIFY row_number() OVER (PARTITION BY email_key ORDER BY fetched_at, page_id, record_no) = 1"""

STREAM_DOWNLOAD_PROGRESS_SQL = f"""
    SELECT source, to_timestamp(floor(epoch(fetched_at) / 3600) * 3600) AS hour_start,
        count(*) AS page_count, count(*) FILTER (size IS NULL) AS bad_pages,
        count(*) FILTER (size = 0) AS empty_pages, coalesce(sum(size), 0)::BIGINT AS record_count
    FROM ({sql.ALL_PAGES}) GROUP BY ALL"""

STREAM_LINK_CONTACTS_SQL = f"""
    SELECT {sql.comma_separated(MATCH_SUMMARY_COLUMNS)} FROM ({sql.MATCHES}) WHERE is_duplicate = 0"""

STREAM_BEST_PAIR_SQL = f"""
    SELECT contact_id, pair_id, voter_boe_id, proposed_at, match_strength,
        count(*) OVER (PARTITION BY contact_id) AS pair_count,
        count(DISTINCT voter_boe_id) OVER (PARTITION BY contact_id, match_strength) AS top_voters,
        top_voters > 1 AND match_strength >= 5 AS is_contested
    FROM review_pairs JOIN (SELECT pair_id, match_strength FROM ({sql.SCORED_PROPOSALS})) USING (pair_id)
    QUALIFY row_number() OVER (PARTITION BY contact_id
        ORDER BY match_strength DESC, proposed_at, pair_id) = 1"""
