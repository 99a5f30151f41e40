"""DuckDB SQL equivalents of the queries in `reports`."""

from rollmatch.queries import shared_sql as sql
from rollmatch.queries.links_sql import WRITE_BACK_MATCHES_SQL
from rollmatch.queries.voter_files_sql import CURRENT_VOTER_RECORDS_SQL

LIST_AMBIGUOUS_CONTACTS_SQL = f"""
    SELECT contact_id, match_strength, count(*) AS tied_rows,
        list_sort(list_distinct(list(voter_boe_id))) AS voter_boe_ids,
        count(DISTINCT voter_boe_id) = 1 AS single_voter,
        count(DISTINCT party_enrollment) > 1 AS parties_differ
    FROM ({sql.MATCHES}) WHERE match_strength >= 5 GROUP BY ALL HAVING tied_rows > 1"""

SUMMARIZE_MATCHES_BY_ZIP_SQL = f"""
    SELECT *, (sum(contact_count) OVER (PARTITION BY contact_zip5))::BIGINT AS zip_contacts,
        contact_count / zip_contacts AS zip_share
    FROM (
        SELECT contact_zip5, match_type, registration_outcome, count(*) AS contact_count,
            avg(match_strength) AS mean_strength
        FROM ({sql.MATCHES}) WHERE is_duplicate = 0 GROUP BY ALL)"""

FIND_VOTERS_CLAIMED_TWICE_SQL = f"""
    SELECT voter_boe_id, list_sort(list(DISTINCT contact_id)) AS contact_ids,
        count(DISTINCT contact_id) AS contact_count,
        count(DISTINCT contact_id) FILTER (noted) AS noted_count,
        count(DISTINCT contact_id) FILTER (NOT noted) AS linked_count
    FROM (
        SELECT {sql.name_key("contact_boe_id")} AS voter_boe_id, contact_id, true AS noted FROM contacts
        UNION ALL SELECT {sql.name_key("voter_boe_id")}, contact_id, false
        FROM ({sql.MATCHES}) WHERE match_type IN ('Perfect match', 'Strong match'))
    WHERE voter_boe_id IN (SELECT {sql.name_key("sboeid")} FROM voters)
    GROUP BY ALL HAVING contact_count > 1"""

SAMPLE_MATCHES_FOR_REVIEW_SQL = f"""
    SELECT contact_id, voter_boe_id, match_strength, match_type,
        (row_number() OVER (PARTITION BY match_type ORDER BY sha256(contact_id::VARCHAR)))::INT
            AS draw_no,
        count(*) OVER (PARTITION BY match_type) AS stratum_size,
        stratum_size / least(stratum_size, 50) AS sample_weight
    FROM ({sql.MATCHES}) WHERE is_duplicate = 0 QUALIFY draw_no <= 50"""

VERIFY_KNOWN_CONTACTS_SQL = f"""
    WITH compared AS MATERIALIZED (
        SELECT contact_id, contact_boe_id, serial, status, upper(contact_last_name) AS a,
            upper(lastname) AS b, {sql.name_match_basis("contact_first_name", "firstname")} AS basis
        FROM contacts LEFT JOIN (SELECT *, row_number() OVER () AS serial FROM voters)
            ON {sql.normalize_text("contact_boe_id")} = {sql.normalize_text("sboeid")}
        WHERE contact_boe_id IS NOT NULL)
    SELECT contact_id, contact_boe_id, count(DISTINCT serial) AS record_count, CASE
        WHEN count(serial) = 0 THEN 'id_not_found'
        WHEN count(*) FILTER (fits) = 0 THEN 'name_conflict'
        WHEN bool_and(status IS NOT DISTINCT FROM 'P') FILTER (fits) THEN 'purged'
        ELSE 'confirmed' END AS verdict
    FROM (
        SELECT *, basis <> 'none' AND similarity >= 80 AS fits
        FROM compared LEFT JOIN ({sql.compute_similarities("SELECT a, b FROM compared")}) USING (a, b))
    GROUP BY contact_id, contact_boe_id"""

FIND_STALE_STATUSES_SQL = f"""
    WITH keyed AS (SELECT * REPLACE ({sql.name_key("sboeid")} AS sboeid) FROM voters)
    SELECT DISTINCT contact_id, sboeid, contact_registration_status AS noted_status,
        {sql.party_label("code")} AS current_status, coalesce(status = 'P', false) AS is_purged
    FROM (SELECT *, {sql.normalize_text("contact_registration_status")} AS noted FROM contacts) JOIN (
        WITH voters AS (FROM keyed)
        SELECT *, {sql.name_key("enrollment")} AS code FROM ({CURRENT_VOTER_RECORDS_SQL})
    ) ON {sql.name_key("contact_boe_id")} = sboeid
    WHERE code IS NOT NULL AND if(noted = 'OTHER', code IN ('DEM', 'REP', 'BLK'),
        noted IN ('DEMOCRAT', 'UNAFFILIATED', 'WFP', 'REPUBLICAN', 'NOT REGISTERED')
        AND noted <> upper(current_status))"""

_ELECTIONS = f"""
    SELECT DISTINCT sboeid, left(entry, 4)::INT AS election_year,
        regexp_extract(entry, ' (..)', 1) AS election_kind
    FROM (SELECT sboeid, {sql.normalize_text("part")} AS entry
          FROM (SELECT sboeid, unnest(string_split(voterhistory, ';')) AS part FROM records))
    WHERE regexp_matches(entry, '^([0-9]{{4}}|[0-9]{{8}}) [A-Z][A-Z]')"""

_PROFILES = f"""
    WITH records AS MATERIALIZED ({CURRENT_VOTER_RECORDS_SQL}), elections AS ({_ELECTIONS}),
    named AS (
        SELECT DISTINCT contact_id, sboeid FROM ({WRITE_BACK_MATCHES_SQL})
        JOIN records ON {sql.name_key("contact_boe_id")} = {sql.name_key("sboeid")})"""

APPEND_VOTER_PROFILES_SQL = f"""{_PROFILES}
    SELECT contact_id, sboeid, status, enrollment, countycode, ed, ld, cd, sd, ad,
        (count(*) FILTER (election_kind = 'GE'))::INT AS general_votes,
        (count(*) FILTER (election_kind = 'PR'))::INT AS primary_votes, max(election_year) AS last_vote_year
    FROM named JOIN records USING (sboeid) LEFT JOIN elections USING (sboeid) GROUP BY ALL"""

COMPARE_TURNOUT_BY_DISTRICT_SQL = f"""{_PROFILES}
    SELECT ad, election_year, election_kind, any_value(voters_there) AS voter_count, count(*) AS voted_count,
        any_value(linked_there) AS linked_count, count(*) FILTER (is_linked) AS linked_voted,
        voted_count / voter_count AS turnout, linked_voted / nullif(linked_count, 0) AS linked_turnout
    FROM (
        SELECT *, count(*) OVER (PARTITION BY ad) AS voters_there,
            count(*) FILTER (is_linked) OVER (PARTITION BY ad) AS linked_there
        FROM (SELECT *, sboeid IN (SELECT sboeid FROM named) AS is_linked FROM records WHERE {sql.SERVED_COUNTY_FILTER})
    ) JOIN elections USING (sboeid)
    GROUP BY ad, election_year, election_kind"""
