"""DuckDB reference SQL for the queries in `missed_contacts`."""

from rollmatch.queries import shared_sql as sql

_CONTACTS = sql.prepare_contacts(sql.UNKNOWN_CONTACTS)
_FIRST_NAMES_AGREE = (
    f"{sql.name_match_basis('contact_first_name', 'firstname')} <> 'none'"
)

_SAME_HOUSE = f"""
    SELECT * FROM ({_CONTACTS}) JOIN ({sql.prepare_voters(sql.SERVED_VOTERS)})
        ON upper(contact_zip5) = upper(voter_zip)
        AND {sql.house_number("contact_address1")} = voter_house_number"""
LINK_BY_ADDRESS_SQL = f"""
    SELECT contact_id, sboeid, max(match_strength) AS match_strength,
        NOT bool_or(first_name_match = 1 OR last_name_match = 1) AS missed_by_names
    FROM ({sql.scored(_SAME_HOUSE)})
    WHERE contact_street_name_clean = nullif(voter_street_name_clean, '')
        AND 1 IN (nickname_match, fuzzy_last_name_match)
    GROUP BY ALL"""

LINK_BY_PREVIOUS_NAME_SQL = f"""
    SELECT contact_id, sboeid, {sql.name_key("contact_last_name")} AS former_surname,
        min({sql.name_key("lastname")}) AS current_surname
    FROM ({sql.UNKNOWN_CONTACTS}) JOIN voters
        ON {sql.name_key("contact_last_name")} = {sql.name_key("split_part(prevname, ',', 1)")}
        AND {sql.zip_key("contact_zip5")} = {sql.zip_key("rzip5")}
    WHERE {_FIRST_NAMES_AGREE} GROUP BY ALL"""

LINK_MOVED_CONTACTS_SQL = f"""
    SELECT DISTINCT contact_id, sboeid, {sql.zip_key("rzip5")} AS voter_zip,
        {sql.in_area("voter_zip")} AS lives_in_area
    FROM ({sql.UNKNOWN_CONTACTS}) JOIN (SELECT *, split_part(prevaddress, ',', 1) AS former FROM voters)
        ON {sql.name_key("contact_last_name")} = {sql.name_key("lastname")}
        AND {sql.house_number("contact_address1")} = {sql.house_number("former")}
    WHERE {_FIRST_NAMES_AGREE} AND {sql.clean_street(sql.street_name("contact_address1"))}
        = nullif({sql.clean_street(sql.street_name("former"))}, '')"""

EXPLAIN_UNMATCHED_CONTACTS_SQL = f"""
    WITH people AS ({_CONTACTS})
    SELECT contact_id, CASE
        WHEN count(contact_first_name) + count(contact_last_name) = 0 THEN 'no_name'
        WHEN contact_id IN (SELECT contact_id FROM ({sql.candidate_pairs(voters="FROM voters")}))
            THEN 'other_county'
        WHEN contact_id IN (
            SELECT contact_id FROM people JOIN ({sql.prepare_voters(sql.SERVED_VOTERS)})
                ON contact_first_name = voter_first AND contact_last_name = voter_last)
            THEN 'other_zip'
        ELSE 'not_found' END AS reason
    FROM people ANTI JOIN ({sql.candidate_pairs()}) USING (contact_id) GROUP BY contact_id"""

SUGGEST_SURNAME_CORRECTIONS_SQL = f"""
    WITH registered AS (
        SELECT {sql.name_key("lastname")} AS spelling, count(DISTINCT sboeid) AS bearers
        FROM voters GROUP BY ALL),
    unseen AS (
        SELECT * FROM (
            SELECT {sql.name_key("contact_last_name")} AS surname,
                count(DISTINCT contact_id) AS contact_count
            FROM contacts GROUP BY ALL)
        ANTI JOIN registered ON surname = spelling WHERE surname IS NOT NULL),
    typed_cuts AS (
        SELECT surname, cut, left(surname, i) AS head, substr(surname, i + cut + 1) AS tail
        FROM unseen, (VALUES (0), (1)) c(cut), range(length(surname) - cut + 1) p(i)),
    registered_cuts AS (
        SELECT spelling, bearers, cut, left(spelling, i) AS head, substr(spelling, i + cut + 1) AS tail
        FROM registered, (VALUES (0), (1)) c(cut), range(length(spelling) - cut + 1) p(i)),
    choices AS (
        SELECT DISTINCT surname, spelling, bearers
        FROM typed_cuts JOIN registered_cuts USING (head, tail))
    SELECT surname, contact_count, count(spelling) AS option_count,
        first(spelling ORDER BY bearers DESC, spelling) AS suggestion,
        max(bearers) AS suggestion_voters
    FROM unseen LEFT JOIN choices USING (surname) GROUP BY ALL"""
