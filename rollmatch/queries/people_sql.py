"""DuckDB SQL equivalents of the queries in `people`."""

from rollmatch.queries import shared_sql as sql
from rollmatch.queries.voter_files_sql import STANDARDIZE_REGISTRY_SQL
from rollmatch.schemas import CONTACT_COLUMNS

FIND_DUPLICATE_REGISTRATIONS_SQL = f"""
    SELECT {sql.name_key("lastname")} AS voter_last, {sql.name_key("firstname")} AS voter_first, dob,
        list_sort(list(DISTINCT sboeid)) AS sboeids, count(DISTINCT sboeid) AS id_count,
        count(DISTINCT sboeid) FILTER (status = 'A') AS active_ids,
        count(DISTINCT {sql.zip_key("rzip5")}) AS zip_count
    FROM voters
    WHERE voter_last IS NOT NULL AND voter_first IS NOT NULL
        AND regexp_full_match(dob, '[0-9]{{8}}') AND dob >= '19000101'
    GROUP BY ALL HAVING id_count > 1"""

GROUP_VOTER_HOUSEHOLDS_SQL = f"""
    WITH homes AS (
        SELECT voter_zip AS zip_key, voter_house_number AS house_number,
            voter_street_name_clean AS street_name_clean,
            coalesce(voter_apt_num_clean, '') AS unit_clean,
            count(DISTINCT sboeid) AS voter_count, count(DISTINCT voter_last) AS surname_count
        FROM ({STANDARDIZE_REGISTRY_SQL})
        WHERE zip_key <> '' AND house_number <> '' AND street_name_clean <> '' GROUP BY ALL),
    members AS (
        SELECT {sql.zip_key("contact_zip5")} AS zip_key,
            {sql.house_number("contact_address1")} AS house_number,
            {sql.clean_street(sql.street_name("contact_address1"))} AS street_name_clean,
            coalesce({sql.clean_unit("contact_address2")}, '') AS unit_clean, contact_id
        FROM contacts)
    SELECT homes.*, count(DISTINCT contact_id) AS contact_count
    FROM homes LEFT JOIN members USING (zip_key, house_number, street_name_clean, unit_clean)
    GROUP BY ALL"""

RECONCILE_CONTACTS_AND_SIGNUPS_SQL = f"""
    WITH c AS (
        SELECT {sql.email_key("contact_email")} AS email_key, count(DISTINCT contact_id) AS people,
            min(contact_id) AS lowest_contact_id, count(contact_boe_id) > 0 AS has_id,
            list({sql.name_key("contact_last_name")}) AS surnames
        FROM contacts WHERE email_key IS NOT NULL GROUP BY ALL),
    s AS (
        SELECT {sql.email_key("signup_email")} AS email_key, count(*) AS entries,
            list({sql.name_key("signup_last_name")}) AS surnames
        FROM signups WHERE email_key IS NOT NULL GROUP BY ALL)
    SELECT email_key,
        CASE WHEN entries IS NULL THEN 'contacts_only' WHEN people IS NULL THEN 'signups_only'
            ELSE 'both' END AS presence,
        coalesce(people, 0) AS contact_count, coalesce(entries, 0) AS signup_rows, lowest_contact_id,
        coalesce(has_id, false) AS has_voter_id,
        coalesce(list_has_any(c.surnames, s.surnames), false) AS surname_agrees
    FROM c FULL JOIN s USING (email_key)"""

_SHARED_KEYS = f"""
    WITH holders AS (
        SELECT * FROM (
            SELECT contact_id, 'email ' || {sql.email_key("contact_email")} AS key FROM contacts
            UNION SELECT contact_id, 'phone ' || right(digits, 10) FROM (
                SELECT *, regexp_replace(contact_phone_number, '[^0-9]', '', 'g') AS digits
                FROM contacts) WHERE length(digits) >= 10)
        QUALIFY count(*) OVER (PARTITION BY key) <= 10)
    SELECT a.contact_id, b.contact_id FROM holders a JOIN holders b USING (key)"""
CLUSTER_DUPLICATE_CONTACTS_SQL = f"""
    SELECT node AS contact_id, root AS cluster_id, count(*) OVER (PARTITION BY root) AS cluster_size
    FROM ({sql.connected_components("SELECT contact_id FROM contacts", _SHARED_KEYS)})"""

MERGE_DUPLICATE_CONTACTS_SQL = f"""
    SELECT cluster_id, cluster_size, {sql.comma_separated(CONTACT_COLUMNS)},
        {sql.count_non_null(CONTACT_COLUMNS)} AS non_null_count,
        count(DISTINCT {sql.name_key("contact_boe_id")}) OVER (PARTITION BY cluster_id) AS noted_ids,
        noted_ids > 1 AS needs_review
    FROM contacts JOIN ({CLUSTER_DUPLICATE_CONTACTS_SQL}) USING (contact_id)
    QUALIFY row_number() OVER (PARTITION BY cluster_id
        ORDER BY non_null_count DESC, contact_id DESC, {sql.comma_separated(CONTACT_COLUMNS[1:])}) = 1"""

_NODES = """
    SELECT 'C:' || contact_id FROM contacts
    UNION SELECT 'V:' || upper(sboeid) FROM voters WHERE sboeid <> ''"""
_PERSON_LINKS = f"""
    SELECT 'C:' || contact_id, 'V:' || upper(sboeid)
    FROM contacts JOIN voters ON upper(contact_boe_id) = upper(nullif(sboeid, ''))
    UNION SELECT 'C:' || contact_id, 'V:' || voter_boe_id
    FROM ({sql.MATCHES}) WHERE match_type = 'Perfect match' AND voter_boe_id IS NOT NULL
    UNION SELECT 'V:' || upper(one), 'V:' || upper(other)
    FROM ({FIND_DUPLICATE_REGISTRATIONS_SQL}), unnest(sboeids) a(one), unnest(sboeids) b(other)
    WHERE one <> '' AND other <> ''"""
RESOLVE_PERSON_IDENTITIES_SQL = f"""
    SELECT node AS node_id, root AS person_key,
        count(*) FILTER (node LIKE 'C:%') OVER (PARTITION BY root) AS contact_count,
        count(*) FILTER (node LIKE 'V:%') OVER (PARTITION BY root) AS voter_count
    FROM ({sql.connected_components(_NODES, _PERSON_LINKS)})"""
