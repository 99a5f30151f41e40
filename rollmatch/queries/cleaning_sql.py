"""DuckDB reference SQL for the queries in `cleaning`."""

from rollmatch.queries import shared_sql as sql

SPLIT_CONTACT_ADDRESSES_SQL = f"""
    SELECT contact_id, contact_address1, {sql.house_number("contact_address1")} AS contact_house_num,
        {sql.street_name("contact_address1")} AS contact_street_name
    FROM contacts"""

NORMALIZE_STREET_NAMES_SQL = f"""
    SELECT side, street_name, {sql.clean_street("street_name")} AS street_name_clean,
        count(*) AS row_count
    FROM (
        SELECT 'contact' AS side, {sql.street_name("contact_address1")} AS street_name FROM contacts
        UNION ALL SELECT 'voter', upper(rstreetname) FROM voters)
    WHERE street_name IS NOT NULL GROUP BY side, street_name"""

NORMALIZE_UNIT_NUMBERS_SQL = f"""
    SELECT side, unit_text, {sql.clean_unit("unit_text")} AS unit_clean, count(*) AS row_count
    FROM (
        SELECT 'contact' AS side, contact_address2 AS unit_text FROM contacts
        UNION ALL SELECT 'voter', rapartment FROM voters)
    WHERE unit_text IS NOT NULL GROUP BY side, unit_text"""

CHECK_ZIP_ELIGIBILITY_SQL = f"""
    SELECT contact_id, contact_zip5, {sql.zip_key("contact_zip5")} AS zip_key,
        {sql.clean_zip("contact_zip5")} AS zip_clean, {sql.in_area("zip_clean")} AS in_area
    FROM contacts"""
