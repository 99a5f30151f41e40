"""DuckDB reference SQL for the queries in `downloads`."""

from rollmatch.queries import shared_sql as sql
from rollmatch.schemas import CONTACT_COLUMNS, CONTACT_TEXT_COLUMNS

_COLUMNS = sql.comma_separated(CONTACT_COLUMNS)
_DOWNLOADED_CONTACTS = sql.contact_records(
    sql.select_pages_to_ingest(sql.CONTACT_PAGES)
)

SPLIT_DOWNLOADED_CONTACTS_SQL = (
    f"SELECT page_id, record_no, {_COLUMNS}, is_known FROM ({_DOWNLOADED_CONTACTS})"
)

CAPPED_CONTACT_DOWNLOAD_SQL = f"""
    SELECT page_id, record_no, download_id,
        row_number() OVER (PARTITION BY download_id ORDER BY page_offset, record_no) - 1
            AS download_position,
        contact_id, contact_boe_id, is_known
    FROM ({_DOWNLOADED_CONTACTS}) QUALIFY download_position - record_no < 200"""

EXPORT_SIGNUPS_SQL = f"""
    SELECT row_number() OVER (ORDER BY download_id, page_offset, record_no) - 1 AS row_index,
        COLUMNS('^signup_')
    FROM ({sql.signup_records(sql.select_pages_to_ingest(sql.SIGNUP_PAGES))})"""

AUDIT_PAGE_DOWNLOADS_SQL = f"""
    WITH flagged AS (
        SELECT *, coalesce(page_id = max(page_id) FILTER (size IS NOT NULL)
            OVER (PARTITION BY source, download_id, page_offset), false) AS counts
        FROM ({sql.ALL_PAGES})),
    ended AS (
        SELECT *, min(page_offset) FILTER (counts AND size = 0)
            OVER (PARTITION BY source, download_id) AS end_offset
        FROM flagged)
    SELECT * EXCLUDE (offsets),
        len([o for o in range(0, end_offset, 100) if o NOT IN offsets]) AS missing_pages,
        coalesce(list_has_all(offsets, range(0, end_offset, 100)), false) AS is_complete
    FROM (
        SELECT source, download_id, count(*) AS page_count,
            count(*) FILTER (size IS NULL) AS bad_pages,
            count(size) FILTER (NOT counts) AS superseded_pages, end_offset,
            coalesce(sum(size) FILTER (counts AND coalesce(page_offset < end_offset, true)), 0)::BIGINT
                AS records_taken,
            coalesce(sum(size) FILTER (counts AND page_offset > end_offset), 0)::BIGINT
                AS records_beyond,
            list(page_offset) FILTER (counts) AS offsets
        FROM ended GROUP BY source, download_id, end_offset)"""

FLATTEN_CUSTOM_PROPERTIES_SQL = f"""
    SELECT page_id, record_no, property_name, {sql.RECORD_ID} AS contact_id,
        json_type(record, path) = 'ARRAY' AS is_list,
        if(is_list, json_array_length(record, path), 1)::INT AS item_count,
        {sql.label("path")} AS label
    FROM (
        SELECT *, '$.custom_user_properties."' || property_name || '"' AS path FROM (
            SELECT *, unnest(json_keys(record, '$.custom_user_properties')) AS property_name
            FROM ({sql.records(sql.CONTACT_PAGES)})))
    WHERE json_type(record, path) <> 'NULL'"""

RELOAD_CONTACT_EXPORT_SQL = f"""
    SELECT row_number() OVER (ORDER BY {_COLUMNS}) - 1 AS row_index, * FROM (
        SELECT contact_id, {sql.comma_separated(f"nullif({c}, '') AS {c}" for c in CONTACT_TEXT_COLUMNS)}
        FROM contacts)"""

UPSERT_CONTACTS_SQL = f"""
    WITH winners AS (
        SELECT {_COLUMNS} FROM ({_DOWNLOADED_CONTACTS}) WHERE contact_id IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY contact_id
            ORDER BY fetched_at DESC, page_id DESC, record_no DESC) = 1)
    SELECT *, if(contact_id IN (SELECT contact_id FROM contacts), 'updated', 'inserted') AS origin
    FROM winners
    UNION ALL SELECT *, 'kept' FROM contacts ANTI JOIN winners USING (contact_id)"""
