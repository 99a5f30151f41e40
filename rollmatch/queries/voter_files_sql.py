"""DuckDB SQL equivalents of the `voter_files` queries."""

from rollmatch.queries import shared_sql as sql
from rollmatch.schemas import REGISTRY_COLUMNS

_COLUMNS = sql.comma_separated(REGISTRY_COLUMNS)

LOAD_VOTER_FILE_SQL = (
    f"SELECT {_COLUMNS} FROM ({sql.VALID_LINES}) WHERE {sql.SERVED_COUNTY_FILTER}"
)

QUARANTINE_VOTER_LINES_SQL = f"""
    SELECT line_id, file_name, line_no, field_count, line_text
    FROM ({sql.SPLIT_LINES}) WHERE field_count <> 47"""

RESTRICT_REGISTRY_IN_PLACE_SQL = sql.SERVED_VOTERS

STANDARDIZE_REGISTRY_SQL = f"""
    SELECT *, count(*) AS record_count FROM (
        SELECT sboeid, nullif(countycode, '') AS countycode,
            upper(nullif(firstname, '')) AS voter_first, upper(nullif(lastname, '')) AS voter_last,
            {sql.zip_key("rzip5")} AS voter_zip, upper(nullif(raddnumber, '')) AS voter_house_number,
            {sql.clean_street("nullif(rstreetname, '')")} AS voter_street_name_clean,
            {sql.clean_unit("nullif(rapartment, '')")} AS voter_apt_num_clean
        FROM voters)
    GROUP BY ALL"""

CURRENT_VOTER_RECORDS_SQL = f"""
    SELECT *, count(*) OVER (PARTITION BY sboeid) AS record_count FROM voters
    QUALIFY row_number() OVER (PARTITION BY sboeid ORDER BY status IS NOT DISTINCT FROM 'P',
        regdate DESC NULLS LAST, {sql.count_non_null(REGISTRY_COLUMNS)} DESC, {_COLUMNS}) = 1"""

MERGE_VOTER_DELIVERY_SQL = f"""
    WITH winners AS ({sql.LATEST_LINES})
    SELECT {_COLUMNS}, if(sboeid IN (SELECT sboeid FROM voters), 'updated', 'inserted') AS origin
    FROM winners
    UNION ALL SELECT *, 'kept' FROM voters ANTI JOIN winners USING (sboeid)"""

_DIFFERENCES = sql.comma_separated(
    f"if(coalesce(w.{name}, '') <> coalesce(s.{name}, ''), '{name}', NULL)"
    for name in REGISTRY_COLUMNS
)
DIFF_VOTER_DELIVERY_SQL = f"""
    SELECT sboeid, line_id,
        CASE WHEN is_new THEN 'new' WHEN changed_columns = [] THEN 'unchanged' ELSE 'changed' END
            AS change_kind,
        changed_columns,
        is_new OR list_has_any(changed_columns, ['lastname', 'firstname', 'raddnumber',
            'rstreetname', 'rapartment', 'rzip5', 'countycode']) AS affects_matching
    FROM (
        SELECT w.sboeid, line_id, s.sboeid IS NULL AS is_new,
            [c for c in [{_DIFFERENCES}] if c IS NOT NULL AND s.sboeid IS NOT NULL] AS changed_columns
        FROM ({sql.LATEST_LINES}) w
        LEFT JOIN ({CURRENT_VOTER_RECORDS_SQL}) s ON w.sboeid = s.sboeid)"""
