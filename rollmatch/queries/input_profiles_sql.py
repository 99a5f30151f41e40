"""DuckDB reference SQL for the queries in `input_profiles`."""

from rollmatch.queries import shared_sql as sql
from rollmatch.schemas import REGISTRY_COLUMNS

PARTY_ENROLLMENT_BY_COUNTY_SQL = f"""
    SELECT *, record_count / sum(record_count) OVER (PARTITION BY countycode) AS county_share FROM (
        SELECT countycode, {sql.party_label("enrollment")} AS party_label, count(*) AS record_count,
            count(DISTINCT sboeid) AS voter_count
        FROM voters GROUP BY ALL)"""

AUDIT_SERVICE_AREA_SQL = f"""
    SELECT countycode, count(*) AS record_count, count(*) FILTER ({sql.in_area("zip")}) AS records_in_area,
        coalesce({sql.SERVED_COUNTY_FILTER}, false) AS is_served,
        is_served <> (records_in_area / record_count > 0.5) AS settings_disagree
    FROM (SELECT countycode, {sql.clean_zip("rzip5")} AS zip FROM voters) GROUP BY countycode"""

PROFILE_REGISTRY_COLUMNS_SQL = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS column_name, coalesce(sum(n) FILTER (v IS NULL), 0)::BIGINT AS null_count,
        coalesce(sum(n) FILTER (v = ''), 0)::BIGINT AS empty_count,
        coalesce(sum(n) FILTER (v <> '') / sum(n), 0) AS filled_share,
        count(*) FILTER (v <> '') AS distinct_count, max(length(nullif(v, '')))::INT AS max_length,
        first(v ORDER BY n DESC, v) FILTER (v <> '') AS top_value,
        coalesce(max(n) FILTER (v <> ''), 0) AS top_count
    FROM (SELECT {name} AS v, count(*) AS n FROM voters GROUP BY ALL)"""
    for name in REGISTRY_COLUMNS
)

PROFILE_BLOCKS_SQL = f"""
    WITH c AS (
        SELECT unnest(['last_name', 'first_name']) AS pass_name,
            unnest([contact_last_name, contact_first_name]) AS block_name, contact_zip5 AS zip_key
        FROM ({sql.prepare_contacts(sql.UNKNOWN_CONTACTS)})),
    v AS (
        SELECT unnest(['last_name', 'first_name']) AS pass_name,
            unnest([voter_last, voter_first]) AS block_name, voter_zip AS zip_key
        FROM ({sql.prepare_voters(sql.SERVED_VOTERS)}))
    SELECT c.*, voter_rows, contact_rows * voter_rows AS pair_count,
        pair_count / sum(pair_count) OVER (PARTITION BY c.pass_name) AS pair_share,
        rank() OVER (PARTITION BY c.pass_name ORDER BY pair_count DESC) AS size_rank
    FROM (SELECT *, count(*) AS contact_rows FROM c GROUP BY ALL) c
    JOIN (SELECT *, count(*) AS voter_rows FROM v GROUP BY ALL) v ON c.pass_name = v.pass_name
        AND c.block_name = v.block_name AND c.zip_key IS NOT DISTINCT FROM v.zip_key"""

APPROX_FREQUENT_KEYS_SQL = f"""
    SELECT *, count(*) AS approx_count FROM (
        SELECT unnest(['zip', 'last_name', 'first_name', 'address']) AS key_kind,
            upper(unnest([{sql.zip_key("rzip5")}, lastname, firstname, {sql.zip_key("rzip5")}
                || '|' || nullif(raddnumber, '') || '|' || nullif(rstreetname, '')])) AS key_value
        FROM voters)
    WHERE key_value <> '' GROUP BY ALL HAVING approx_count * 1000 > (SELECT count(*) FROM voters)"""
