"""Shared SQL fragments for the DuckDB reference queries.

The queries implement each rule directly, pair by pair, and are not optimized for scale. They share
only column lists with the Spark code, so they serve as an independent check on its results.
"""

from rollmatch.schemas import (
    MATCH_COLUMNS,
    PAIR_COLUMNS,
    REGISTRY_COLUMNS,
    SCORED_COLUMNS,
    SIGNALS,
)

SERVED_COUNTY_FILTER = "countycode IN ('24', '31', '41', '43', '60')"

_WHITESPACE_PATTERN = r"[\t-\r\x{85}\pZ]"
_STREET_TYPES = (
    "ALLEY|ALY|AVENUE|AVE|BOULEVARD|BLVD|CIRCLE|CIR|COURT|CT|DRIVE|DR|EXPRESSWAY|EXPY|HIGHWAY|HWY|"
    "LANE|LN|LOOP|PARKWAY|PKWY|PLACE|PL|PLAZA|PLZ|ROAD|RD|SQUARE|SQ|STATION|STN|STREET|ST|"
    "TERRACE|TER|WAY"
)
_FLOOR_WORDS = "1ST|2ND|3RD|B|BASEMENT|FL|FLOOR|FLR|LOWER|PENTHOUSE|PH|UPPER"


def comma_separated(columns) -> str:
    return ", ".join(columns)


def count_non_null(columns) -> str:
    return " + ".join(f"({name} IS NOT NULL)::INT" for name in columns)


def strip_whitespace(text: str) -> str:
    return f"regexp_replace({text}, '^{_WHITESPACE_PATTERN}+|{_WHITESPACE_PATTERN}+$', '', 'g')"


def normalize_text(text: str) -> str:
    return f"upper({strip_whitespace(text)})"


def name_key(text: str) -> str:
    return f"nullif({normalize_text(text)}, '')"


def email_key(text: str) -> str:
    return f"nullif(lower({strip_whitespace(text)}), '')"


def zip_key(text: str) -> str:
    return f"left(nullif({text}, ''), 5)"


def house_number(address: str) -> str:
    return rf"nullif(regexp_extract({address}, '^(\p{{Nd}}+){_WHITESPACE_PATTERN}', 1), '')"


def street_name(address: str) -> str:
    street = rf"regexp_extract(upper({address}), '^\p{{Nd}}+{_WHITESPACE_PATTERN}+([^\n]*)', 1)"
    return f"CASE WHEN {house_number(address)} IS NOT NULL THEN {street} END"


def clean_street(street: str) -> str:
    tokens = rf"regexp_extract_all(upper({street}), '(?s){_WHITESPACE_PATTERN}*[\pL\pN_]+|.')"
    token = rf"regexp_replace(w, '^({_WHITESPACE_PATTERN}*)(?:(E)AST|(W)EST|(N)ORTH|(S)OUTH)$', '\1\2\3\4\5')"
    token = rf"regexp_replace({token}, '(\p{{Nd}})(ST|ND|RD|TH)$', '\1')"
    token = f"regexp_replace({token}, '^{_WHITESPACE_PATTERN}+({_STREET_TYPES})$', '')"
    joined = f"list_reduce(list_transform({tokens}, lambda w: {token}), lambda a, b: a || b, '')"
    return strip_whitespace(joined)


def clean_unit(unit: str) -> str:
    cleaned = f"regexp_replace(upper({unit}), '[^A-Z0-9]', '', 'g')"
    cleaned = f"regexp_replace({cleaned}, '^(APARTMENT|UNIT|APT|NUM)', '')"
    cleaned = f"regexp_replace({cleaned}, '^({_FLOOR_WORDS})$', '')"
    return rf"regexp_replace({cleaned}, 'UNIT([0-9])', '\1', 'g')"


def clean_zip(text: str) -> str:
    trimmed = strip_whitespace(f"nullif({text}, '')")
    zip_code = f"regexp_extract(replace({trimmed}, '.0', ''), '^[^-]*')"
    return f"(repeat('0', greatest(5 - length({zip_code}), 0)) || {zip_code})"


def in_area(zip_code: str) -> str:
    zip_int = f"TRY_CAST({zip_code} AS INT)"
    return f"""coalesce(regexp_full_match({zip_code}, '[0-9]{{5}}') AND (
        {zip_int} BETWEEN 10001 AND 10292 OR {zip_int} BETWEEN 10301 AND 10314
        OR {zip_int} BETWEEN 10451 AND 10475 OR {zip_int} IN (11001, 11004, 11005)
        OR {zip_int} BETWEEN 11101 AND 11120 OR {zip_int} BETWEEN 11201 AND 11239
        OR {zip_int} = 11249 OR {zip_int} BETWEEN 11351 AND 11697), false)"""


def party_label(party_code: str) -> str:
    return f"""CASE upper({party_code}) WHEN 'DEM' THEN 'Democrat' WHEN 'BLK' THEN 'Unaffiliated'
        WHEN 'WOR' THEN 'WFP' WHEN 'REP' THEN 'Republican' WHEN 'OTH' THEN 'Not registered'
        ELSE 'Cannot Be Determined' END"""


def is_nickname_pair(left: str, right: str) -> str:
    given_name = normalize_text("n.given_name")
    nickname = normalize_text("n.nickname")
    return f"""EXISTS (
        SELECT 1 FROM nicknames n WHERE n.given_name IS NOT NULL AND n.nickname IS NOT NULL
        AND least({given_name}, {nickname}) = least({left}, {right})
        AND greatest({given_name}, {nickname}) = greatest({left}, {right}))"""


def name_match_basis(left: str, right: str) -> str:
    return f"""CASE WHEN coalesce({left}, '') = '' OR coalesce({right}, '') = '' THEN 'none'
        WHEN {normalize_text(left)} = {normalize_text(right)} THEN 'equal'
        WHEN {is_nickname_pair(normalize_text(left), normalize_text(right))} THEN 'nickname' ELSE 'none' END"""


def _longest_common_substring(left: str, right: str) -> str:
    return f"""list_min(flatten([
        [[-n, i, instr({right}, substr({left}, i + 1, n)) - 1]
         for n in range(1, length({left}) - i + 1) if contains({right}, substr({left}, i + 1, n))]
        for i in range(length({left}))]))"""


def _common_substrings_cte(cte_name: str, string_pairs: str) -> str:
    """Build a recursive CTE of the matching blocks of `s` and `t`: [-length, offset in x, offset in y]."""
    return f"""{cte_name}(s, t, shift, x, y, run) AS (
        SELECT s, t, 0::BIGINT, s, t, {_longest_common_substring("s", "t")} FROM ({string_pairs})
        UNION ALL
        SELECT s, t, side.shift, side.x, side.y, {_longest_common_substring("side.x", "side.y")}
        FROM (
            SELECT s, t, unnest([
                {{'shift': shift, 'x': left(x, run[2]), 'y': left(y, run[3])}},
                {{'shift': shift + run[3] - run[2],
                  'x': substr(x, run[2] - run[1] + 1), 'y': substr(y, run[3] - run[1] + 1)}}
            ]) AS side
            FROM {cte_name} WHERE run IS NOT NULL
        ) WHERE side.x <> '' AND side.y <> '')"""


def compute_similarities(string_pairs: str) -> str:
    """Build a query for the partial-ratio `similarity` of each distinct pair of non-empty `a` and `b`."""
    return f"""
    WITH RECURSIVE couples AS (
        SELECT DISTINCT a, b, if(length(a) <= length(b), a, b) AS s,
            if(length(a) <= length(b), b, a) AS t
        FROM ({string_pairs}) WHERE a <> '' AND b <> ''),
    {_common_substrings_cte("anchors", "SELECT DISTINCT s, t FROM couples")},
    slices AS (
        SELECT s, t, substr(t, greatest(shift + run[3] - run[2], 0) + 1, length(s)) AS piece
        FROM anchors WHERE run IS NOT NULL
        UNION SELECT s, t, right(t, length(s)) FROM couples),
    {_common_substrings_cte("slice_runs", "SELECT DISTINCT s, piece AS t FROM slices")},
    ratios AS (
        SELECT s, t AS piece, -200 * coalesce(sum(run[1]), 0) / (length(s) + length(t)) AS ratio
        FROM slice_runs GROUP BY s, t)
    SELECT a, b, round_even(max(ratio), 0)::INT AS similarity
    FROM couples JOIN slices USING (s, t) JOIN ratios USING (s, piece) GROUP BY a, b"""


def standardize_pairs(pairs: str) -> str:
    """Build a query that uppercases the pair schema's text columns and adds cleaned address components."""
    uppercased = comma_separated(
        f"upper(nullif({name}, '')) AS {name}" for name in PAIR_COLUMNS[1:]
    )
    return f"""
    SELECT *, {clean_street("contact_street_name")} AS contact_street_name_clean,
        {clean_street("voter_street_name")} AS voter_street_name_clean,
        {clean_unit("contact_apt_num")} AS contact_apt_num_clean,
        {clean_unit("voter_apt_num")} AS voter_apt_num_clean
    FROM (
        SELECT * REPLACE ({uppercased}), {house_number("contact_address1")} AS contact_house_num,
            {street_name("contact_address1")} AS contact_street_name
        FROM ({pairs}))"""


def scored(pairs: str, missing_agrees: bool = True, use_nicknames: bool = True) -> str:
    """Build a query that standardizes the pairs and adds all match signals and the total score."""

    def exact_match(left: str, right: str) -> str:
        is_equal = f"coalesce({left}, '') = coalesce({right}, '')"
        return f"({is_equal} AND ({missing_agrees} OR coalesce({left}, '') <> ''))::INT"

    match_bases = "('equal', 'nickname')" if use_nicknames else "('equal')"
    return f"""
    WITH prepared AS MATERIALIZED ({standardize_pairs(pairs)})
    SELECT *, {" + ".join(SIGNALS)} AS match_strength FROM (
        SELECT prepared.*,
            {exact_match("contact_last_name", "voter_last")} AS last_name_match,
            (coalesce(similarity, 0) >= 80)::INT AS fuzzy_last_name_match,
            {exact_match("contact_first_name", "voter_first")} AS first_name_match,
            ({name_match_basis("contact_first_name", "voter_first")} IN {match_bases})::INT AS nickname_match,
            {exact_match("contact_street_name_clean", "voter_street_name_clean")} AS street_name_match,
            {exact_match("contact_house_num", "voter_house_number")} AS house_num_match,
            {exact_match("contact_apt_num_clean", "voter_apt_num_clean")} AS apt_num_match
        FROM prepared
        LEFT JOIN ({compute_similarities("SELECT contact_last_name AS a, voter_last AS b FROM prepared")})
            ON a = contact_last_name AND b = voter_last)"""


def select_best(scored_pairs: str) -> str:
    """Build a query for each contact's distinct top-scoring rows, with `best_rows` and `is_duplicate`."""
    names_and_zips = "contact_first_name voter_first contact_last_name voter_last contact_zip5 voter_zip"
    nullable_columns = [
        name for name in SCORED_COLUMNS if name not in names_and_zips.split()
    ]
    return f"""
    SELECT *, count(*) OVER (PARTITION BY contact_id) AS best_rows,
        (row_number() OVER (PARTITION BY contact_id
            ORDER BY non_null_count DESC, voter_boe_id, {comma_separated(sorted(SCORED_COLUMNS))}) > 1
        )::INT AS is_duplicate
    FROM (
        SELECT *, 1 AS is_highest_match_strength,
            7 + {count_non_null([*nullable_columns, *["voter_house_number"] * 3])} AS non_null_count
        FROM (SELECT DISTINCT {comma_separated(SCORED_COLUMNS)} FROM ({scored_pairs}))
        QUALIFY match_strength = max(match_strength) OVER (PARTITION BY contact_id))"""


def label_pairs(best_pairs: str) -> str:
    """Build a query that labels the best pairs and selects `MATCH_COLUMNS` plus `best_rows`."""
    return f"""
    WITH facts AS (
        SELECT * REPLACE ({clean_zip("contact_zip5")} AS contact_zip5),
            contact_phone_number AS phone_number,
            contact_first_name IS NOT DISTINCT FROM voter_first
                AND contact_last_name IS NOT DISTINCT FROM voter_last
                AND coalesce(contact_street_name_clean = voter_street_name_clean, false)
                AS exact_full_match
        FROM ({best_pairs})),
    typed AS (
        SELECT *, CASE
            WHEN street_name_match = 0 AND 0 IN (first_name_match + last_name_match,
                first_name_match + fuzzy_last_name_match, nickname_match + last_name_match)
                THEN 'No match'
            WHEN NOT {in_area("contact_zip5")} THEN 'Ineligible: Address outside of NYC'
            WHEN count_if(match_strength >= 5) OVER (PARTITION BY contact_id) > 1
                THEN 'Cannot be determined'
            WHEN exact_full_match THEN 'Perfect match'
            WHEN match_strength >= 5 THEN 'Strong match'
            WHEN match_strength >= 2 THEN 'Weak match'
            ELSE 'No match' END AS match_type
        FROM facts)
    SELECT {comma_separated(MATCH_COLUMNS)}, best_rows FROM (
        SELECT *, CASE WHEN match_type LIKE 'Ineligible%' THEN 'Not eligible'
            WHEN match_type = 'No match' THEN 'Not Registered'
            ELSE {party_label("party_enrollment")} END AS registration_outcome
        FROM typed)"""


def prepare_contacts(contacts: str) -> str:
    return f"""
    SELECT contact_id, upper(nullif(contact_first_name, '')) AS contact_first_name,
        upper(nullif(contact_last_name, '')) AS contact_last_name,
        nullif(contact_address1, '') AS contact_address1,
        nullif(contact_address2, '') AS contact_apt_num, {zip_key("contact_zip5")} AS contact_zip5,
        nullif(contact_phone_number, '') AS contact_phone_number,
        nullif(contact_email, '') AS contact_email
    FROM ({contacts})"""


def prepare_voters(voters: str) -> str:
    return f"""
    SELECT upper(nullif(firstname, '')) AS voter_first, upper(nullif(lastname, '')) AS voter_last,
        nullif(raddnumber, '') AS voter_house_number, nullif(rstreetname, '') AS voter_street_name,
        nullif(rapartment, '') AS voter_apt_num, {zip_key("rzip5")} AS voter_zip,
        nullif(sboeid, '') AS voter_boe_id, nullif(status, '') AS registration_status,
        nullif(enrollment, '') AS party_enrollment,
        {comma_separated(f"nullif(mailadd{n}, '') AS voter_mailing_address{n}" for n in range(1, 5))},
        nullif(dob, '') AS voter_dob, nullif(prevname, '') AS voter_previous_name,
        nullif(prevaddress, '') AS voter_previous_address, sboeid
    FROM ({voters})"""


UNKNOWN_CONTACTS = "SELECT * FROM contacts WHERE contact_boe_id IS NULL"
SERVED_VOTERS = f"SELECT * FROM voters WHERE {SERVED_COUNTY_FILTER}"


def candidate_pairs(
    contacts: str = UNKNOWN_CONTACTS, voters: str = SERVED_VOTERS
) -> str:
    """Build the blocking query, which selects the pair columns, the raw `sboeid` and `pass_name`."""
    return f"""
    WITH c AS ({prepare_contacts(contacts)}), v AS ({prepare_voters(voters)})
    SELECT *, 'last_name' AS pass_name FROM c JOIN v
        ON contact_last_name = voter_last AND contact_zip5 IS NOT DISTINCT FROM voter_zip
    UNION ALL
    SELECT *, 'first_name' FROM c JOIN v
        ON contact_first_name = voter_first AND contact_zip5 IS NOT DISTINCT FROM voter_zip"""


def linked(
    contacts: str = UNKNOWN_CONTACTS,
    voters: str = SERVED_VOTERS,
    **scoring_options: bool,
) -> str:
    """Build a query that links contacts to voters and selects `MATCH_COLUMNS` plus `best_rows`."""
    return label_pairs(
        select_best(scored(candidate_pairs(contacts, voters), **scoring_options))
    )


SCORED_PROPOSALS = scored("SELECT * FROM review_pairs")
MATCHES = linked()

SPLIT_LINES = r"""
    SELECT *, if(line_text = '', 0, len(fields))::INT AS field_count FROM (
        SELECT *, [
            nullif(if(f LIKE '"%', replace(regexp_extract(f, '^"((?:[^"]|"")*)', 1), '""', '"'), f), '')
            for f in regexp_extract_all(',' || line_text, ',((?:"[^"]*"?|[^,"])*)', 1)] AS fields
        FROM (
            SELECT *, coalesce(array_to_string(
                [chr(('0x' || h)::INT) for h in regexp_extract_all(hex(raw_line), '..')], ''), '')
                AS line_text
            FROM voter_file_lines))"""

VALID_LINES = f"""
    SELECT {comma_separated(f"fields[{n}] AS {name}" for n, name in enumerate(REGISTRY_COLUMNS, 1))},
        issued_at, line_id
    FROM ({SPLIT_LINES}) WHERE field_count = 47"""

LATEST_LINES = f"""
    SELECT * FROM ({VALID_LINES}) WHERE sboeid IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY sboeid ORDER BY issued_at DESC, line_id DESC) = 1"""


def pages(table: str, key: str) -> str:
    """Build a query that parses each page's `records` and their count, `size`; both are null for invalid pages."""
    return f"""
    SELECT *, len(records) AS size FROM (
        SELECT * EXCLUDE (body), CASE WHEN json_type(body, '$.{key}') = 'ARRAY'
            THEN json_extract(body, '$.{key}[*]') END AS records
        FROM (SELECT *, if(json_valid(response_body), response_body, NULL) AS body FROM {table}))"""


CONTACT_PAGES = pages("contact_pages", "data")
SIGNUP_PAGES = pages("signup_pages", "list")
ALL_PAGES = f"""
    SELECT 'contacts' AS source, * FROM ({CONTACT_PAGES})
    UNION ALL SELECT 'signups', * FROM ({SIGNUP_PAGES})"""


def select_pages_to_ingest(pages_query: str) -> str:
    """Build a query for the latest valid page per offset, stopping before each download's first empty page."""
    return f"""
    SELECT * FROM (
        SELECT * FROM ({pages_query}) WHERE size IS NOT NULL
        QUALIFY page_id = max(page_id) OVER (PARTITION BY download_id, page_offset))
    QUALIFY min(size) OVER (PARTITION BY download_id ORDER BY page_offset) > 0"""


def records(pages_query: str) -> str:
    return f"""
    SELECT * EXCLUDE (records, response_body), unnest(records) AS record,
        unnest(range(size))::INT AS record_no
    FROM ({pages_query})"""


def label(json_path: str) -> str:
    return f"""CASE json_type(record, {json_path}) WHEN 'ARRAY'
        THEN json_extract_string(record, {json_path} || '[0].label')
        ELSE json_extract_string(record, {json_path}) END"""


RECORD_ID = """if(json_type(record, '$.id') IN ('BIGINT', 'UBIGINT'),
    TRY_CAST(json_extract_string(record, '$.id') AS BIGINT), NULL)"""


def contact_records(pages_query: str) -> str:
    return f"""
    SELECT *, contact_boe_id IS NOT NULL AS is_known FROM (
        SELECT *, {RECORD_ID} AS contact_id,
            record ->> '$.first_name' AS contact_first_name,
            record ->> '$.last_name' AS contact_last_name,
            record ->> '$.phone_number' AS contact_phone_number,
            record ->> '$.email' AS contact_email,
            record ->> '$.address.address1' AS contact_address1,
            record ->> '$.address.address2' AS contact_address2,
            record ->> '$.address.city' AS contact_city,
            record ->> '$.address.state' AS contact_state,
            record ->> '$.address.zip_code' AS contact_zip5,
            {label("'$.custom_user_properties.registration-status'")} AS contact_registration_status,
            {label("'$.custom_user_properties.boe-state-file-id'")} AS contact_boe_id
        FROM ({records(pages_query)}))"""


def signup_records(pages_query: str) -> str:
    return f"""
    SELECT *, record ->> '$.first_name' AS signup_first_name,
        record ->> '$.last_name' AS signup_last_name,
        record ->> '$.can2_phone' AS signup_phone_number,
        record ->> '$.email' AS signup_email,
        record ->> '$.can2_user_address' AS signup_address,
        record ->> '$.can2_user_city' AS signup_city,
        record ->> '$.can2_county' AS signup_county,
        record ->> '$.can2_state_abbreviated' AS signup_state,
        record ->> '$.zip_code' AS signup_zip_code
    FROM ({records(pages_query)})"""


def connected_components(nodes: str, edges: str) -> str:
    """Build a query mapping each `node` to `root`, the smallest node reachable over undirected edges."""
    return f"""
    WITH RECURSIVE given(one, other) AS MATERIALIZED ({edges}),
    arcs AS (SELECT one, other FROM given UNION SELECT other, one FROM given),
    reach(node, reached) AS (
        SELECT node, node FROM ({nodes}) AS nodes(node)
        UNION SELECT node, other FROM reach JOIN arcs ON reached = one)
    SELECT node, min(reached) AS root FROM reach GROUP BY node"""
