"""Schemas and column lists for the input tables, the pair file and the linkage output."""

from collections.abc import Iterable

# Fields of the state's voter file, in file order.
REGISTRY_COLUMNS = tuple("""
    lastname firstname middlename namesuffix
    raddnumber rhalfcode rpredirection rstreetname rpostdirection rapartmenttype rapartment
    raddrnonstd rcity rzip5 rzip4
    mailadd1 mailadd2 mailadd3 mailadd4
    dob gender enrollment otherparty
    countycode ed ld towncity ward cd sd ad
    lastvoterdate prevyearvoted prevcounty prevaddress prevname
    countyvrnumber regdate vrsource idrequired idmet
    status reasoncode inact_date purge_date
    sboeid voterhistory
    """.split())

CONTACT_TEXT_COLUMNS = (
    "contact_first_name",
    "contact_last_name",
    "contact_phone_number",
    "contact_email",
    "contact_address1",
    "contact_address2",
    "contact_city",
    "contact_state",
    "contact_zip5",
    "contact_registration_status",
    "contact_boe_id",
)
CONTACT_COLUMNS = ("contact_id", *CONTACT_TEXT_COLUMNS)

# Maps each string column of a pair file to its source contact or registry column.
PAIR_CONTACT_SOURCES = {
    "contact_first_name": "contact_first_name",
    "contact_last_name": "contact_last_name",
    "contact_address1": "contact_address1",
    "contact_apt_num": "contact_address2",
    "contact_zip5": "contact_zip5",
    "contact_phone_number": "contact_phone_number",
    "contact_email": "contact_email",
}
PAIR_VOTER_SOURCES = {
    "voter_first": "firstname",
    "voter_last": "lastname",
    "voter_house_number": "raddnumber",
    "voter_street_name": "rstreetname",
    "voter_apt_num": "rapartment",
    "voter_zip": "rzip5",
    "voter_boe_id": "sboeid",
    "registration_status": "status",
    "party_enrollment": "enrollment",
    "voter_mailing_address1": "mailadd1",
    "voter_mailing_address2": "mailadd2",
    "voter_mailing_address3": "mailadd3",
    "voter_mailing_address4": "mailadd4",
    "voter_dob": "dob",
    "voter_previous_name": "prevname",
    "voter_previous_address": "prevaddress",
}
PAIR_COLUMNS = ("contact_id", *PAIR_CONTACT_SOURCES, *PAIR_VOTER_SOURCES)

# Struct column of `street` and `unit`. Address cleaning is skipped if the registry already has it.
CLEANED_ADDRESS = "cleaned_address"

# The 0/1 signals whose sum is `match_strength`.
SIGNALS = (
    "last_name_match",
    "fuzzy_last_name_match",
    "first_name_match",
    "nickname_match",
    "street_name_match",
    "house_num_match",
    "apt_num_match",
)

# Columns of a scored pair in export order, with compared fields next to each other.
SIDE_BY_SIDE_COLUMNS = tuple("""
    contact_id contact_phone_number
    contact_first_name voter_first
    contact_last_name voter_last
    contact_address1
    contact_house_num voter_house_number
    contact_street_name voter_street_name
    contact_street_name_clean voter_street_name_clean
    contact_apt_num_clean voter_apt_num_clean
    contact_apt_num voter_apt_num
    contact_zip5 voter_zip
    contact_email voter_boe_id registration_status party_enrollment
    voter_mailing_address1 voter_mailing_address2 voter_mailing_address3 voter_mailing_address4
    voter_dob voter_previous_name voter_previous_address
    """.split())
SCORED_COLUMNS = (*SIDE_BY_SIDE_COLUMNS, *SIGNALS, "match_strength")
BEST_PAIR_COLUMNS = (
    *SCORED_COLUMNS,
    "is_highest_match_strength",
    "non_null_count",
    "is_duplicate",
)
MATCH_COLUMNS = (
    *BEST_PAIR_COLUMNS,
    "exact_full_match",
    "match_type",
    "phone_number",
    "registration_outcome",
)
MATCH_SUMMARY_COLUMNS = (
    "contact_id",
    "voter_boe_id",
    "match_strength",
    "best_rows",
    "match_type",
    "registration_outcome",
)


def build_string_schema(columns: Iterable[str]) -> str:
    """Build a DDL schema in which every column is a string."""
    return ", ".join(f"`{name}` string" for name in columns)


_PAGE_SCHEMA = (
    "page_id bigint, download_id bigint, page_offset bigint, fetched_at timestamp, "
    "http_status int, response_body string"
)

TABLE_SCHEMAS = {
    "voters": build_string_schema(REGISTRY_COLUMNS),
    "voter_file_lines": (
        "line_id bigint, file_name string, line_no bigint, issued_at timestamp, raw_line binary"
    ),
    "contacts": f"contact_id bigint, {build_string_schema(CONTACT_TEXT_COLUMNS)}",
    "contact_pages": _PAGE_SCHEMA,
    "signups": (
        "signup_first_name string, signup_last_name string, signup_phone_number string, "
        "signup_email string, signup_address string, signup_city string, signup_county string, "
        "signup_state string, signup_zip_code string"
    ),
    "signup_pages": _PAGE_SCHEMA,
    "review_pairs": (
        f"pair_id bigint, contact_id bigint, {build_string_schema(PAIR_COLUMNS[1:])}, "
        "proposed_at timestamp, is_match boolean"
    ),
    "nicknames": "given_name string, nickname string",
}
