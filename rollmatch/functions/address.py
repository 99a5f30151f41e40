"""Parsing and normalization of street addresses, apartment numbers and ZIP codes."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    greatest,
    length,
    lit,
    lpad,
    regexp_extract,
    regexp_replace,
    replace,
    rlike,
    substring,
    substring_index,
    upper,
    when,
)

from rollmatch.functions.rows import any_of
from rollmatch.functions.text import SPACE, ColumnOrName, empty_to_null, strip
from rollmatch.rules import SERVICE_ZIP_RANGES

# Street directionals, abbreviated to their first letter.
DIRECTIONS = ("EAST", "WEST", "NORTH", "SOUTH")

# Street types and their abbreviations, which are dropped unless they start the name.
STREET_TYPES = tuple("""
    ALLEY ALY AVENUE AVE BOULEVARD BLVD CIRCLE CIR COURT CT DRIVE DR EXPRESSWAY EXPY HIGHWAY HWY
    LANE LN LOOP PARKWAY PKWY PLACE PL PLAZA PLZ ROAD RD SQUARE SQ STATION STN STREET ST
    TERRACE TER WAY
    """.split())

# Prefixes that precede an apartment number.
UNIT_PREFIXES = ("APARTMENT", "UNIT", "APT", "NUM")

# Values that identify a floor rather than an apartment.
FLOOR_WORDS = tuple(
    "1ST 2ND 3RD B BASEMENT FL FLOOR FLR LOWER PENTHOUSE PH UPPER".split()
)

ZIP_LENGTH = 5

_WORD_START = r"(?<![\p{L}\p{N}_])"
_WORD_END = r"(?![\p{L}\p{N}_])"
_DIRECTION = rf"(?=(?:{'|'.join(DIRECTIONS)}){_WORD_END}){_WORD_START}(.)[A-Z]+"
_ORDINAL_SUFFIX = rf"(\p{{Nd}})(?:ST|ND|RD|TH){_WORD_END}"
_STREET_TYPE = (
    rf"{SPACE}(?<!{SPACE}{SPACE}){SPACE}*+(?:{'|'.join(STREET_TYPES)}){_WORD_END}"
)
_HOUSE_NUMBER = rf"^(\p{{Nd}}++){SPACE}++"


def house_number(address: ColumnOrName) -> Column:
    """Extract the leading digits of an address if followed by whitespace; otherwise return null."""
    return empty_to_null(regexp_extract(address, _HOUSE_NUMBER, 1))


def street_name(address: ColumnOrName) -> Column:
    """Return the rest of the line after `house_number` in uppercase, or null without a house number."""
    street = regexp_extract(address, _HOUSE_NUMBER + r"([^\n]*)", 2)
    return when(rlike(address, lit(_HOUSE_NUMBER)), upper(street))


def clean_street(street: ColumnOrName) -> Column:
    """A street name in comparable form: "East 117th Street" gives "E 117"."""
    abbreviated = regexp_replace(upper(street), _DIRECTION, "$1")
    without_ordinal_suffixes = regexp_replace(abbreviated, _ORDINAL_SUFFIX, "$1")
    return strip(regexp_replace(without_ordinal_suffixes, _STREET_TYPE, ""))


def clean_unit(unit: ColumnOrName) -> Column:
    """Normalize a unit number, e.g. "Apt. 4-C" becomes "4C". Floor-only values become empty strings."""
    code = regexp_replace(upper(unit), "[^A-Z0-9]+", "")
    designator_pattern = (
        f"^(?:{'|'.join(UNIT_PREFIXES)})?+(?:(?:{'|'.join(FLOOR_WORDS)})$)?"
    )
    return regexp_replace(code, f"{designator_pattern}|UNIT(?=[0-9])", "")


def zip_key(zip_code: ColumnOrName) -> Column:
    """Return the first five characters of the raw ZIP as a blocking key, or null if it is empty."""
    return substring(empty_to_null(zip_code), 1, ZIP_LENGTH)


def clean_zip(zip_code: ColumnOrName) -> Column:
    """Remove the ZIP+4 suffix and repair spreadsheet formatting artifacts ("10035.0", "7030")."""
    without_decimal = replace(strip(empty_to_null(zip_code)), lit(".0"))
    code = substring_index(without_decimal, "-", 1)
    return lpad(code, greatest(length(code), lit(ZIP_LENGTH)), "0")


def in_area(
    zip_code: ColumnOrName, ranges: Iterable[tuple[int, int]] = SERVICE_ZIP_RANGES
) -> Column:
    """Check whether the ZIP is exactly five digits and within one of `ranges`; never null."""
    digits = regexp_extract(zip_code, rf"^[0-9]{{{ZIP_LENGTH}}}\z", 0)
    in_range = any_of(
        digits.between(f"{low:05d}", f"{high:05d}") for low, high in ranges
    )
    return coalesce(in_range, lit(False))
