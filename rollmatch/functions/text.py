"""Text normalization and match keys for names, emails and phone numbers."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_replace,
    substring_index,
    trim,
    upper,
)

ColumnOrName = Column | str

# Unicode White_Space characters, as a string and as a regex character class.
WHITE_SPACE = "\t\n\v\f\r \x85\xa0" + "".join(
    map(chr, (0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000))
)
SPACE = r"\p{IsWhite_Space}"

PHONE_DIGITS = 10


def empty_to_null(text: ColumnOrName) -> Column:
    """Replace empty strings with null."""
    return nullif(text, lit(""))


def null_to_empty(text: ColumnOrName) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def is_non_empty(text: ColumnOrName) -> Column:
    """Check whether the text is neither null nor empty; never null."""
    return null_to_empty(text) != ""


def upper_or_null(text: ColumnOrName) -> Column:
    """Convert to uppercase without trimming; empty strings become null."""
    return upper(empty_to_null(text))


def strip(text: ColumnOrName) -> Column:
    """Trim all Unicode whitespace. Spark's built-in `trim` leaves tabs and non-breaking spaces."""
    return btrim(text, lit(WHITE_SPACE))


def trim_and_upper(text: ColumnOrName) -> Column:
    """Trim and convert to uppercase, preserving accents."""
    return upper(strip(text))


def squeeze(text: ColumnOrName) -> Column:
    """Trim and collapse consecutive whitespace to a single space."""
    return trim(regexp_replace(text, f"{SPACE}+", " "))


def before_comma(text: ColumnOrName) -> Column:
    """Return the text before the first comma, or the full text if there is no comma."""
    return substring_index(text, ",", 1)


def name_key(name: ColumnOrName) -> Column:
    """Return a trimmed, uppercase name or id for matching, or null if it is blank."""
    return empty_to_null(trim_and_upper(name))


def email_key(email: ColumnOrName) -> Column:
    """Return a trimmed, lowercase email, or null if it is blank."""
    return empty_to_null(lower(strip(email)))


def phone_key(phone: ColumnOrName) -> Column:
    """Return the last ten digits of a phone number, or null if it has fewer."""
    digits = regexp_replace(phone, "[^0-9]+", "")
    return empty_to_null(regexp_extract(digits, f"[0-9]{{{PHONE_DIGITS}}}$", 0))
