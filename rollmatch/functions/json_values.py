"""Strict parsing of JSON whose value types vary between records."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    concat,
    from_json,
    get,
    isnull,
    lit,
    nvl2,
    regexp_replace,
    rlike,
    schema_of_variant,
    size,
    transform,
    try_variant_get,
    when,
)

from rollmatch.functions.text import ColumnOrName

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "flaw",
}

# From the end of the previous match, skip strings, integers and punctuation, then capture a number
# with a fraction or an exponent.
_NON_DECIMAL_TOKENS = r'(?:"(?:[^"\\]++|\\.)*+"|[^"0-9-]++|-?[0-9]++(?![.eE]))*+'
_NEXT_DECIMAL = rf"\G({_NON_DECIMAL_TOKENS})(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][-+]?[0-9]++)?+)(?!\s*:)"
_ANY_DECIMAL = r"[0-9][.eE][-+0-9eE]++\s*+[,\]}]"


def _quote_decimals(document: ColumnOrName) -> Column:
    """Turn decimals into strings; Spark would read 11004897896.0 as 1.1004897896E10."""
    quoted = regexp_replace(document, _NEXT_DECIMAL, '$1"$2"')
    return coalesce(when(rlike(document, lit(_ANY_DECIMAL)), quoted), document)


def extract_json_array(document: ColumnOrName, key: str) -> Column:
    """Extract the elements of the array under `key` as JSON strings.

    Returns null unless the document is exactly one complete JSON object with such an array. `from_json`
    ignores content after the first value, so the document is wrapped in an envelope whose
    last field is only parsed if there is no trailing content.
    """
    envelope = concat(
        lit('{"documents":['), _quote_decimals(document), lit('],"end":true}')
    )
    schema = (
        f"documents array<struct<`{key}`: array<string>>>, end boolean, flaw string"
    )

    def extract_items(parsed: Column) -> Column:
        is_valid = (
            parsed["end"] & isnull(parsed["flaw"]) & (size(parsed["documents"]) == 1)
        )
        return when(is_valid, get(parsed["documents"], 0)[key])

    return get(
        transform(
            array(from_json(envelope, schema, _STRICT_JSON_OPTIONS)), extract_items
        ),
        0,
    )


def integer_or_null(value: Column) -> Column:
    """Cast a variant to bigint if it is a JSON integer; other values, such as "12", return null."""
    return when(
        schema_of_variant(value) == "BIGINT", try_variant_get(value, "$", "bigint")
    )


def list_length(value: Column) -> Column:
    """Return the length of a variant array, or null if the value is not an array."""
    return array_size(try_variant_get(value, "$", "array<variant>"))


def first_label(value: Column) -> Column:
    """Return the label of a variant array's first element, or a scalar cast to string."""
    label = try_variant_get(value, "$[0].label", "string")
    return nvl2(list_length(value), label, try_variant_get(value, "$", "string"))
