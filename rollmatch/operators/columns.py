"""Narrow transformations that reshape columns and filter rows. None of them triggers a shuffle."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, get, isnotnull, isnull, when
from pyspark.sql.types import ArrayType, DataType, StructType, VariantType

from rollmatch.functions.json_values import first_label
from rollmatch.functions.rows import all_of
from rollmatch.functions.text import is_non_empty, null_to_empty, upper_or_null
from rollmatch.rules import SERVICE_COUNTIES
from rollmatch.schemas import REGISTRY_COLUMNS


def evaluate_once(rows: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add an expensive column, evaluated once. With plain `withColumn`, each later filter on it recomputes it."""
    return rows.withColumn(name, explode(array(expr)))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def conform_to_schema(
    extract: DataFrame, columns: Sequence[str] = REGISTRY_COLUMNS
) -> DataFrame:
    """Conform an extract to a fixed schema of string columns.

    Names are matched case-insensitively. Extra columns are dropped and missing ones are filled with empty strings.
    """
    existing_columns = {name.lower() for name in extract.columns}
    return extract.selectExpr(
        *(
            (
                f"CAST(`{name}` AS STRING) AS `{name}`"
                if name.lower() in existing_columns
                else f"'' AS `{name}`"
            )
            for name in columns
        )
    )


def uppercase_text(rows: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Uppercase the given columns and replace empty strings with null."""
    return rows.withColumns({name: upper_or_null(name) for name in columns})


def _is_label_list(data_type: DataType) -> bool:
    element_type = data_type.elementType if isinstance(data_type, ArrayType) else None
    return isinstance(element_type, StructType) and "label" in element_type.names


def flatten_label(rows: DataFrame, column: str) -> DataFrame:
    """Flatten a column to a string. Accepts an array of labelled structs, a variant or a scalar."""
    data_type = rows.schema[column].dataType
    value = col(f"`{column}`")
    if _is_label_list(data_type):
        value = get(value, 0)["label"]
    elif isinstance(data_type, VariantType):
        value = first_label(value)
    return rows.withColumn(column, value.cast("string"))


def flatten_label_lists(rows: DataFrame) -> DataFrame:
    """Replace each array of labelled structs with its first label, as `<name>_label`, for CSV output."""
    label_columns = [
        field.name for field in rows.schema if _is_label_list(field.dataType)
    ]
    flattened = reduce(flatten_label, label_columns, rows)
    return flattened.withColumnsRenamed(
        {name: f"{name}_label" for name in label_columns}
    )


def explode_field_subsets(
    rows: DataFrame, fields: Mapping[str, Column], match_missing: bool
) -> DataFrame:
    """Explode each row into one row per subset of the string `fields`, so any subset can be a join key.

    Adds a `subset` bitmask with one bit per field, plus the fields, which are empty outside the subset.
    Unless `match_missing` is set, subsets that include a null or empty field are dropped.
    """
    exploded = rows.withColumn(
        "subset", F.expr(f"explode(sequence(0, {2 ** len(fields) - 1}))")
    )
    for bit, (name, value) in enumerate(fields.items()):
        in_subset = F.expr(f"getbit(subset, {bit}) = 1")
        exploded = exploded.withColumn(name, null_to_empty(when(in_subset, value)))
        if not match_missing:
            exploded = exploded.filter(~in_subset | is_non_empty(value))
    return exploded


def filter_non_empty(rows: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Return the rows in which none of the given string columns is null or empty."""
    return rows.filter(all_of(is_non_empty(name) for name in columns))


def filter_by_counties(
    voters: DataFrame, counties: Iterable[str] = SERVICE_COUNTIES
) -> DataFrame:
    """Return the voters whose county code exactly matches one of `counties`."""
    return voters.filter(col("countycode").isin(list(counties)))


def known_contacts(contacts: DataFrame) -> DataFrame:
    """Return the contacts with a non-null voter ID, even if it is an empty string."""
    return contacts.filter(isnotnull("contact_boe_id"))


def unknown_contacts(contacts: DataFrame) -> DataFrame:
    """Return the contacts with a null voter ID, which still need to be linked."""
    return contacts.filter(isnull("contact_boe_id"))
