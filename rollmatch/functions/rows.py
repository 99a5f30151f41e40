"""Row-wise expressions over multiple columns."""

import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    create_map,
    equal_null,
    expr,
    lit,
    try_element_at,
    when,
)

from rollmatch.functions.text import ColumnOrName, empty_to_null, null_to_empty


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with AND; true for empty input."""
    return reduce(operator.and_, conditions, lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR; false for empty input."""
    return reduce(operator.or_, conditions, lit(False))


def total(values: Iterable[Column]) -> Column:
    """Return the row-wise sum of one or more columns."""
    return reduce(operator.add, values)


def to_indicator(condition: Column) -> Column:
    """Return 1 if the condition is true, and 0 if it is false or null."""
    return coalesce(when(condition, 1), lit(0))


def agree(
    left: ColumnOrName, right: ColumnOrName, missing_agrees: bool = False
) -> Column:
    """Check whether two strings are equal; never null. Nulls and empty strings count as missing."""
    if missing_agrees:
        return equal_null(null_to_empty(left), null_to_empty(right))
    return equal_null(empty_to_null(left), null_to_empty(right))


def count_non_null(columns: Iterable[str]) -> Column:
    """Count the non-null values across `columns`. A column listed twice counts twice."""
    return expr(" + ".join(f"int(`{name}` IS NOT NULL)" for name in columns))


def ascending(columns: Iterable[str]) -> list[Column]:
    """Return an ascending, nulls-last sort key for each column."""
    return [asc_nulls_last(name) for name in columns]


def decode(code: Column, labels: Mapping[str, str], default: str) -> Column:
    """Map a code to its label, using `default` for null or unmapped codes."""
    label_map = create_map(*(lit(text) for entry in labels.items() for text in entry))
    return coalesce(try_element_at(label_map, code), lit(default))
