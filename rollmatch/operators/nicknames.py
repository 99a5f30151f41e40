"""First-name matching using a nickname lookup table.

The relation is symmetric but not transitive: BOB and ROB both match ROBERT, but not each
other. Spark broadcasts the table if it is small enough and shuffles it otherwise.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, isnotnull, when

from rollmatch.functions.text import ColumnOrName, empty_to_null, trim_and_upper


def first_name_key(name: ColumnOrName) -> Column:
    """Normalize a first name for comparison, returning null for null or empty input."""
    return trim_and_upper(empty_to_null(name))


def alias_pairs(nicknames: DataFrame) -> DataFrame:
    """Return the distinct (`name`, `alias`) pairs in both directions, excluding self-pairs."""
    normalized = nicknames.select(
        trim_and_upper("given_name").alias("given"),
        trim_and_upper("nickname").alias("familiar"),
    )
    return (
        normalized.filter("given != familiar")
        .selectExpr("stack(2, given, familiar, familiar, given) AS (name, alias)")
        .distinct()
    )


def with_name_basis(
    pairs: DataFrame, nicknames: DataFrame | None, left_column: str, right_column: str
) -> DataFrame:
    """Add `basis`, which records how two `first_name_key` columns match: "equal", "nickname" or "none"."""
    basis = when(expr(f"{left_column} = {right_column}"), "equal")
    if nicknames is None:
        return pairs.withColumn("basis", basis.otherwise("none"))
    aliases = alias_pairs(nicknames).toDF("_name", "_alias")
    return (
        pairs.join(
            aliases, expr(f"{left_column} = _name AND {right_column} = _alias"), "left"
        )
        .withColumn(
            "basis", basis.when(isnotnull("_name"), "nickname").otherwise("none")
        )
        .drop("_name", "_alias")
    )


def explode_name_aliases(
    df: DataFrame, nicknames: DataFrame | None, key_column: str
) -> DataFrame:
    """Explode each row into one row per first name that matches its `first_name_key`, in the column `name`.

    This lets first-name matching be expressed as part of an equi-join key.
    """
    original_names = df.dropna(subset=key_column).withColumn("name", col(key_column))
    if nicknames is None:
        return original_names
    return original_names.unionByName(
        df.join(alias_pairs(nicknames).toDF(key_column, "name"), key_column)
    )
