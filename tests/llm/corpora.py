"""Small test corpora. All text is synthetic."""

import random
from collections.abc import Iterable

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from rollmatch.sources.tables import create_small_dataframe

# Names that collide with the operators' internal columns, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "row",
    "document",
    "size",
    "count",
    "rank",
    "label",
    "words",
    "spans",
    "hash",
    "cell",
    "a.b",
)


def generate_text(
    seed: object, num_words: int, syllables: str = "ba de ki lo mu na pe ri so tu"
) -> str:
    """Generate seeded random words; different seeds are unlikely to share long word n-grams."""
    rng = random.Random(str(seed))
    syllable_list = syllables.split()
    return " ".join(
        "".join(rng.choices(syllable_list, k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def lines(seed: object, num_lines: int, words_per_line: int = 8) -> list[str]:
    return [generate_text((seed, i), words_per_line) for i in range(num_lines)]


# Null, blank, non-ASCII and very long texts, a duplicate row, a duplicate id and null ids.
EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\r\n\x0b\x0c\n"),
    (9004, "12 34 -- 56!"),
    (9005, "Straße İstanbul 東京\xa0😀 a\x00b \x1c\x85"),
    (9006, "x" * 30_000),
    (9007, "\n".join(lines("long", 300, 100))),
    (9008, generate_text("twice", 60)),
    (9008, generate_text("twice", 60)),
    (9008, generate_text("same id", 60)),
    (None, generate_text("no id", 60)),
    (None, None),
    (-(2**63), "one"),
]


def corpus(spark, rows: Iterable[tuple], extra_fields: str = "") -> DataFrame:
    """Build a multi-partition DataFrame of (doc_id, text, ...) rows, with `CONFLICTING_COLUMNS` added."""
    df = create_small_dataframe(
        spark, rows, ", ".join(filter(None, ["doc_id long, text string", extra_fields]))
    )
    return df.select("*", *(lit(name).alias(name) for name in CONFLICTING_COLUMNS))


def assert_preserves_extra_columns(result: DataFrame) -> None:
    assert len(set(result.columns)) == len(result.columns)
    assert result.select(
        *(f"`{name}`" for name in CONFLICTING_COLUMNS)
    ).distinct().collect() == [CONFLICTING_COLUMNS]


def run_corpus_sql(data_dir: str, query: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return connection.sql(query).to_arrow_table()
