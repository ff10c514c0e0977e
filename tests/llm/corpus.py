"""Helpers for building small test corpora. All text is synthetic."""

import random
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tallyhouse import llm
from tests.support import assert_rows

SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu za".split()

# Names that collide with the operators' internal columns, plus one that needs quoting.
CONFLICTING_COLUMN_NAMES = """row key score scan sizes size draw name shard start copies words lines votes lost
    recipe row_no row_key row_hash salt text_hash n_rows root label turn page host a.b""".split()


def generate_text(seed: int, n_words: int = 120) -> str:
    """Generate multiline text from synthetic words; different seeds share no word 5-grams."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(n_words)
    ]
    separators = {0: ".\n", 10: ". ", 20: ". "}
    return "".join(
        word + separators.get(n % 30, " ") for n, word in enumerate(words, start=1)
    ).strip()


def replace_random_words(text: str, seed: int, n_edits: int) -> str:
    """Replace ``n_edits`` random words with tokens unique to the seed and position."""
    words = text.split(" ")
    for position in random.Random(seed).sample(range(len(words)), n_edits):
        words[position] = f"edit{seed}x{position}"
    return " ".join(words)


LONG_TEXT = generate_text(999, 150_000)

# Nulls, blank strings, a very long text, a very long word, special characters and duplicate rows.
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\x0b\x0c "),
    (4, LONG_TEXT),
    (5, "x" * 30_000),
    (6, "\x00 É́ İ    中文 \U0001f9ff ▁ <s> <|endoftext|> it's"),
    (7, generate_text(7)),
    (7, generate_text(7)),
    (8, generate_text(8)),
    (8, generate_text(9)),
    (None, generate_text(7)),
    (None, None),
    (-(2**63), "one"),
]


def documents(
    spark: SparkSession, rows: Iterable[tuple], *extra_columns: str
) -> DataFrame:
    """Build a DataFrame of ``doc_id``, ``text``, extra string columns and name-conflict columns."""
    schema = pa.schema(
        [
            ("doc_id", pa.int64()),
            *((name, pa.string()) for name in ("text", *extra_columns)),
        ]
    )
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    conflicting_columns = (lit("mine").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    return spark.createDataFrame(table).repartition(3).select("*", *conflicting_columns)


def assert_matches_sql(result_df: DataFrame, source_path: str, query_name: str) -> None:
    """Assert that the columns and rows match the named reference SQL query, run in DuckDB."""
    with duckdb.connect() as connection:
        connection.read_parquet(f"{source_path}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(
            Path(llm.__file__).with_name(f"{query_name}.sql").read_text()
        )
        assert result_df.columns == expected.columns
        assert_rows(result_df, expected.fetchall())
