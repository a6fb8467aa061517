"""Helpers for building small test corpora. All text is synthetic."""

import random
import re
import string
from collections.abc import Iterable
from importlib import resources
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from deskmetrics.operators.literals import create_literal_df

DOCUMENT_SCHEMA = "doc_id bigint, text string"
PAGE_SCHEMA = "page_id bigint, url string, html string"

# Names that the operators use for intermediate and output columns.
CONFLICTING_COLUMNS = (
    "row",
    "rows",
    "size",
    "hash",
    "key",
    "position",
    "term",
    "fingerprint",
    "component",
    "block",
    "kept",
    "score",
    "host",
    "digest",
    "n_lines",
    "n_tokens",
    "epoch",
    "weight",
    "_salt",
    "a.b",
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "One TWO three",
    "ÉCOLE İstanbul Straße K",
    "no break here \x1c and\x85there",
    "😊 まあまあ \0 nul\n\n\r\n",
    "x" * 100_000,
    "again and " * 20_000,
]

_SYLLABLES = [consonant + vowel for consonant in "bdklmnrst" for vowel in "aeiou"]
_COMMON_WORDS = ["the", "of", "and", "to", "a", "in"]
_ASCII_LOWERCASE_MAP = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def generate_text(rng: random.Random, num_words: int) -> str:
    """Generate random text with stop words, periods and line breaks."""

    def generate_word() -> str:
        rare_word = "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 3)))
        return rng.choice(_COMMON_WORDS) if rng.random() < 0.35 else rare_word

    return "".join(
        generate_word() + rng.choices([" ", ". ", ".\n"], [27, 2, 1])[0]
        for _ in range(num_words)
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower(text: str | None) -> str:
    return (text or "").translate(_ASCII_LOWERCASE_MAP)


def table(
    spark: SparkSession, rows: Iterable[tuple], schema: str = DOCUMENT_SCHEMA
) -> DataFrame:
    """Create a DataFrame from ``rows``, adding ``CONFLICTING_COLUMNS`` to expose name collisions."""
    extra_columns = {
        name: lit("extra")
        for name in CONFLICTING_COLUMNS
        if not re.search(rf"\b{name} ", schema)
    }
    return create_literal_df(spark, list(rows), schema).withColumns(extra_columns)


def write_tables(folder: Path, **tables: DataFrame) -> str:
    for name, df in tables.items():
        pq.write_table(df.toArrow(), folder / f"{name}.parquet")
    return str(folder)


def run_reference_sql(job, data_dir: str) -> pa.Table:
    """Run the job's reference SQL file in DuckDB and return the result."""
    sql = (resources.files("deskmetrics.llm") / f"{job.__name__}.sql").read_text(
        encoding="utf-8"
    )
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            conn.read_parquet(str(path)).create_view(path.stem)
        return pa.table(conn.sql(sql))
