"""Test helpers for generating synthetic text and small DataFrames."""

import random
from collections.abc import Iterable

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tripmart.sources.tables import create_small_dataframe

# Column names the operators use internally. Input columns with these names must be left unchanged.
CONFLICTING_COLUMN_NAMES = (
    "key row set node root path ids start length offset score count part digest block lane host"
    " canonical listed draw labels partition n_tokens item_id turns"
).split()

# Synthetic documents with null, blank, non-ASCII and very long texts, and null and duplicate ids.
EDGE_CASE_DOCUMENTS = [
    (900, None),
    (901, ""),
    (902, " \t\n "),
    (903, "one"),
    (
        904,
        "Größe ΟΔΟΣ İstanbul 漢字 \U0001f600 e\u0301 \u00a0x\u2003y <|endoftext|> it's\x00",
    ),
    (905, "again " * 20_000),
    (906, "a row that comes twice in the table"),
    (906, "a row that comes twice in the table"),
    (906, "another text under the same id"),
    (None, "a text without an id"),
    (-(2**63), "the lowest id"),
]


def generate_text(seed: int, num_words: int, vocabulary: int = 5000) -> str:
    """Generate reproducible random words; different seeds give unrelated texts."""
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(num_words))


def replace_random_words(text: str, seed: int, num_edits: int) -> str:
    """Return ``text`` with ``num_edits`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split()
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = f"x{rng.randrange(10**6)}"
    return " ".join(words)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    missing_columns = [
        name for name in CONFLICTING_COLUMN_NAMES if name not in df.columns
    ]
    return df.withColumns({name: lit(name) for name in missing_columns})


def make_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame from (doc_id, text) rows, with extra columns to expose name collisions."""
    return with_conflicting_columns(
        create_small_dataframe(spark, rows, "doc_id long, text string")
    )


def read_sample_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def read_sample_documents(data_dir: str) -> list[tuple]:
    return [
        (row["doc_id"], row["text"]) for row in read_sample_rows(data_dir, "documents")
    ]


def to_sorted_tuples(rows: DataFrame | Iterable) -> list[tuple]:
    """Return the rows as tuples in a deterministic, null-safe sort order."""
    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows), key=repr
    )


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
