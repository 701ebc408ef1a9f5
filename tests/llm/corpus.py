"""Helpers for building small test corpora. All words and texts are synthetic."""

import random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

SYLLABLES = {
    "north": ["ka", "ri", "ton", "vel", "us", "mi", "dra"],
    "south": ["zo", "pu", "ché", "lla", "ño", "gi", "bba"],
    "east": ["xe", "shy", "qo", "wü", "hh", "jy", "öf"],
}

LONG_TEXT = " ".join(f"word{i % 7919}" for i in range(60_000))

# Null and duplicate IDs, duplicate rows, and null, blank, short, long or whitespace-free texts.
EDGE_CASE_ROWS = [
    (None, "no id at all"),
    (1, None),
    (2, ""),
    (3, " \n\t "),
    (4, "twice the very same row of words"),
    (4, "twice the very same row of words"),
    (5, "one id"),
    (5, "with two texts"),
    (6, LONG_TEXT),
    (7, "ab" * 20_000),
    (8, "é中😀 \x00 ▁x y"),
    (-(2**63), "least"),
    (2**63 - 1, "greatest"),
]

# Names that collide with the operators' intermediate and output columns.
CONFLICTING_COLUMNS = (
    "_work",
    "_computed",
    "_key0",
    "row",
    "node",
    "digest",
    "score",
    "rate",
    "shard",
    "n_tokens",
    "token_ids",
    "first",
    "copies",
    "odd.name",
)


def generate_text(rng: random.Random, num_words: int, language: str = "north") -> str:
    """Generate a text of random words, each with two to four syllables."""
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(2, 4)))
        for _ in range(num_words)
    )


def make_df(
    spark: SparkSession, rows: list[tuple], **columns: pa.DataType
) -> DataFrame:
    """Create a DataFrame from tuples, using the given column names and Arrow types."""
    records = [dict(zip(columns, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, pa.schema(columns)))


def documents(spark: SparkSession, rows) -> DataFrame:
    """Create a documents DataFrame from (doc_id, text) pairs."""
    return make_df(spark, list(rows), doc_id=pa.int64(), text=pa.string())


def with_conflicting_columns(rows: DataFrame) -> DataFrame:
    """Add each column in `CONFLICTING_COLUMNS` with the literal value "mine"."""
    return rows.selectExpr(
        "*", *(f"'mine' AS `{name}`" for name in CONFLICTING_COLUMNS)
    )


def make_edge_case_documents(spark: SparkSession) -> DataFrame:
    """Create a DataFrame from `EDGE_CASE_ROWS` with the conflicting columns added."""
    return with_conflicting_columns(documents(spark, EDGE_CASE_ROWS))


def sort_rows(rows) -> list[tuple]:
    """Sort tuples with nulls last, matching the order of `collect_sorted_rows`."""
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])


def brute_force_components(ids: list, are_linked) -> list[tuple]:
    """Return each row's ID, its link count and the minimum ID in its connected component."""
    indices = range(len(ids))
    neighbors = [[j for j in indices if i != j and are_linked(i, j)] for i in indices]
    expected = []
    for start in indices:
        visited, frontier = {start}, {start}
        while frontier := {j for i in frontier for j in neighbors[i]} - visited:
            visited |= frontier
        non_null_ids = [ids[i] for i in visited if ids[i] is not None]
        expected.append(
            (ids[start], len(neighbors[start]), min(non_null_ids, default=None))
        )
    return sort_rows(expected)
