"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import random
from collections.abc import Callable, Iterable, Sequence
from itertools import combinations

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from stationlab.session import create_small_dataframe

SYLLABLES = "ba ko ri men tal us or vi nä ed sho lu".split()
# Column names that the operators use internally.
CLASHING_NAMES = """
    row document place first root node item key digest removed count score ids source start weight
    spans shared host cohort cohorts quality n_words class_id fingerprint _salt odd.name
""".split()


def generate_prose(seed: int, n_words: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def generate_junk_text(seed: int, n_words: int) -> str:
    """Generate deliberately low-quality text: all uppercase with excessive punctuation."""
    return generate_prose(seed, n_words).upper().replace(" ", "!! ")


def edited(text: str, seed: int, n_edits: int = 1) -> str:
    """Return ``text`` with ``n_edits`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = f"x{seed}"
    return " ".join(words)


EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\n\r\n "),
    (None, generate_prose(1, 50)),
    (None, None),
    (4, generate_prose(2, 60)),
    (4, generate_prose(2, 60)),
    (4, generate_prose(3, 40)),
    (-5, "Ünï çödé\xa0😀 \x00 ▁<s> İ\u2028end"),
    (6, "one"),
    (7, generate_prose(4, 30_000)),
    (8, "z" * 40_000),
    (9, "again " * 5_000),
]


def corpus(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame of ``(doc_id, text)`` rows with at most three partitions."""
    return create_small_dataframe(spark, rows, "doc_id long, text string").coalesce(3)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(lit("extra").alias(name) for name in CLASHING_NAMES))


def brute_force_connected_components(
    n_nodes: int, has_edge: Callable[[int, int], bool]
) -> list[int]:
    """Label each node with the lowest index in its connected component by checking all pairs."""
    labels = list(range(n_nodes))
    for a, b in combinations(range(n_nodes), 2):
        if labels[a] != labels[b] and has_edge(a, b):
            low, high = sorted((labels[a], labels[b]))
            labels = [low if label == high else label for label in labels]
    return labels


def lcs_length(left: Sequence, right: Sequence) -> int:
    row = [0] * (len(right) + 1)
    for left_item in left:
        prev_row, row = row, [0]
        for j, right_item in enumerate(right):
            row.append(
                prev_row[j] + 1
                if left_item == right_item
                else max(row[-1], prev_row[j + 1])
            )
    return row[-1]


def query(data_dir: str, statement: str) -> pa.Table:
    """Run DuckDB SQL over the text tables of a data folder."""
    with duckdb.connect() as conn:
        for name in ("documents", "benchmark", "labels", "pages"):
            conn.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return conn.sql(statement).to_arrow_table()
