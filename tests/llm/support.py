"""Small synthetic corpora and simple reference implementations of shared algorithms."""

import random
from collections.abc import Iterable, Sequence

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staywise.session import create_local_df

# Column names that operators use internally or return. Added to every test table to expose name collisions.
CONFLICTING_COLUMNS = (
    "block bucket component copies count digest document id kept key label node norm part rank score shard size "
    "slice target taken turns vector"
).split()


def create_df(spark: SparkSession, rows: Iterable[Sequence], schema: str) -> DataFrame:
    """Create a multi-partition DataFrame from ``rows``, with ``CONFLICTING_COLUMNS`` added."""
    return (
        create_local_df(spark, rows, schema)
        .repartition(3)
        .withColumns({name: F.lit("x") for name in CONFLICTING_COLUMNS})
    )


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    return create_df(spark, rows, "doc_id long, text string")


def read_table_rows(data_dir: str, name: str, *columns: str) -> list[tuple]:
    return list(
        zip(
            *pq.read_table(f"{data_dir}/{name}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def generate_text(rng: random.Random, num_words: int) -> str:
    """Generate sentences of random synthetic words."""
    syllables = "ba de fi go hu ka le mi no pu ra se ti vo wü".split()
    words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(num_words)
    )
    return " ".join(word + "." * (rng.random() < 0.1) for word in words)


def find_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    parent = {node: node for node in nodes}

    def find_root(node: int) -> int:
        while parent[node] != node:
            node = parent[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parent[high] = low
    return {node: find_root(node) for node in parent}


def sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    return sorted(map(tuple, rows), key=repr)
