"""Small synthetic corpora and brute-force reference implementations."""

from __future__ import annotations

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableferry.runtime import create_local_dataframe

# Names that the operators use for internal columns, plus one that needs quoting.
CONFLICTING_COLUMNS = "carried_0 content hash text_hash place row first count block rank node removed a.b".split()


def make_df(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    col_names = [column.split()[0] for column in schema.split(", ")]
    return create_local_dataframe(
        spark, [dict(zip(col_names, row)) for row in rows], schema
    ).coalesce(2)


def make_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return make_df(spark, rows, "doc_id long, text string")


def add_conflicting_columns(df: DataFrame, *extra_cols: str) -> DataFrame:
    return df.select(
        "*",
        *(F.lit("mine").alias(name) for name in [*CONFLICTING_COLUMNS, *extra_cols]),
    )


def conflicting_columns_preserved(rows: list) -> bool:
    return bool(rows) and all(
        row[name] == "mine" for row in rows for name in CONFLICTING_COLUMNS
    )


def words(rng: random.Random, count: int, vocab_size: int = 5000) -> list[str]:
    return [f"w{rng.randrange(vocab_size)}" for _ in range(count)]


def find_connected_components(
    ids: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each ID to the smallest ID in its connected component, using union-find."""
    parent = {node: node for node in ids}

    def find_root(node: int) -> int:
        while parent[node] != node:
            node = parent[node]
        return node

    for edge in edges:
        min_root, max_root = sorted(map(find_root, edge))
        parent[max_root] = min_root
    return {node: find_root(node) for node in parent}


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
