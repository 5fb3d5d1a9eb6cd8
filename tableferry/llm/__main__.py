"""Run one corpus query over a folder of Parquet tables, and write its result as Parquet."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tableferry.llm import queries
from tableferry.runtime import scratch_scope
from tableferry.session import session_builder

COMMANDS = {
    "exact-dedup": queries.exact_copies,
    "line-dedup": queries.texts_without_repeated_lines,
    "near-dedup": queries.near_duplicate_documents,
    "vector-dedup": queries.near_duplicate_vectors,
    "pii": queries.personal_data,
    "toxicity": queries.toxicity_scores,
    "warc": queries.archived_pages,
    "html": queries.page_texts,
    "tokenize": queries.token_round_trip,
    "pack": queries.packed_pieces,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the query specified on the command line."""
    parser = argparse.ArgumentParser(prog="tableferry.llm", description=__doc__)
    parser.add_argument("command", choices=COMMANDS)
    parser.add_argument(
        "tables", help="the folder that holds documents.parquet and the others"
    )
    parser.add_argument("output", help="a folder that does not exist yet")
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or session_builder().getOrCreate()
    with scratch_scope():
        COMMANDS[args.command](spark, args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
