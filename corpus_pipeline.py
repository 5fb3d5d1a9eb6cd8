"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the input data directory.
All stages except the last preserve their input columns, regardless of name, and update ``n_chars``
when the text changes. Every stage processes texts of any length without truncation, accepts nulls
in any column, and returns an empty DataFrame for empty input.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableferry.llm.bpe import get_tokenizer_path
from tableferry.llm.frames import (
    get_stashed_name,
    stash_columns,
    restore_columns,
    text_or_empty,
)
from tableferry.llm.line_dedup import drop_duplicate_lines
from tableferry.llm.minhash import drop_near_duplicates
from tableferry.llm.packing import pack_documents
from tableferry.llm.pii import fit_pii, redact_pii
from tableferry.llm.pii_examples import generate_synthetic_examples
from tableferry.llm.queries import read_table, train_toxicity_model
from tableferry.llm.toxicity import drop_toxic
from tableferry.runtime import materialize_result


def without_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents flagged by a toxicity model trained on the labelled documents in ``sf_dir``.

    Only the text is scored, so duplicate rows get the same result. Null and empty texts are kept.
    """
    return drop_toxic(docs, train_toxicity_model(spark, sf_dir))


def without_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate lines, keeping the first occurrence, and drop documents left blank as a result.

    Null and empty texts are kept. Null ids sort last, and ties on id are broken by a text hash.
    Rows with the same id and text are treated as one document.
    """
    stashed_df = stash_columns(docs, doc_id=F.col("doc_id"), text=F.col("text")).drop(
        get_stashed_name(docs, "text")
    )
    is_emptied = (F.size("removed_lines") > 0) & ~text_or_empty().rlike(r"\S")
    return _update_char_count(
        restore_columns(
            drop_duplicate_lines(stashed_df).filter(~is_emptied),
            docs,
            text=F.col("text"),
        )
    )


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per near-duplicate cluster (at least 80% similarity on five-word shingles).

    The smallest id is kept, with nulls last and ties broken by a text hash. Null and empty texts
    are not clustered, but rows with the same id and text are always deduplicated.
    """
    return drop_near_duplicates(docs)


def without_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders such as ``<EMAIL>``.

    Rows are processed independently and none are dropped. Null and empty texts are unchanged.
    """
    return _update_char_count(
        redact_pii(docs, fit_pii(generate_synthetic_examples(spark)))
    )


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and assign each chunk, with its token ids, a position in a sequence.

    Each row is one document; a null or empty text yields only the end-of-document token.
    ``doc_id`` is the only input column passed through.
    """
    return pack_documents(docs, get_tokenizer_path())


STAGES = [
    ("toxicity", without_toxic_documents),
    ("line_dedup", without_repeated_lines),
    ("minhash_near_dedup", without_near_copies),
    ("pii", without_personal_data),
    ("best_fit_packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``.

    Each stage's output is materialized as Parquet in shared storage, so losing an executor reruns
    at most part of one stage. The output is deleted once the next stage's output is written.
    """

    def run_stages(stages: list) -> DataFrame:
        *upstream_stages, (_, stage) = stages
        if not upstream_stages:
            return stage(spark, read_table(spark, sf_dir, "documents"), sf_dir)
        return stage(
            spark,
            materialize_result(spark, partial(run_stages, upstream_stages)),
            sf_dir,
        )

    return materialize_result(spark, partial(run_stages, STAGES))


def _update_char_count(docs: DataFrame) -> DataFrame:
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )
