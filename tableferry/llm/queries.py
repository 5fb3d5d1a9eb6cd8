"""Queries that run the operators with standard parameters on a folder of Parquet tables.

Each query reports on every row and hashes large outputs so that runs can be compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tableferry.llm import (
    bpe,
    embedding_dedup,
    exact_dedup,
    html_text,
    line_dedup,
    minhash,
    packing,
    pii,
    toxicity,
    warc,
)
from tableferry.llm.frames import select_texts
from tableferry.llm.pii_candidates import RULE_BASED_PATTERNS
from tableferry.llm.pii_examples import generate_synthetic_examples
from tableferry.runtime import create_scoped_scratch_dir, materialize_result


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the table ``<name>.parquet`` from ``folder``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's exact-duplicate group and whether the document is kept."""
    marked = exact_dedup.mark_duplicates(
        select_texts(read_table(spark, folder, "documents"))
    )
    digest = F.sha2(exact_dedup.collapse_white_space(F.col("text")), 256)
    return marked.select(
        "doc_id", "keep_id", "group_size", "kept", digest.alias("text_sha256")
    )


def texts_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document with duplicate lines removed, along with the removed line numbers."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return line_dedup.drop_duplicate_lines(docs).withColumn(
        "n_removed", F.size("removed_lines")
    )


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's PII spans, plus counts and a digest of the rule-based ones."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(formatted, ",")

    docs = select_texts(read_table(spark, folder, "documents"))
    return pii.find_pii(docs, pii.fit_pii(generate_synthetic_examples(spark))).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in RULE_BASED_PATTERNS
        ),
        F.sha2(format_spans(filter_spans(*RULE_BASED_PATTERNS)), 256).alias(
            "base_sha256"
        ),
        format_spans(F.col("spans")).alias("spans"),
        F.sha2("redacted", 256).alias("redacted_sha256"),
    )


def is_held_out() -> Column:
    """Check whether a document is in the 20% holdout set used for model evaluation."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def train_toxicity_model(spark: SparkSession, folder: str) -> toxicity.ToxicityModel:
    """Train a toxicity model on the folder's documents, excluding held-out labels."""
    labels = read_table(spark, folder, "labels").filter(~is_held_out())
    return toxicity.fit_toxicity(read_table(spark, folder, "documents"), labels)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's toxicity probability, predicted label and supporting passages."""
    docs = select_texts(read_table(spark, folder, "documents"))
    return toxicity.score_toxicity(docs, train_toxicity_model(spark, folder)).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
        "passages",
    )


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Return the position of each document chunk after packing into 4096-token sequences."""
    chunks = packing.chunk_documents(
        read_table(spark, folder, "documents"), bpe.get_tokenizer_path()
    )
    return packing.assign_sequences(
        chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    )


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to temporary WARC archives, read them back and return record metadata."""

    def round_trip() -> DataFrame:
        archive_dir = create_scoped_scratch_dir(spark).path
        warc.write_archives(read_table(spark, folder, "pages"), archive_dir)
        return warc.read_archives(spark, archive_dir).select(
            "page_id",
            F.length("payload").cast("long").alias("payload_bytes"),
            F.substring_index("payload_digest", ":", -1).alias("payload_digest"),
            "record_type",
            "record_id",
            "refers_to_record",
        )

    records = warc.resolve_revisits(
        materialize_result(spark, round_trip), "payload_bytes"
    )
    return records.drop("record_id", "refers_to_record")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the visible text of each page."""
    pages = read_table(spark, folder, "pages")
    return html_text.extract_text(pages.select("page_id", "url", "html"))


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Return each embedding's links (cosine similarity >= 0.95) and connected component."""
    return embedding_dedup.find_near_duplicate_vectors(
        read_table(spark, folder, "embeddings")
    )


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    docs = select_texts(read_table(spark, folder, "documents"))
    return bpe.encode(docs, bpe.get_tokenizer_path(), round_trip=True).select(
        "doc_id",
        bpe.token_count(F.col("ids")).alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate component (word bigram Jaccard similarity >= 0.8)."""
    return minhash.find_near_duplicates(read_table(spark, folder, "documents"), width=2)
