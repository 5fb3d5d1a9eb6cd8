"""Near-duplicate document detection using an inverted index over MinHash signatures.

1. Index each distinct shingle set by every (position, value) pair of its signature.
2. Sort postings by corpus frequency and apply a prefix filter. Two sets that match in ``m`` of
   ``k`` positions share one of their ``k - m + 1`` rarest postings, so only that prefix is joined.
3. Count collisions within each posting list. Pairs above the match threshold form clusters.
4. Shuffle each cluster's texts once and verify its candidate pairs on their full shingle sets. A
   very large, sparse cluster is instead verified one posting list at a time.

Pairs never leave a task (see ``linking``), and the texts of other documents are never shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableferry.functions.joins import lookup, bloom_semi_join, split_by_bloom_filter
from tableferry.llm.batches import derive_columns
from tableferry.llm.frames import (
    DOC_KEY_COLUMNS,
    select_keyed_texts,
    restore_columns,
    join_annotations,
)
from tableferry.llm.linking import Subgroups, connect_within_groups
from tableferry.llm.signatures import POSTING_BITS, MinHashScheme
from tableferry.runtime import store, materialize_result

# Block sizes: posting list entries, bytes of cluster text, and number of cluster texts.
LIST_BLOCK = 4096
TEXT_BLOCK_BYTES = 8 * 2**20
TEXT_BLOCK = 1024


def find_near_duplicates(
    docs: DataFrame,
    *,
    width: int = 5,
    threshold: float = 0.8,
    num_hashes: int = 128,
    false_negative_rate: float = 1e-6,
) -> DataFrame:
    """Return one row per document: ``doc_id``, ``n_shingles``, ``component_id`` and ``kept``.

    Documents are linked if the Jaccard similarity of their sets of ``width``-word shingles is at
    least ``threshold``. There are no false positives, and a true link is missed with probability
    at most ``false_negative_rate``. ``component_id`` is the smallest id in the connected component,
    and ``kept`` is true if it equals the row's ``doc_id``. Texts are never truncated.

    Null, empty and blank texts are never linked. Null ids sort last. Duplicate rows each get the
    same result. Other columns are ignored, and empty input produces an empty result.
    """
    components = _find_components(
        docs, MinHashScheme(width, threshold, num_hashes, false_negative_rate)
    )
    return components.select(
        "doc_id",
        F.col("size").alias("n_shingles"),
        F.col("first.doc_id").alias("component_id"),
        F.col("first.doc_id").eqNullSafe(F.col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    *,
    width: int = 5,
    threshold: float = 0.8,
    num_hashes: int = 128,
    false_negative_rate: float = 1e-6,
) -> DataFrame:
    """Keep exactly one row per ``find_near_duplicates`` component, with all columns unchanged.

    The row with the smallest id is kept, with ties broken by text hash. Rows with the same id and
    text are also deduplicated.
    """
    duplicate_flags = (
        _find_components(
            docs, MinHashScheme(width, threshold, num_hashes, false_negative_rate)
        )
        .groupBy(
            *DOC_KEY_COLUMNS,
            (F.col("first") == F.struct(*DOC_KEY_COLUMNS, "doc_id")).alias("stays"),
        )
        .count()
        .filter("count > 1 OR NOT stays")
    )
    annotated, passthrough = join_annotations(docs, store(duplicate_flags).rows)
    deduplicated = annotated.filter(F.coalesce("stays", F.lit(True))).dropDuplicates(
        DOC_KEY_COLUMNS
    )
    return restore_columns(deduplicated, docs).union(restore_columns(passthrough, docs))


def _find_components(docs: DataFrame, scheme: MinHashScheme) -> DataFrame:
    """Return each row's id, key, shingle set ``size`` and its component's ``first`` document."""
    texts = select_keyed_texts(docs)
    doc_ref = F.struct(*DOC_KEY_COLUMNS, "doc_id")

    def compute_components() -> DataFrame:
        signatures = derive_columns(
            texts,
            F.col("text"),
            scheme.sign,
            scheme.SIGNED,
            keep=["doc_id", *DOC_KEY_COLUMNS],
        )
        signatures = store(
            signatures.withColumn("node", F.monotonically_increasing_id())
        ).rows
        # Use the first row as the representative of all rows with the same shingle set.
        representative = F.min(
            F.struct(doc_ref.alias("first"), F.col("node").alias("leader"))
        )
        representatives = (
            signatures.filter("size > 0")
            .groupBy("digest")
            .agg(representative.alias("set"))
        )
        with_leaders = lookup(
            signatures.drop("postings", "sketch"), representatives, "digest"
        ).withColumns(
            {
                "leader": F.coalesce("set.leader", "node"),
                "first": F.coalesce("set.first", doc_ref),
            }
        )
        nodes = store(with_leaders.drop("digest", "set")).rows

        distinct_signatures = _exclude_duplicates(
            signatures, nodes.filter("node != leader")
        )
        posting_lists = store(_prefix_filter(distinct_signatures, scheme.matches)).rows
        clusters = connect_within_groups(
            posting_lists.withColumn("weight", F.lit(1)),
            distinct_signatures.select("node", "size", "sketch"),
            scheme.screen,
            LIST_BLOCK,
        )
        verified = _verify_clusters(
            clusters.join(nodes, "node"), posting_lists, texts, scheme
        )
        component_roots = (
            verified.join(nodes, "node")
            .groupBy("component")
            .agg(F.min("first").alias("reached"))
        )
        leader_roots = lookup(verified, component_roots, "component").withColumnRenamed(
            "node", "leader"
        )
        return nodes.join(leader_roots, "leader", "left").select(
            "doc_id",
            *DOC_KEY_COLUMNS,
            "size",
            F.coalesce("reached", "first").alias("first"),
        )

    return materialize_result(docs.sparkSession, compute_components)


def _exclude_duplicates(signatures: DataFrame, duplicates: DataFrame) -> DataFrame:
    """Anti-join non-empty signatures with ``duplicates``; a Bloom filter limits the shuffle."""
    signatures, duplicates = (
        df.withColumn("hash", F.xxhash64("node")) for df in (signatures, duplicates)
    )
    candidates, unmatched = split_by_bloom_filter(
        signatures.filter("size > 0"), duplicates, "hash"
    )
    return unmatched.unionByName(candidates.join(duplicates, "node", "left_anti"))


def _prefix_filter(signatures: DataFrame, min_matches: int) -> DataFrame:
    """Return each set's shared postings as ``group``, excluding its most frequent ones.

    A set with no remaining postings shares too few to match any other set.
    """
    postings = signatures.select("node", F.explode("postings").alias("posting"))
    # Group by the negated posting so the join gets its own shuffles, where skewed keys are split.
    frequency = F.ceil(8 * F.log2("count"))
    shared_postings = (
        postings.groupBy((-F.col("posting")).alias("negated"))
        .count()
        .filter("count > 1")
        .select((-F.col("negated")).alias("posting"), frequency.alias("frequency"))
    )
    sort_key = F.shiftleft("frequency", POSTING_BITS) + F.col("posting")
    prefix_length = F.size("postings") - min_matches + 1
    return (
        postings.join(shared_postings, "posting")
        .select("node", sort_key.alias("posting"))
        .repartition("node")
        .groupBy("node")
        .agg(F.sort_array(F.collect_list("posting")).alias("postings"))
        .filter(prefix_length > 0)
        .select("node", F.explode(F.slice("postings", 1, prefix_length)).alias("group"))
    )


def _verify_clusters(
    clusters: DataFrame,
    posting_lists: DataFrame,
    texts: DataFrame,
    scheme: MinHashScheme,
) -> DataFrame:
    """Find connected components within each candidate cluster using exact Jaccard similarity."""
    member_keys = store(
        clusters.select(F.col("component").alias("group"), "node", *DOC_KEY_COLUMNS)
    ).rows
    member_texts = (
        bloom_semi_join(texts, member_keys, "text_hash")
        .dropDuplicates(DOC_KEY_COLUMNS)
        .join(member_keys, DOC_KEY_COLUMNS)
    )
    weight = F.greatest(F.octet_length("text"), F.lit(TEXT_BLOCK_BYTES // TEXT_BLOCK))
    members = store(
        member_texts.select("group", "node", weight.alias("weight"), "text")
    ).rows
    return connect_within_groups(
        members.drop("text"),
        members.select("node", "text"),
        scheme.confirm,
        TEXT_BLOCK_BYTES,
        disjoint=True,
        subgroups=Subgroups(posting_lists, scheme.prefix),
    )
