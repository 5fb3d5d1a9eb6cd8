"""Detect and redact PII by extracting candidate spans and classifying them with boosted trees.

Detection and redaction are column expressions, with the trees compiled to SQL. They run in the scan
that reads the documents: nothing is shuffled, and no Python runs on the executors.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tableferry.functions.arrays import let, prefix_scan
from tableferry.llm.boosting import Tree, fit_trees, margin_sql, predict_margins
from tableferry.llm.calibration import Sigmoid, fit_sigmoid
from tableferry.llm.frames import (
    get_stashed_name,
    stash_columns,
    restore_columns,
    text_or_empty,
)
from tableferry.llm.pii_candidates import (
    RULE_BASED_PATTERNS,
    MODEL_SCORED_PATTERNS,
    PII_KINDS,
    extract_candidates,
)

# Candidate decision thresholds, in tie-breaking order.
_THRESHOLDS = (0.5, 0.4, 0.6, 0.3, 0.7, 0.2, 0.8, 0.1, 0.9)


@dataclass(frozen=True)
class PiiModel:
    """Boosted trees with sigmoid calibration and a probability threshold for each PII kind."""

    trees: list[Tree]
    sigmoid: Sigmoid
    thresholds: Mapping[str, float]

    def probability_sql(self, features: str) -> str:
        """Return a SQL expression over ``features`` for the probability that a candidate is PII."""
        slope, intercept = self.sigmoid
        return f"1 / (1 + exp(-({slope!r}D * {margin_sql(self.trees, features)} + {intercept!r}D)))"


def fit_pii(
    examples: DataFrame,
    *,
    max_examples: int = 50_000,
    num_trees: int = 40,
    max_depth: int = 5,
    false_negative_cost: float = 2.0,
) -> PiiModel:
    """Train a PII model on ``text`` and its labelled ``spans`` (``kind``, ``start``, ``end``).

    ``pii_examples.generate_synthetic_examples`` produces suitable rows. Training samples at most
    ``max_examples`` candidates and collects only their counts per feature vector. Texts are split
    by hash: two thirds train the trees, and the rest are held out for calibration and per-kind
    threshold tuning, where a false negative costs ``false_negative_cost`` false positives. Null
    texts and spans are treated as empty. A kind with no positive examples is never predicted, so a
    model trained on empty input detects only the rule-based kinds.
    """
    labelled = examples.select(text_or_empty().alias("text"), "spans")
    text_hash = F.xxhash64("text").alias("draw")
    candidates = labelled.select(
        "spans", text_hash, F.inline(extract_candidates(F.col("text")))
    )
    rows = (
        candidates.filter(F.col("rank") >= len(RULE_BASED_PATTERNS))
        .select(
            "draw",
            "start",
            "rank",
            "features",
            F.exists("spans", _candidate_matches_span).alias("hit"),
        )
        .orderBy("draw", "start", "rank")
        .limit(max_examples)
        .groupBy(F.pmod("draw", F.lit(3)), "rank", "features")
        .agg(F.count_if("hit"), F.count("*"))
        .collect()
    )
    fold, rank, features, positives, totals = (
        np.array(sorted(rows), np.int64).reshape(-1, 5).T
    )
    held_out = fold == 0
    trees = fit_trees(
        features[~held_out],
        positives[~held_out],
        totals[~held_out],
        trees=num_trees,
        depth=max_depth,
    )
    margin = predict_margins(trees, features)
    sigmoid = fit_sigmoid(margin[held_out], positives[held_out], totals[held_out])

    def select_threshold(kind_mask: np.ndarray) -> float:
        def compute_cost(threshold: float) -> float:
            predicted = sigmoid(margin) >= threshold
            errors = np.where(
                predicted, totals - positives, false_negative_cost * positives
            )
            return errors[kind_mask & held_out].sum()

        return (
            min(_THRESHOLDS, key=compute_cost)
            if positives[kind_mask].any()
            else float("inf")
        )

    thresholds = {
        kind: select_threshold(rank == PII_KINDS.index(kind))
        for kind in MODEL_SCORED_PATTERNS
    }
    return PiiModel(trees, sigmoid, thresholds)


def find_pii(docs: DataFrame, model: PiiModel) -> DataFrame:
    """Add the detected PII ``spans`` and the ``redacted`` text to each row.

    A span has a ``kind``, ``start`` and ``end`` in code points, and a ``probability``. Spans are
    sorted by start, then in ``PII_KINDS`` order. Rule-based spans are always included, with
    probability 1; spans predicted by the model are included unless nested in another span.
    Redaction replaces each run of overlapping spans with the first one's kind, such as ``<EMAIL>``.

    Rows are processed independently and texts are never truncated. Duplicate rows and null ids are
    preserved, and empty input produces an empty result. A null or empty text has no spans and is
    returned as is. Other columns pass through; existing ``spans`` and ``redacted`` are overwritten.
    """
    annotated = _with_spans(docs, model)
    return restore_columns(
        annotated, docs, spans=F.col("spans"), redacted=F.col("redacted")
    )


def redact_pii(docs: DataFrame, model: PiiModel) -> DataFrame:
    """Redact PII in the ``text`` column (see ``find_pii``); all other columns are unchanged."""
    return restore_columns(_with_spans(docs, model), docs, text=F.col("redacted"))


def _candidate_matches_span(span: Column) -> Column:
    """Check whether the current candidate matches a labelled span's kind with IoU of at least 0.8."""
    overlap_length = F.least("end", span["end"]) - F.greatest("start", span["start"])
    union_length = F.greatest("end", span["end"]) - F.least("start", span["start"])
    return (span["kind"] == F.lit(PII_KINDS)[F.col("rank")]) & (
        overlap_length >= 0.8 * union_length
    )


def _with_spans(docs: DataFrame, model: PiiModel) -> DataFrame:
    scored = F.expr(
        f"""transform(candidates, c -> struct(c.start, c.rank, c.end,
            IF(c.features IS NULL, 1D, {model.probability_sql("c.features")}) AS probability))"""
    )
    thresholds = F.lit([float(model.thresholds.get(kind, 0)) for kind in PII_KINDS])
    accepted = F.filter(
        scored, lambda span: span["probability"] >= thresholds[span["rank"]]
    )
    text, spans = F.col("text"), F.col("spans")
    redacted = F.when(F.size(spans) > 0, _redact_spans(text, spans))
    return (
        stash_columns(docs, text=F.make_valid_utf8(text_or_empty()))
        .withColumn("candidates", extract_candidates(text))
        .withColumn(
            "spans",
            F.transform(F.sort_array(_drop_nested_spans(accepted)), _with_kind_name),
        )
        .withColumn(
            "redacted", redacted.otherwise(F.col(get_stashed_name(docs, "text")))
        )
    )


def _with_kind_name(span: Column) -> Column:
    fields = (span[name].alias(name) for name in ("start", "end", "probability"))
    return F.struct(F.lit(PII_KINDS)[span["rank"]].alias("kind"), *fields)


def _running_max_end(spans: Column) -> Column:
    """Return the maximum end offset before each span, followed by the overall maximum."""
    return F.array_prepend(prefix_scan(spans["end"], F.greatest), 0)


def _drop_nested_spans(spans: Column) -> Column:
    """Drop model-scored spans that are contained in another span."""

    def with_sort_key(span: Column) -> Column:
        return F.struct(span["start"], -span["end"], span.alias("span"))

    def drop_nested(sorted_spans: Column) -> Column:
        return let(
            _running_max_end(sorted_spans),
            lambda max_ends: F.filter(
                sorted_spans,
                lambda span, i: (span["rank"] < len(RULE_BASED_PATTERNS))
                | (span["end"] > max_ends[i]),
            ),
        )

    return let(F.sort_array(F.transform(spans, with_sort_key))["span"], drop_nested)


def _redact_spans(text: Column, spans: Column) -> Column:
    """Replace spans with placeholders, slicing the text as UTF-32 for constant-time indexing."""

    def build_redacted_text(utf32: Column, max_ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            part = F.substring(utf32, 4 * start + 1, 4 * (end - start))
            return F.decode(
                F.concat(F.lit("\ufeff".encode("utf-32-be")), part), "UTF-32"
            )

        def redact_span(span: Column, i: Column) -> Column:
            placeholder = F.concat(F.lit("<"), F.upper(span["kind"]), F.lit(">"))
            start = span["start"]
            return F.when(
                start >= max_ends[i],
                F.concat(slice_text(max_ends[i], start), placeholder),
            )

        suffix = slice_text(F.element_at(max_ends, -1), F.length(text))
        return F.concat(F.array_join(F.transform(spans, redact_span), ""), suffix)

    return let(
        F.encode(text, "UTF-32"),
        lambda utf32: let(
            _running_max_end(spans),
            lambda max_ends: build_redacted_text(utf32, max_ends),
        ),
    )
