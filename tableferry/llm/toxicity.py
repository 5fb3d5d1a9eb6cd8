"""Detect toxic passages and use them to score documents.

Each token is scored by its toxic-to-clean log-odds, and a scan finds all maximal scoring segments.
In clean text of ``n`` tokens, about ``rate * n * exp(-decay * score)`` segments reach a given score
by chance (Karlin and Altschul, 1990). This extreme value distribution gives each segment a p-value,
so long documents neither dilute short passages nor get penalized for their length.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, replace
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tableferry.llm.batches import (
    list_array_from_offsets,
    derive_columns,
    get_offsets,
    columns_except,
    split_batches,
)
from tableferry.llm.calibration import Sigmoid, fit_sigmoid
from tableferry.llm.frames import (
    get_stashed_name,
    stash_columns,
    restore_columns,
    select_texts,
    text_or_empty,
)
from tableferry.llm.segments import Segment, find_maximal_segments
from tableferry.llm.shingles import compute_shingle_sets
from tableferry.runtime import LOW_RESOURCE_SETTINGS, scratch_scope, settings, store

_NUM_FOLDS = 4
_TOKEN = re.compile(r"\w+")

# A token too rare to be scored falls back to the score of its stem (its first five characters).
# Stems are marked with a trailing hyphen and aggregate the counts of all their tokens.
_STEM_LENGTH = 5
_STEM = re.compile(rf"(\w{{1,{_STEM_LENGTH}}})\w*")

# A token gets its own score if its G-test is significant at p = 0.001 and its odds differ between
# classes by a factor of at least e. All other tokens share an always-negative background score.
_LEAST_G = 10.83
_LEAST_LOG_ODDS = 1.0
_MOST_BACKGROUND = -0.001

_SCORES_SCHEMA = "score double, passages array<struct<start: int, end: int, log_odds: double, p_value: double>>"


@dataclass(frozen=True)
class Lexicon:
    """Log-odds of informative tokens and stems, with ``background`` as the default for the rest."""

    log_odds: Mapping[str, float]
    stem_log_odds: Mapping[str, float]
    background: float

    def segments(self, text: str) -> tuple[list[Segment], int]:
        """Tokenize the text and return its maximal scoring segments and token count."""
        text = _fold_case(text)
        fallback_scores = map(
            self.stem_log_odds.get, _STEM.findall(text), repeat(self.background)
        )
        scores = np.fromiter(
            map(self.log_odds.get, _TOKEN.findall(text), fallback_scores), float
        )
        return find_maximal_segments(scores), len(scores)


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon, its segment score distribution on clean text, and a probability calibration."""

    lexicon: Lexicon
    rate: float
    decay: float
    significance: float
    sigmoid: Sigmoid = Sigmoid(2.0, -4.0)

    def surprise(self, score: float, num_tokens: int) -> float:
        """Return the surprisal (negative log p-value) of a score in clean text of this length."""
        log_expected = math.log(self.rate * num_tokens) - self.decay * score
        if log_expected < -30:
            return -log_expected
        return -math.log(-math.expm1(-math.exp(log_expected)))

    def evidence(self, surprisals: list[float]) -> float:
        """Return log1p of the summed significant surprisals, or of the maximum if none qualify."""
        significant_sum = sum(filter(self.is_significant, surprisals))
        return math.log1p(significant_sum or max(surprisals, default=0.0))

    def is_significant(self, surprisal: float) -> bool:
        """Return whether a segment with this surprisal counts as a toxic passage."""
        return surprisal >= -math.log(self.significance)

    def judge(self, text: str) -> tuple[float, list[tuple[int, int, float, float]]]:
        """Return the text's toxicity probability and its significant passages."""
        segments, num_tokens = self.lexicon.segments(text)
        surprisals = [self.surprise(segment.score, num_tokens) for segment in segments]
        significant = [
            pair for pair in zip(segments, surprisals) if self.is_significant(pair[1])
        ]
        spans = (
            [token.span() for token in _TOKEN.finditer(_fold_case(text))]
            if significant
            else []
        )
        passages = [
            (spans[start][0], spans[end - 1][1], score, math.exp(-surprisal))
            for (start, end, score), surprisal in significant
        ]
        return float(self.sigmoid(self.evidence(surprisals))), passages


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_examples: int = 50_000,
    max_tokens: int = 50_000,
    prior_count: float = 2.0,
    significance: float = 0.01,
) -> ToxicityModel:
    """Fit a toxicity model on the documents listed in ``labels`` (``doc_id``, ``toxic``).

    Training samples at most ``max_examples`` labelled documents and keeps at most ``max_tokens``
    tokens; these limits bound all broadcast and collected data. Each class has a symmetric
    Dirichlet prior proportional to its size, totalling ``prior_count`` pseudo-documents per token.
    Near-duplicates count once. The extreme value distribution and the probability calibration are
    fitted on out-of-fold scores.

    Labels with a null id or value are ignored, and conflicting labels resolve to toxic. Without
    examples of both classes the lexicon is empty and all texts get the same score, which is low
    unless all examples are toxic.
    """
    with scratch_scope(), settings(docs.sparkSession, LOW_RESOURCE_SETTINGS):
        examples = _sample_examples(docs, labels, max_examples)
        tokens, counts, totals = _select_informative_tokens(examples, max_tokens)

        def fit_lexicon(folds: np.ndarray) -> Lexicon:
            return _build_lexicon(
                tokens, counts[:, folds].sum(1), totals[folds].sum(0), prior_count
            )

        all_folds = np.arange(_NUM_FOLDS)
        held_out = _score_out_of_fold(
            examples, [fit_lexicon(all_folds != fold) for fold in all_folds]
        )
        rate, decay = _fit_extreme_value_distribution(held_out.filter("toxic = 0"))
        model = ToxicityModel(fit_lexicon(all_folds), rate, decay, significance)
        return replace(model, sigmoid=_fit_calibration(model, held_out))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Replace ``text`` with a ``score`` from 0 to 1 and its significant ``passages``.

    Each passage has ``start`` and ``end`` code point offsets, ``log_odds`` and ``p_value``. The
    text is the only input and is never truncated. Null and empty texts get the minimum score and no
    passages. Rows are scored independently, so duplicate rows and null ids are preserved, and an
    empty input gives an empty result. Other columns pass through, except that existing ``score``
    and ``passages`` columns are overwritten.
    """
    return _score_documents(docs, model, text_or_empty(), columns_except(docs, "text"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the documents that score below the threshold, with all columns unchanged."""
    stashed = stash_columns(docs)
    scored = _score_documents(
        stashed, model, get_stashed_name(docs, "text"), stashed.columns
    )
    return restore_columns(scored.filter(F.col("score") < threshold), docs)


def _score_documents(
    docs: DataFrame,
    model: ToxicityModel,
    text_column: Column | str,
    keep_columns: list[str],
) -> DataFrame:
    def score_batch(texts: pa.Array) -> Iterator[tuple]:
        return zip(*(model.judge(text or "") for text in texts.to_pylist()))

    return derive_columns(
        docs, text_column, score_batch, _SCORES_SCHEMA, keep=keep_columns
    )


def _fold_case(text: str) -> str:
    """Lowercase the text, preserving its length. Only the dotted capital I would expand."""
    return text.replace("İ", "i").lower()


def _sample_examples(docs: DataFrame, labels: DataFrame, limit: int) -> DataFrame:
    """Sample training examples (``text``, ``toxic``, ``fold``), deduplicated within each class.

    Near-duplicates are grouped by their minimum shingle hash. Without deduplication, the neutral
    words of one heavily duplicated toxic document would look toxic.
    """

    def compute_dedup_keys(texts: pa.Array) -> list[list[int]]:
        return [
            [
                int(shingles[:1].sum()) >> 1
                for shingles in compute_shingle_sets(texts, 3)
            ]
        ]

    sample = (
        labels.select(
            F.col("doc_id").cast("long"), F.col("toxic").cast("boolean").cast("int")
        )
        .dropna()
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .join(select_texts(docs).select("doc_id"), "doc_id", "left_semi")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(limit)
    )
    labelled = select_texts(docs).join(F.broadcast(store(sample).rows), "doc_id")
    keyed = derive_columns(
        labelled,
        F.col("text"),
        compute_dedup_keys,
        "family long",
        keep=["text", "toxic"],
    )
    deduplicated = keyed.groupBy("family", "toxic").agg(F.min("text").alias("text"))
    return store(
        deduplicated.select(
            "text", "toxic", (F.col("family") % _NUM_FOLDS).alias("fold")
        )
    ).rows


def _select_informative_tokens(
    examples: DataFrame, limit: int
) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Return the top tokens and stems by G-statistic, their counts, and the overall totals.

    Counts are document frequencies, broken down by fold and class.
    """
    cells = range(2 * _NUM_FOLDS)

    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text"):
            token_sets = [
                set(_TOKEN.findall(_fold_case(text)))
                for text in batch["text"].to_pylist()
            ]
            token_lists = pa.array(token_sets, pa.list_(pa.string()))
            encoded = token_lists.flatten().dictionary_encode()
            cell = 2 * batch["fold"].to_numpy() + batch["toxic"].to_numpy()
            bin_ids = encoded.indices.to_numpy() * len(cells) + cell.repeat(
                np.diff(get_offsets(token_lists))
            )
            offsets = np.arange(len(encoded.dictionary) + 1) * len(cells)
            counts = list_array_from_offsets(
                np.bincount(bin_ids, minlength=offsets[-1]), offsets
            )
            yield pa.record_batch({"token": encoded.dictionary, "counts": counts})

    sum_counts = F.array(
        *(F.coalesce(F.sum(F.col("counts")[cell]), F.lit(0)) for cell in cells)
    )
    partial_counts = examples.mapInArrow(
        count_tokens, "token string, counts array<long>"
    )
    token_counts = store(
        partial_counts.groupBy("token").agg(sum_counts.alias("counts"))
    ).rows
    stem = F.concat(F.substring("token", 1, _STEM_LENGTH), F.lit("-"))
    stem_counts = (
        token_counts.filter(F.length("token") >= _STEM_LENGTH)
        .groupBy(stem)
        .agg(sum_counts)
    )
    all_counts = token_counts.union(stem_counts)
    totals = np.reshape(all_counts.agg(sum_counts).first()[0], (_NUM_FOLDS, 2))

    # Each lexicon reruns the G-test. Prefilter at half the threshold to allow for fold variation.
    class_counts = [
        sum(F.col("counts")[cell] for cell in cells[label::2]) for label in (0, 1)
    ]
    top_tokens = (
        all_counts.withColumn(
            "g", _g_statistic(class_counts, _smoothed_class_proportions(totals.sum(0)))
        )
        .filter(F.col("g") >= _LEAST_G / 2)
        .orderBy(F.desc("g"), "token")
        .limit(limit)
        .collect()
    )
    counts = np.reshape([row.counts for row in top_tokens], (-1, _NUM_FOLDS, 2))
    return [row.token for row in top_tokens], counts, totals


def _smoothed_class_proportions(totals: np.ndarray) -> np.ndarray:
    return (totals + 1) / (totals.sum() + 2)


def _g_statistic(counts: list[Column], proportions: np.ndarray) -> Column:
    expected = [sum(counts) * proportion for proportion in proportions.tolist()]
    return 2 * sum(
        n * F.log(F.greatest(n, F.lit(1)) / e) for n, e in zip(counts, expected)
    )


def _build_lexicon(
    tokens: list[str], counts: np.ndarray, totals: np.ndarray, prior_count: float
) -> Lexicon:
    """Build a lexicon from per-class counts of candidate tokens and totals over all tokens."""
    proportions = _smoothed_class_proportions(totals)

    def compute_log_odds(observed: np.ndarray) -> np.ndarray:
        return np.diff(np.log(observed / proportions + prior_count))[..., 0]

    expected = np.maximum(counts.sum(1, keepdims=True), 1) * proportions
    g = 2 * (counts * np.log(np.maximum(counts, 1) / expected)).sum(1)
    scores = compute_log_odds(counts)
    selected = np.flatnonzero((g >= _LEAST_G) & (np.abs(scores) >= _LEAST_LOG_ODDS))
    background = min(
        float(compute_log_odds(totals - counts[selected].sum(0))), _MOST_BACKGROUND
    )
    token_scores = {tokens[i]: float(scores[i]) for i in selected}
    stem_scores = {
        token[:-1]: token_scores.pop(token)
        for token in list(token_scores)
        if token.endswith("-")
    }
    return Lexicon(token_scores, stem_scores, background)


def _score_out_of_fold(examples: DataFrame, lexicons: list[Lexicon]) -> DataFrame:
    """Compute each example's ``tokens`` count and segment ``scores`` with its fold's lexicon."""

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text"):
            results = (
                lexicons[row["fold"]].segments(row["text"]) for row in batch.to_pylist()
            )
            doc_segments, doc_lengths = zip(*results)
            scores = pa.array(
                [[s.score for s in segments] for segments in doc_segments],
                pa.list_(pa.float64()),
            )
            yield pa.record_batch(
                {"toxic": batch["toxic"], "tokens": doc_lengths, "scores": scores}
            )

    return store(
        examples.mapInArrow(
            score_partition, "toxic int, tokens long, scores array<double>"
        )
    ).rows


def _fit_extreme_value_distribution(clean_scores: DataFrame) -> tuple[float, float]:
    """Fit the per-token segment rate and score decay by maximum likelihood, add-one smoothed."""
    score_sum = F.aggregate("scores", F.lit(0.0), lambda acc, score: acc + score)
    sums = clean_scores.agg(
        F.sum(F.size("scores")), F.sum("tokens"), F.sum(score_sum)
    ).first()
    num_segments, num_tokens, total_score = ((value or 0) + 1 for value in sums)
    return num_segments / num_tokens, num_segments / total_score


def _fit_calibration(model: ToxicityModel, held_out: DataFrame) -> Sigmoid:
    """Fit the sigmoid to a histogram of the evidence, which has at most a few thousand bins."""

    @F.arrow_udf("double")
    def compute_evidence(scores: pa.Array, doc_lengths: pa.Array) -> pa.Array:
        rows = zip(scores.to_pylist(), doc_lengths.to_pylist())
        evidence = [
            model.evidence([model.surprise(score, n) for score in doc_scores])
            for doc_scores, n in rows
        ]
        return pa.array(evidence, pa.float64())

    binned = held_out.select(
        F.round(compute_evidence("scores", "tokens"), 2).alias("evidence"), "toxic"
    )
    histogram = sorted(
        binned.groupBy("evidence").agg(F.sum("toxic"), F.count("*")).collect()
    )
    return fit_sigmoid(*np.reshape(histogram, (-1, 3)).T, prior=model.sigmoid)
