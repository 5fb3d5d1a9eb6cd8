"""Forecast how long copies take and which attempts will fail.

Both models are fitted using only aggregations, in a single pass over a log of any size.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tableferry.functions.joins import lookup
from tableferry.functions.mounts import MOUNT_SCHEME
from tableferry.history.reports import failed, once, succeeded
from tableferry.names import SOURCE_CATALOG
from tableferry.runtime import store
from tableferry.sources.exports import qualify_with_catalog

GIB = 2**30

# Feature groups. The features in each group are modeled jointly, conditioned on the job kind.
_RISK_FACTORS = {"format": ("format",), "placement": ("object_type", "storage")}


def fit_copy_durations(reports: DataFrame, min_samples: int = 10) -> DataFrame:
    """Fit ``ln(seconds) = intercept + slope * ln(bytes)`` by least squares for each format.

    The coefficients are null if there are too few samples or only one distinct size.
    """
    seconds = (
        (F.col("finished_at") - F.col("started_at"))
        .cast("decimal(20,6)")
        .cast("double")
    )
    copies = once(
        reports.filter(succeeded()).filter(
            "source_bytes > 0 AND finished_at > started_at"
        ),
        F.lower("provider").alias("provider"),
        "source_bytes",
        seconds.alias("seconds"),
    )
    log_seconds = F.ln("seconds")
    log_bytes = F.ln("source_bytes")
    can_fit = (F.count("*") >= min_samples) & (
        F.min("source_bytes") < F.max("source_bytes")
    )
    return (
        copies.groupBy("provider")
        .agg(
            F.count("*").alias("samples"),
            F.when(can_fit, F.regr_intercept(log_seconds, log_bytes)).alias(
                "intercept"
            ),
            F.when(can_fit, F.regr_slope(log_seconds, log_bytes)).alias("slope"),
        )
        .withColumn("seconds_per_gib", F.expr(f"exp(intercept + slope * ln({GIB}))"))
    )


def predict_failure_risks(
    reports: DataFrame,
    requests: DataFrame,
    objects: DataFrame,
    score_from: date,
    smoothing: float = 5.0,
    catalog: str = SOURCE_CATALOG,
) -> DataFrame:
    """Train on reports before ``score_from`` and predict failure probabilities from that date on.

    The model is naive Bayes per job kind: the job kind's prior odds are multiplied by likelihood
    ratios for the object's format and placement. Each rate is smoothed toward its prior with
    ``smoothing`` pseudo-counts, so rare and unseen values fall back to the prior.
    """
    attempts = store(_build_attempt_features(reports, requests, objects, catalog)).rows
    in_scoring_period = F.col("day") >= F.lit(score_from)
    feature_cols = [
        name for factor_cols in _RISK_FACTORS.values() for name in factor_cols
    ]
    training_counts = store(
        attempts.filter(~in_scoring_period)
        .groupBy("job_kind", *feature_cols)
        .agg(F.count("*").alias("tries"), F.count_if("failed").alias("failures")),
        rate=(F.sum("failures") + 1) / (F.sum("tries") + 2),
    )

    def aggregate_counts(*keys: str) -> DataFrame:
        sums = (F.sum(name).alias(name) for name in ("tries", "failures"))
        return training_counts.rows.groupBy(*keys).agg(*sums)

    def with_smoothed_rate(
        df: DataFrame, output_col: str, keys: list[str], prior_rate: Column
    ) -> DataFrame:
        rate = (F.col("failures") + smoothing * prior_rate) / (
            F.col("tries") + smoothing
        )
        joined = lookup(df, aggregate_counts(*keys), keys)
        return joined.withColumn(output_col, F.coalesce(rate, prior_rate)).drop(
            "tries", "failures"
        )

    def to_odds(rate_col: str) -> Column:
        return F.col(rate_col) / (1 - F.col(rate_col))

    global_rate = F.lit(training_counts.figures["rate"] or 0.5)
    scored = with_smoothed_rate(
        attempts.filter(in_scoring_period), "kind_rate", ["job_kind"], global_rate
    )
    posterior_odds = to_odds("kind_rate")
    for name, factor_cols in _RISK_FACTORS.items():
        scored = with_smoothed_rate(
            scored, f"{name}_rate", ["job_kind", *factor_cols], F.col("kind_rate")
        )
        posterior_odds = posterior_odds * to_odds(f"{name}_rate") / to_odds("kind_rate")
    return scored.select(
        "report_id", "failed", (1 - 1 / (1 + posterior_odds)).alias("risk")
    )


def _build_attempt_features(
    reports: DataFrame, requests: DataFrame, objects: DataFrame, catalog: str
) -> DataFrame:
    """Join each report's outcome to its pre-attempt features, using empty strings where missing."""
    # Extract the URI scheme, plus the top-level directory on the platform's own file system.
    storage = F.regexp_extract("storage_location", rf"^{MOUNT_SCHEME}/[^/]*+|^\w++:", 0)
    job_kinds = requests.select(
        "request_id", F.lower(F.trim("job_kind")).alias("job_kind")
    )
    source_features = objects.select(
        qualify_with_catalog(catalog).alias("source_name"),
        F.lower("provider").alias("format"),
        "object_type",
        storage.alias("storage"),
    )
    outcome_cols = (
        failed().alias("failed"),
        F.col("finished_at").cast("date").alias("day"),
    )
    return (
        once(reports, "request_id", "source_name", *outcome_cols)
        .join(job_kinds, "request_id", "left")
        .join(source_features, "source_name", "left")
        .drop("request_id", "source_name")
        .fillna("")
    )
