"""Read scheduled job exports and parse their JSON settings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_CLUSTER_SCHEMA = (
    "struct<runtime: string, num_workers: string, data_security_mode: string>"
)
JOB_SETTINGS_SCHEMA = f"""struct<
    name: string,
    schedule: struct<cron: string, pause_status: string>,
    job_clusters: array<struct<job_cluster_key: string, new_cluster: {_CLUSTER_SCHEMA}>>,
    tasks: array<struct<
        task_key: string, job_cluster_key: string, new_cluster: {_CLUSTER_SCHEMA},
        existing_cluster_id: string, parameters: array<string>>>
>"""

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def get_latest_exports(exports_df: DataFrame) -> DataFrame:
    """Return the latest export of each job with parsed ``settings`` (null if unparseable)."""
    latest_export = F.max_by(
        F.struct(*exports_df.drop("job_id").columns), "exported_at"
    )
    # Wrap the JSON in an array and append a sentinel. The sentinel is the second and last element
    # only if the input is exactly one complete JSON value. The input cannot forge the sentinel,
    # because it would have to contain its own hash.
    sentinel = F.md5("settings_json")
    wrapped_json = F.concat(
        F.lit("["), "settings_json", F.lit(',{"name":"'), sentinel, F.lit('"}]')
    )
    parsed = F.from_json(
        wrapped_json, f"array<{JOB_SETTINGS_SCHEMA}>", _STRICT_JSON_OPTIONS
    )
    is_valid_json = (F.size("parsed") == 2) & (F.get("parsed", 1)["name"] == sentinel)
    # The explode blocks pushdown of downstream filters, which would parse the JSON again.
    return (
        exports_df.groupBy("job_id")
        .agg(latest_export.alias("export"))
        .select("job_id", "export.*")
        .withColumn("parsed", F.explode(F.array(parsed)))
        .withColumn("settings", F.when(is_valid_json, F.get("parsed", 0)))
        .drop("parsed")
    )


def get_readable_jobs(exports_df: DataFrame) -> DataFrame:
    """Return the latest export of each job, keeping only those with parseable settings."""
    return (
        get_latest_exports(exports_df)
        .filter(F.col("settings").isNotNull())
        .drop("settings_json")
    )


def get_unreadable_jobs(exports_df: DataFrame) -> DataFrame:
    """Return the jobs that are excluded from audits and must be re-exported, with the reason."""
    problem = F.when(F.col("settings_json").isNull(), "no_settings").otherwise(
        "invalid_json"
    )
    return (
        get_latest_exports(exports_df)
        .filter(F.col("settings").isNull())
        .select(
            "job_id", "workspace", "creator", "exported_at", problem.alias("problem")
        )
    )
