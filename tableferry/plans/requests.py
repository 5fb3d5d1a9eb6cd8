"""Validate user-submitted migration requests and expand them into work items.

Parameters are trimmed, names are compared in lowercase, and nulls are treated as empty strings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tableferry.functions.aggregates import matching_labels
from tableferry.functions.joins import fan_out
from tableferry.functions.running import assign_range_blocks, with_running_total
from tableferry.history.reports import is_successful_migration, succeeded
from tableferry.names import SOURCE_CATALOG, STAGING_SUFFIX
from tableferry.sources.exports import (
    EXTERNAL,
    MANAGED,
    SCHEMA,
    VIEW,
    flag_known,
    qualify_with_catalog,
    is_table,
    filter_by_type,
)

# Request kinds: copy (clone), rewrite (ctas), register (sync), convert to external in place
# (convert) or by copying (swap), and migrate views (view).
JOB_KINDS = ("clone", "ctas", "sync", "convert", "swap", "view")

# Case-insensitive parameters are lowercased during normalization; the others keep their case.
_CASE_INSENSITIVE_PARAMS = (
    "job_kind",
    "source_schema",
    "source_names",
    "target_catalog",
    "target_schema",
    "target_table",
    "file_format",
)
_CASE_SENSITIVE_PARAMS = ("target_location", "partition_clause", "options_clause")


def _normalize_requests(requests: DataFrame) -> DataFrame:
    """Normalize the parameters, and add ``names`` (parsed ``source_names``) and ``wants_views``."""
    trimmed = {
        name: F.trim(F.coalesce(name, F.lit("")))
        for name in _CASE_INSENSITIVE_PARAMS + _CASE_SENSITIVE_PARAMS
    }
    listed_names = F.transform(F.split("source_names", ","), lambda name: F.trim(name))
    return requests.withColumns(
        trimmed | {name: F.lower(trimmed[name]) for name in _CASE_INSENSITIVE_PARAMS}
    ).withColumns(
        {
            "names": F.array_distinct(F.array_remove(listed_names, "")),
            "wants_views": F.col("job_kind") == "view",
        }
    )


def _null_if_empty(value: Column | str) -> Column:
    return F.nullif(value, F.lit(""))


def _join_requested_objects(
    normalized_requests: DataFrame, objects: DataFrame
) -> DataFrame:
    """Join each request to the objects it selects or lists, and add ``is_selected``.

    Listed names are matched with an equi-join on schema and name, so a single-table request is
    never joined to the rest of a large schema.
    """
    is_view = F.when(
        is_table() | (F.col("object_type") == VIEW), F.col("object_type") == VIEW
    )
    source_objects = objects.withColumn("source_schema", F.col("schema_name"))
    schema_matches = fan_out(
        normalized_requests.filter(F.col("source_names") == ""),
        source_objects.withColumn("wants_views", is_view),
        on=["source_schema", "wants_views"],
        ids=("request_id", "full_name"),
    )
    name_matches = normalized_requests.withColumn(
        "object_name", F.explode("names")
    ).join(source_objects, ["source_schema", "object_name"], "left")
    is_selected = is_view == F.col("wants_views")
    return schema_matches.unionByName(name_matches).withColumn(
        "is_selected", is_selected
    )


def _get_selected_objects(
    normalized_requests: DataFrame, objects: DataFrame
) -> DataFrame:
    return _join_requested_objects(normalized_requests, objects).filter("is_selected")


def _build_target_name(catalog: Column, table: Column) -> Column:
    """Return the three-part name, or null if a part is empty. Defaults to the source schema."""
    schema = F.coalesce(_null_if_empty("target_schema"), "schema_name")
    return F.concat(
        _null_if_empty(catalog),
        F.lit("."),
        _null_if_empty(schema),
        F.lit("."),
        _null_if_empty(table),
    )


def _requested_target_name() -> Column:
    return _build_target_name(
        F.col("target_catalog"),
        F.coalesce(_null_if_empty("target_table"), "object_name"),
    )


def with_validation_errors(requests: DataFrame, objects: DataFrame) -> DataFrame:
    """Normalize requests and add ``problems``, an array of validation errors (empty if valid)."""
    job_kind = F.col("job_kind")

    def is_empty(parameter: str) -> Column:
        return F.col(parameter) == ""

    error_conditions = {
        "unknown_kind": ~job_kind.isin(*JOB_KINDS),
        "no_source_schema": is_empty("source_schema"),
        "unknown_source_schema": ~is_empty("source_schema") & ~F.col("has_schema"),
        "no_target_catalog": is_empty("target_catalog") & (job_kind != "swap"),
        "no_target_schema": is_empty("target_schema")
        & job_kind.isin("sync", "convert"),
        "no_target_location": is_empty("target_location") & (job_kind == "swap"),
        "no_source_names": (F.size("names") == 0) & (job_kind == "convert"),
        "rename_needs_one_table": ~is_empty("target_table") & (F.size("names") != 1),
    }
    return flag_known(
        _normalize_requests(requests),
        "source_schema",
        filter_by_type(objects, SCHEMA),
        "has_schema",
    ).select(*requests.columns, matching_labels(error_conditions).alias("problems"))


def screen_requests(
    requests: DataFrame, objects: DataFrame, valid_table: str, rejects_table: str
) -> DataFrame:
    """Write valid and invalid requests to separate tables, and return one row per error."""
    validated = with_validation_errors(requests, objects)
    is_valid = F.size("problems") == 0
    validated.filter(is_valid).drop("problems").write.saveAsTable(
        valid_table, mode="overwrite"
    )
    validated.filter(~is_valid).write.saveAsTable(rejects_table, mode="overwrite")
    return requests.sparkSession.table(rejects_table).select(
        "request_id", F.explode("problems").alias("problem"), "job_kind"
    )


def build_work_items(
    requests: DataFrame, objects: DataFrame, catalog: str = SOURCE_CATALOG
) -> DataFrame:
    """Return one row per request and selected or listed name, with source and target if selected.

    Objects with a null ``object_name`` are indistinguishable, so those selected by a request are
    deduplicated to the one with the lowest ``full_name``.
    """
    unnamed_objects = objects.filter(F.col("object_name").isNull())
    representatives = unnamed_objects.groupBy(
        "schema_name", is_table(), F.col("object_type") == VIEW
    ).agg(F.min("full_name").alias("full_name"))
    objects = objects.filter(F.col("object_name").isNotNull()).unionByName(
        unnamed_objects.join(representatives, "full_name", "left_semi")
    )
    is_selected = F.col("is_selected")
    outcome = (
        F.when(is_selected, "selected")
        .when(F.col("full_name").isNotNull(), "wrong_type")
        .otherwise("not_found")
    )
    staging_name = _build_target_name(
        F.lit(catalog), F.concat("object_name", F.lit(f"_{STAGING_SUFFIX}"))
    )
    target_name = F.when(F.col("job_kind") == "swap", staging_name).otherwise(
        _requested_target_name()
    )
    return _join_requested_objects(_normalize_requests(requests), objects).select(
        "request_id",
        "object_name",
        outcome.alias("outcome"),
        F.when(is_selected, qualify_with_catalog(catalog)).alias("source_name"),
        F.when(is_selected, target_name).alias("target_name"),
    )


def find_target_collisions(requests: DataFrame, objects: DataFrame) -> DataFrame:
    """Find target names that two or more distinct source objects would be written to.

    Requests with identical parameters are counted and deduplicated before expansion, so repeated
    requests for a large schema add no work.
    """
    dedup_keys = (
        "source_schema",
        "source_names",
        "wants_views",
        "target_catalog",
        "target_schema",
        "target_table",
    )
    distinct_requests = (
        _normalize_requests(requests)
        .filter((F.col("job_kind") != "swap") & (F.col("target_catalog") != ""))
        .groupBy(*dedup_keys, "names")
        .agg(F.min("request_id").alias("request_id"), F.count("*").alias("repeats"))
    )
    mappings = _get_selected_objects(distinct_requests, objects).withColumn(
        "target_name", _requested_target_name()
    )
    sources_and_requests = (
        mappings.filter(F.col("target_name").isNotNull())
        .groupingSets(
            [("target_name", "full_name"), ("target_name", "request_id", "repeats")],
            *("target_name", "full_name", "request_id", "repeats"),
        )
        .count()
    )
    return (
        sources_and_requests.groupBy("target_name")
        .agg(
            F.count("full_name").alias("source_count"),
            F.sum("repeats").alias("request_count"),
            F.min("full_name").alias("first_source"),
            F.max("full_name").alias("last_source"),
        )
        .filter(F.col("source_count") > 1)
    )


def plan_rewrites(requests: DataFrame, objects: DataFrame) -> DataFrame:
    """Resolve the format, options, layout and location of each requested CTAS target.

    A value set in the request fully overrides the source value. The location is never inherited.
    """
    options = F.transform(
        F.sort_array(F.map_entries("table_options")),
        lambda entry: F.concat(
            entry["key"], F.lit("="), F.coalesce(entry["value"], F.lit(""))
        ),
    )

    def build_layout(kind: str, columns: Column) -> Column:
        return F.struct(
            F.lit(kind).alias("layout_kind"),
            _null_if_empty(columns).alias("layout_columns"),
        )

    def inherit_layout(kind: str, columns: str) -> tuple[Column, Column]:
        return F.size(columns) > 0, build_layout(kind, F.array_join(columns, ","))

    requested_partitioning = F.replace("partition_clause", F.lit(" "))
    target_layout = (
        F.when(
            requested_partitioning != "",
            build_layout("partitioned", requested_partitioning),
        )
        .when(*inherit_layout("partitioned", "partition_columns"))
        .when(*inherit_layout("clustered", "clustering_columns"))
        .otherwise(build_layout("none", F.lit("")))
    )
    is_external = F.col("target_location") != ""
    folder = F.concat(F.rtrim("target_location", F.lit("/")), F.lit("/"), "object_name")
    return (
        _get_selected_objects(
            _normalize_requests(requests).filter(F.col("job_kind") == "ctas"), objects
        )
        .withColumns(
            {"layout": target_layout, "source_options": F.array_join(options, ",")}
        )
        .select(
            "request_id",
            "full_name",
            F.coalesce(
                _null_if_empty("file_format"), _null_if_empty(F.lower("provider"))
            ).alias("target_format"),
            F.coalesce(
                _null_if_empty("options_clause"), _null_if_empty("source_options")
            ).alias("options_text"),
            "layout.*",
            F.when(is_external, folder).alias("target_folder"),
            F.when(is_external, EXTERNAL).otherwise(MANAGED).alias("target_type"),
            "table_comment",
        )
    )


def build_resume_worklist(
    requests: DataFrame,
    objects: DataFrame,
    reports: DataFrame,
    catalog: str = SOURCE_CATALOG,
) -> DataFrame:
    """Queue each request's remaining items, retries first, and flag any migrated by another."""
    attempts = reports.groupBy("request_id", "source_name").agg(
        F.bool_or(succeeded()).alias("done")
    )
    # Items completed by their own request are filtered out below, so any remaining match with a
    # successful migration comes from another request.
    migrated = (
        reports.filter(is_successful_migration())
        .selectExpr("source_name AS full_name")
        .distinct()
    )
    remaining = (
        _get_selected_objects(_normalize_requests(requests), objects)
        .select(
            "request_id",
            "full_name",
            qualify_with_catalog(catalog).alias("source_name"),
        )
        .join(attempts, ["request_id", "source_name"], "left")
        .filter(~F.col("done").eqNullSafe(True))
        .transform(flag_known, "source_name", migrated, "done_elsewhere")
        .select(
            "request_id",
            "full_name",
            F.isnull("done").alias("untried"),
            "done_elsewhere",
        )
    )
    sort_keys = ["untried", "full_name"]
    queued = with_running_total(
        assign_range_blocks(remaining, ["request_id", *sort_keys]),
        "queue_position",
        F.lit(1),
        group=["request_id"],
        order=sort_keys,
    )
    state = F.when(F.col("untried"), "not_reached").otherwise("retry")
    return queued.select(
        "request_id",
        "full_name",
        state.alias("state"),
        "queue_position",
        "done_elsewhere",
    )
