"""Extract, rank and group the errors in the tracebacks of failed migrations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tableferry.functions.joins import lookup
from tableferry.functions.running import with_running_total
from tableferry.functions.sqltext import first_match
from tableferry.history.reports import failed, once
from tableferry.runtime import store

_ERROR_LINE_PATTERN = r"(?dm)^[\w.]*+(?<=Error|Exception):.*"

WILDCARD = "<*>"
NO_MESSAGE = "(no message)"

# Identifier-like parts of a message: quoted text, and words containing a digit, an underscore, a
# slash, an at sign or an embedded dot.
_QUOTED_PATTERN = r"""`[^`]*+`|"[^"]*+"|(?<!\w)'[^']*+'"""
_IDENTIFIER_PATTERN = (
    r"(?<![\w@/.:=%$~-])(?=[\w@/.:=%$~-]*?(?:[\d_@/]|\.\w))[\w@/.:=%$~-]*[\w/]"
)


def _last_matching_line(pattern: str) -> Column:
    return F.try_element_at(
        F.regexp_extract_all("status_text", F.lit(pattern), 0), F.lit(-1)
    )


def _parse_failures(reports: DataFrame) -> DataFrame:
    """Return failed reports with the traceback's last error line, error class and error code."""
    error_line = F.col("error_line")
    error_class = F.substring_index(F.substring_index(error_line, ":", 1), ".", -1)
    return (
        reports.filter(failed())
        .withColumn("error_line", _last_matching_line(_ERROR_LINE_PATTERN))
        .withColumn("error_class", F.coalesce(error_class, F.lit("unknown")))
        .withColumn("error_code", first_match(error_line, r"^[\w.]++: \[([A-Z_]++)\]"))
    )


def _failure_aggregates() -> list[Column]:
    return [
        F.count("*").alias("failures"),
        F.count_distinct("source_name").alias("object_count"),
        F.count_distinct("request_id").alias("request_count"),
        F.min("report_id").alias("first_report_id"),
    ]


def rank_failure_causes(reports: DataFrame) -> DataFrame:
    """Count failures per error class and code, ranked most frequent first; ties share a rank."""
    cause_cols = ("error_class", "error_code")
    causes = store(
        once(_parse_failures(reports), "request_id", "source_name", *cause_cols)
        .groupBy(*cause_cols)
        .agg(*_failure_aggregates())
    ).rows
    # Rank only the distinct counts, with one block per binary order of magnitude.
    tie_counts = (
        causes.groupBy("failures")
        .count()
        .withColumn("block", -F.length(F.bin("failures")))
    )
    ranks = with_running_total(
        tie_counts, "through", F.col("count"), order=[F.desc("failures")]
    ).select(
        "failures",
        (F.col("through") - F.col("count") + 1).cast("int").alias("cause_rank"),
    )
    return lookup(causes, ranks, "failures").select(*causes.columns, "cause_rank")


def group_failures_by_template(reports: DataFrame) -> DataFrame:
    """Group failures by message ``template``, with identifiers and numbers replaced by wildcards.

    Tokens that look like identifiers or numbers are masked first. An identifier that looks like an
    ordinary word is then detected if an otherwise identical template has a wildcard in its position.
    """
    error_message = F.regexp_replace("error_line", r"^[\w.]++:(?: \[[A-Z_]++\])?", "")
    message = F.coalesce(
        error_message, _last_matching_line(r"(?dm)\S.*"), F.lit(NO_MESSAGE)
    )
    masked = F.regexp_replace(
        "message", f"(?U){_QUOTED_PATTERN}|{_IDENTIFIER_PATTERN}", WILDCARD
    )
    pattern = F.regexp_replace(masked, r"<\*>(?:[.,]? ?<\*>)++", WILDCARD)
    cause_cols = ("error_class", "error_code")
    failures = store(
        _parse_failures(reports)
        .withColumn("message", F.trim(F.regexp_replace(message, r"\s++", " ")))
        .transform(
            once,
            "request_id",
            "source_name",
            *cause_cols,
            "message",
            pattern.alias("pattern"),
        )
    ).rows
    templates = _infer_templates(failures.select("pattern").distinct())
    return (
        lookup(failures, templates, "pattern")
        .groupBy(*cause_cols, F.coalesce("template", "pattern").alias("template"))
        .agg(*_failure_aggregates(), F.min_by("message", "report_id").alias("example"))
    )


def _infer_templates(patterns: DataFrame) -> DataFrame:
    """Map each pattern to another that has a wildcard in place of one word, if one exists.

    The join key is the XOR of the (position, word) hashes, so each variant's key is derived in
    constant time and the total cost is linear in message length.
    """
    word_hashes = F.transform(
        "words", lambda word, position: F.xxhash64(position, word)
    )
    keyed_patterns = patterns.withColumn("words", F.split("pattern", " ")).withColumn(
        "key",
        F.aggregate(
            word_hashes,
            F.lit(0).cast("long"),
            lambda acc, word_hash: acc.bitwiseXOR(word_hash),
        ),
    )
    key_delta = F.xxhash64("place", "word").bitwiseXOR(
        F.xxhash64("place", F.lit(WILDCARD))
    )
    variants = (
        keyed_patterns.filter(F.size("words") > 2)
        .select("pattern", "key", F.posexplode("words").alias("place", "word"))
        .filter(F.col("word") != WILDCARD)
        .select("pattern", F.col("key").bitwiseXOR(key_delta).alias("key"))
    )
    return (
        variants.join(
            keyed_patterns.select("key", F.col("pattern").alias("template")), "key"
        )
        .groupBy("pattern")
        .agg(F.min("template").alias("template"))
    )
