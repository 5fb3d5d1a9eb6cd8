"""Extract candidate PII spans and their features using regular expressions.

All extractors are column expressions that run in linear time. Quantifiers are possessive and no
match starts in the middle of a run, so long runs neither backtrack nor overflow the stack.
"""

from __future__ import annotations

from functools import reduce
from operator import add, or_

from pyspark.sql import Column
from pyspark.sql import functions as F

from tableferry.functions.arrays import let, prefix_scan

# PII kinds that are accepted as soon as they pass validation, in order of precedence.
RULE_BASED_PATTERNS = {
    "email": r"(?:\G|(?<![\w.%+-]))[\w.%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<!\d)\d++(?:\.\d++){3}",
    "card": r"\d(?:[ -]?\d)++",
    "phone": r"\+\d[ ().\d-]+\d",
}
# PII kinds whose patterns also match non-PII text, so the model must score each candidate.
MODEL_SCORED_PATTERNS = {
    "spelled_email": r"(?<![\w.%+-])[\w.%+-]++(?: ?[\[(]at[\])] ?| at )[\w-]++"
    r"(?:(?:\.| ?[\[(]dot[\])] ?| dot )[\w-]++)++",
    "local_phone": r"(?<![\w+.-])(?:\(\d{2,5}\) ?|\d{2,5}[ .-]?)\d{2,4}"
    r"(?:[ .-]?\d{2,4}){1,3}(?!\w)",
    "national_id": r"(?<![\w-])\d{3}[- ]?\d{2}[- ]?\d{4}(?![\w-])",
    "account": r"(?<!\w)(?:[A-Z]{2}\d{2}(?: ?[A-Z\d]{4}){2,7}(?: ?\d{1,3})?|\d{8,19})(?!\w)",
    "device": r"(?<![\w:])\p{XDigit}{1,4}:(?:\p{XDigit}{0,4}:){1,6}\p{XDigit}{1,4}(?![\w:])",
    "birth_date": r"(?<!\w)(?:\d{4}-\d\d-\d\d|\d\d?[./]\d\d?[./]\d{4})(?!\w)",
    "address": r"(?<!\w)\d{1,5}(?: [A-Z][a-z]{1,20}){2,4}(?!\w)",
    "secret": r"(?<![\w+-])(?=[A-Za-z_+-]*+\d)[\w+-]{16,}+={0,2}",
}
PII_KINDS = [*RULE_BASED_PATTERNS, *MODEL_SCORED_PATTERNS]

_CONTEXT_CHARS = 32

# Each binary feature indicates whether a pattern occurs in the value or its lowercased context.
# Together with one feature per model-scored kind, they must fit into 63 bits.
_FORMAT_FEATURES = [
    r"^(?:\D*+\d){9}",
    r"^(?:\D*+\d){10}",
    r"^(?:\D*+\d){13}",
    r"^.{17}",
    r"^.{30}",
    r"[a-z]",
    r"[A-Z]",
    r"^\p{XDigit}++$",
    r"[(\[]",
    r"\.",
    r"^0",
    r"^\d{3}-\d\d-\d{4}$",
    r"^\(?\d{3}\)?[ .-]\d{3}[.-]\d{4}$",
    r"^[A-Z]{2}\d\d",
    r"::|(?::\w++){5}",
    r"^(?:AKIA|AIza|gh[pousr]_|sk[-_]|xox[abp]-)",
    r" (?:Street|St|Avenue|Ave|Road|Rd|Lane|Drive|Boulevard|Way|Court|Place)$",
    r"\b(?:com|org|net|edu|gov|de|fr|es|uk|io)$",
]
_BEFORE_FEATURES = [
    r"\b(?:phone|tel|telefon|téléphone|teléfono|mobile|cell|call|fax)\b",
    r"\b(?:e-?mail|mail|write|contact)\b",
    r"\b(?:ssn|social security|tax|passport|national)\b",
    r"\b(?:iban|account|acct|card|konto|compte|cuenta|transfer)\b",
    r"\b(?:ip|ipv6|mac|host|client|device)\b",
    r"\b(?:born|birth|birthday|dob|geboren|naissance|nacimiento)\b",
    r"\b(?:lives?|address|ship|deliver)\b",
    r"token|secret|passw|bearer|key\b|auth",
    r"\b(?:order|invoice|part|serial|isbn|sku|ticket|model|item|tracking|ref)\b",
    r"\b(?:commit|checksum|sha\d*|md5|hash|version|build|uuid|etag)\b",
    r"\b(?:published|updated|released|posted|due|since|total|population)\b",
    r"""[=:]\s*["']?$""",
    r"[/#$€]$",
]
_AFTER_FEATURES = [
    r"^ ?(?:usd|eur|km|kg|bytes|people|items|am|pm|utc)\b",
    r"^(?:/|\.\w)",
]


def extract_candidates(text: Column) -> Column:
    """Return all candidate spans in a non-null text. Spans of different kinds may overlap.

    Each has ``start`` and ``end`` in code points, its kind's index in ``PII_KINDS`` as ``rank``,
    and a ``features`` bitmask. Rule-based matches that fail validation are dropped.
    """
    scans = let(text.rlike(r"\d"), lambda has_digit: _scan_patterns(text, has_digit))
    return F.flatten(F.transform(scans, _locate_matches))


def _scan_patterns(text: Column, has_digit: Column) -> Column:
    """Return the leftmost matches and the text segments around them for each kind that occurs."""
    has_email_cue = reduce(
        or_, (text.contains(cue) for cue in ("at]", "at)", "dot]", "dot)", " dot "))
    )
    prefilters = {"email": text.contains("@"), "spelled_email": has_email_cue}
    patterns = F.array(
        *map(F.lit, (RULE_BASED_PATTERNS | MODEL_SCORED_PATTERNS).values())
    )
    matches_per_kind = (
        F.when(
            prefilters.get(kind, has_digit),
            F.regexp_extract_all(text, F.lit(pattern), 0),
        )
        for kind, pattern in (RULE_BASED_PATTERNS | MODEL_SCORED_PATTERNS).items()
    )

    def with_gaps(values: Column, rank: Column) -> Column:
        gaps = F.split(text, patterns[rank]).alias("gaps")
        scan = F.struct(rank.alias("rank"), values.alias("values"), gaps)
        return F.when(F.size(values) > 0, scan)

    return F.array_compact(F.transform(F.array(*matches_per_kind), with_gaps))


def _locate_matches(scan: Column) -> Column:
    rank = scan["rank"]
    values = scan["values"]
    gaps = scan["gaps"]

    def build_candidate(end: Column, index: Column) -> Column:
        value = values[index]
        before = gaps[index]
        after = gaps[index + 1]
        span = F.struct(
            (end - F.length(value)).alias("start"),
            rank.alias("rank"),
            end.alias("end"),
            F.when(
                rank >= len(RULE_BASED_PATTERNS),
                _extract_features(rank, value, before, after),
            ).alias("features"),
        )
        return F.when(_passes_validation(rank, value), span)

    offset_deltas = F.transform(
        values, lambda value, index: F.length(gaps[index]) + F.length(value)
    )
    return F.array_compact(
        F.transform(prefix_scan(offset_deltas, add), build_candidate)
    )


def _passes_validation(rank: Column, value: Column) -> Column:
    digits = F.regexp_replace(value, r"\D", "")
    return (
        F.when(
            rank == PII_KINDS.index("ip"),
            ~value.rlike(r"[1-9]\d{3}|[3-9]\d\d|2[6-9]\d|25[6-9]"),
        )
        .when(
            rank == PII_KINDS.index("card"),
            F.length(digits).between(14, 19) & _passes_luhn(digits),
        )
        .when(rank == PII_KINDS.index("phone"), F.length(digits).between(10, 15))
        .otherwise(True)
    )


def _passes_luhn(digits: Column) -> Column:
    def to_checksum_term(digit: Column, position: Column) -> Column:
        doubled = F.translate(digit, "0123456789", "0246813579")
        return F.when(position % 2 == 1, doubled).otherwise(digit).cast("int")

    terms = F.transform(F.split(F.reverse(digits), ""), to_checksum_term)
    return F.aggregate(terms, F.lit(0), lambda acc, term: acc + term) % 10 == 0


def _extract_features(
    rank: Column, value: Column, before: Column, after: Column
) -> Column:
    def build_bitmask(context: Column) -> Column:
        flags = [
            *(rank == PII_KINDS.index(kind) for kind in MODEL_SCORED_PATTERNS),
            *(value.rlike(pattern) for pattern in _FORMAT_FEATURES),
            *(context[0].rlike(pattern) for pattern in _BEFORE_FEATURES),
            *(context[1].rlike(pattern) for pattern in _AFTER_FEATURES),
        ]
        zero = F.lit(0).cast("long")
        return F.aggregate(
            F.array(*flags[::-1]), zero, lambda acc, flag: 2 * acc + flag.cast("long")
        )

    context_chars = F.lit(_CONTEXT_CHARS)
    return let(
        F.array(
            F.lower(F.right(before, context_chars)),
            F.lower(F.left(after, context_chars)),
        ),
        build_bitmask,
    )
