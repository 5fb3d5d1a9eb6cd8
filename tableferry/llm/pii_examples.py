"""Synthetic PII examples and hard negatives for users without their own labelled data.

In a template, ``#`` stands for a random digit, ``%`` for a hexadecimal digit, ``~`` for a lowercase
letter, ``^`` for an uppercase letter, and ``*`` for any letter or digit.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_ALPHABETS = {
    "#": string.digits,
    "%": string.digits + "abcdef",
    "~": string.ascii_lowercase,
    "^": string.ascii_uppercase,
    "*": string.ascii_letters + string.digits,
}

# Alternatives are separated by "|".
_PREFIXES = "|Thanks. |As agreed, |We noted that |Hello,\n|See below. |1. "
_SUFFIXES = '|.|, thanks.| and so on|\n|" in full|)| for now.'
_NEUTRAL_CONTEXTS = "|with |it is |see |and |("
_DATE_TEMPLATES = "19##-0#-1#|20##-1#-0#|#/##/19##|##.##.20##|0#/2#/19##"
_NUMBER_TEMPLATES = "#########|##########|############|### ## ####|####-####-##|###-###-####|###-##-####"
_TOKEN_TEMPLATES = f"{'%' * 32}|{'%' * 40}|{'%' * 64}|{'*' * 19}#|{'*' * 39}#"

# Each entry is (PII kind or None for a hard negative, preceding contexts, value templates).
_EXAMPLE_TEMPLATES = [
    (
        "spelled_email",
        _NEUTRAL_CONTEXTS,
        "~~~~ [at] ~~~~~ [dot] com|~~.~~~(at)~~~~.org|~~~#[at]~~~(dot)~~",
    ),
    (
        "spelled_email",
        "mail |write to |contact: |",
        "~~~~ at ~~~~~ dot com|~~.~~ at ~~~ dot de",
    ),
    (None, _NEUTRAL_CONTEXTS, "~~~~ at ~~~ dot ~~~~~~|~~~~~ at ~~~~~ dot ~~~~"),
    ("local_phone", _NEUTRAL_CONTEXTS, "(###) ###-####|###-###-####|###.###.####"),
    (
        "local_phone",
        "call |phone: |Tel. |my mobile is |fax |Telefon ",
        "(###) ###-####|###-####|0## #### ####|0# ## ## ## ##|##########|### ### ###|0#### ######",
    ),
    ("national_id", _NEUTRAL_CONTEXTS, "###-##-####"),
    (
        "national_id",
        "SSN: |social security number |tax id |passport ",
        "###-##-####|#########|### ## ####",
    ),
    (
        "account",
        _NEUTRAL_CONTEXTS,
        "DE## #### #### #### #### ##|GB##^^^^##############",
    ),
    (
        "account",
        "IBAN |account number: |transfer to |card |Konto ",
        "FR## #### #### #### #### #### ###|########|##########|############|################",
    ),
    (
        "device",
        f"{_NEUTRAL_CONTEXTS}|host |MAC: |client ip ",
        "2%%%:%%%::%%%%:%%|%%:%%:%%:%%:%%:#%|2%%%:%%%%:%%:%%%%:%:%%%%:%%%:%%%%|fe80::%",
    ),
    (None, f"{_NEUTRAL_CONTEXTS}|at |time: |client left at ", "##:##:##|#:##:##|#:#:#"),
    (
        "birth_date",
        "born on |date of birth: |DOB |geboren am |birthday ",
        _DATE_TEMPLATES,
    ),
    (None, f"{_NEUTRAL_CONTEXTS}|published |updated: |due |on ", _DATE_TEMPLATES),
    (
        "address",
        f"{_NEUTRAL_CONTEXTS}|lives at |address: |ship to ",
        "### ^~~~~ Street|## ^~~~ ^~~~~~ Avenue|#### ^~~~~~ Rd|# ^~~ Lane",
    ),
    (
        None,
        f"{_NEUTRAL_CONTEXTS}|the |in ",
        "20## ^~~~~ ^~~|## ^~~~~ ^~~~~~ ^~~~|### ^~~~~~ ^~~~",
    ),
    (
        "secret",
        "token = \"|api_key: |Bearer |password=|the secret is |AUTH='",
        _TOKEN_TEMPLATES,
    ),
    (
        "secret",
        f"{_NEUTRAL_CONTEXTS}|key: ",
        f"AKIA{'^' * 14}##|ghp_{'*' * 35}#|sk-{'*' * 31}#",
    ),
    (
        None,
        f'{_NEUTRAL_CONTEXTS}|commit |sha256: |checksum = "|/files/|id=',
        _TOKEN_TEMPLATES,
    ),
    (
        None,
        _NEUTRAL_CONTEXTS,
        "~~~~~_~~~~~~_20##_~~~|~~~~-~~~~~-~~-##-~~~~|%%%%%%%%-%%%%-4%%%-%%%%-%%%%%%",
    ),
    (
        None,
        "order |invoice no. |ISBN |serial: |part #|tracking |ticket ",
        _NUMBER_TEMPLATES,
    ),
    (
        None,
        f"{_NEUTRAL_CONTEXTS}|total: |$",
        "######|########|#########|##########|## ### ###|19##-20##",
    ),
    (
        None,
        _NEUTRAL_CONTEXTS,
        "############|################|###.####|## ## ## ##|#### #### #### ####",
    ),
]


def generate_synthetic_examples(spark: SparkSession, count: int = 12_000) -> DataFrame:
    """Generate ``count`` deterministic rows of ``text`` with labelled PII ``spans``."""

    def choose_by_hash(options: Column, *salt: Column) -> Column:
        return options[F.pmod(F.xxhash64("id", *salt), F.size(options)).cast("int")]

    def choose_alternative(alternatives: Column, salt: int) -> Column:
        return choose_by_hash(F.split(alternatives, r"\|"), F.lit(salt))

    def fill_placeholder(char: Column, position: Column) -> Column:
        alphabets = F.create_map(
            *(F.lit(part) for entry in _ALPHABETS.items() for part in entry)
        )
        return F.coalesce(
            choose_by_hash(F.split(alphabets[char], ""), F.lit(0), position), char
        )

    cases = F.array(
        *(
            F.array(*(F.lit(part).cast("string") for part in case))
            for case in _EXAMPLE_TEMPLATES
        )
    )
    kind, contexts, templates = (F.col("case")[index] for index in range(3))
    start = F.length("before")
    end = start + F.length("value")
    span = F.struct(kind.alias("kind"), start.alias("start"), end.alias("end"))
    text_columns = {
        "before": F.concat(
            choose_alternative(F.lit(_PREFIXES), 1), choose_alternative(contexts, 2)
        ),
        "value": F.array_join(
            F.transform(
                F.split(choose_alternative(templates, 3), ""), fill_placeholder
            ),
            "",
        ),
    }
    return (
        spark.range(count)
        .withColumn("case", choose_by_hash(cases))
        .withColumns(text_columns)
        .select(
            F.concat("before", "value", choose_alternative(F.lit(_SUFFIXES), 4)).alias(
                "text"
            ),
            F.filter(F.array(span), lambda s: s["kind"].isNotNull()).alias("spans"),
        )
    )
