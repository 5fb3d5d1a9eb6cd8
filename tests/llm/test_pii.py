"""All addresses, numbers and keys in this file are synthetic test data."""

import hashlib
import random
import re

import numpy as np
import pytest

from tableferry.llm import queries
from tableferry.llm.boosting import fit_trees, margin_sql, predict_margins
from tableferry.llm.pii import find_pii, fit_pii, redact_pii
from tableferry.llm.pii_examples import generate_synthetic_examples
from tests.llm.support import (
    conflicting_columns_preserved,
    make_documents_df,
    get_physical_plan,
    add_conflicting_columns,
)
from tests.support import to_multiset, connect_duckdb


def extract_digits(value):
    return [int(digit) for digit in re.findall("[0-9]", value)]


def is_card(value):
    luhn_terms = (
        sum(divmod(d * (1 + i % 2), 10))
        for i, d in enumerate(extract_digits(value)[::-1])
    )
    return 14 <= len(extract_digits(value)) <= 19 and sum(luhn_terms) % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 10 <= len(extract_digits(value)) <= 15,
    ),
}


def find_validated_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.fixture(scope="module")
def model(spark):
    return fit_pii(generate_synthetic_examples(spark))


def test_rule_based_pii_matches_reference_rules_on_random_text(spark, model):
    fragments = [
        *"@@..-+ (a0😀\n",
        "a.b",
        "x@y.z",
        "255",
        "256",
        "0001",
        "1.2.",
        "4111 1111 1111 1111",
    ]
    fragments += ["+1 (555) 010-9999", "10.0.0.1", "30569309025904"]
    rng = random.Random(1)
    rows = [
        (n, "".join(rng.choices(fragments, k=rng.randrange(30)))) for n in range(2000)
    ]
    for row in find_pii(make_documents_df(spark, rows), model).collect():
        rule_spans = [span[:3] for span in row.spans if span.kind in REFERENCE_RULES]
        assert rule_spans == find_validated_spans(row.text)
        pii_positions = {
            pos for span in row.spans for pos in range(span.start, span.end)
        }
        non_pii_text = "".join(
            char for pos, char in enumerate(row.text) if pos not in pii_positions
        )
        assert re.sub("<[A-Z_]+>", "", row.redacted) == non_pii_text


def test_model_uses_context_to_detect_pii_in_unseen_sentences(spark, model):
    pii_cases = {
        "Please call 020 7946 0000 after six": "Please call <LOCAL_PHONE> after six",
        "Reach us on +1 (555) 010-9999 today": "Reach us on <PHONE> today",
        "Her SSN is 900112222, she said": "Her SSN is <NATIONAL_ID>, she said",
        "Pay to DE00 1234 5678 9012 3456 78 soon": "Pay to <ACCOUNT> soon",
        "He was born 1984-02-29 in Rome": "He was born <BIRTH_DATE> in Rome",
        "They moved to 12 Imaginary Road last May": "They moved to <ADDRESS> last May",
        "Ask jo.doe [at] example [dot] org": "Ask <SPELLED_EMAIL>",
        "Seen from 2001:db8::8a2e:7334 twice": "Seen from <DEVICE> twice",
        f"export API_TOKEN='{'0a1b' * 10}'": "export API_TOKEN='<SECRET>'",
    }
    non_pii_texts = [
        "Your order 900112222 has shipped",
        "It was released 1984-02-29 in Rome",
        "The train leaves at 10:45:00 sharp",
        f"Fixed by commit {'0a1b' * 10}",
        "During the 2012 Summer Games it rained",
        "Look at the dot product of 3.14159 and 1999-2004",
    ]
    expected = pii_cases | {text: text for text in non_pii_texts}
    result = find_pii(make_documents_df(spark, enumerate(expected)), model).collect()
    assert {row.text: row.redacted for row in result} == expected


def test_trees_learn_feature_interaction_and_sql_margins_match(spark):
    features = np.arange(16)
    labels = (features & 1 == 1) & ((features & 2 == 2) != (features & 8 == 8))
    totals = 50 + 20 * features
    trees = fit_trees(features, labels * totals, totals, trees=10, depth=3)
    sql_margins = spark.range(16).selectExpr(margin_sql(trees, "id")).collect()
    assert [row[0] for row in sql_margins] == pytest.approx(
        predict_margins(trees, features)
    )
    assert ((predict_margins(trees, features) > 0) == labels).all()


def test_edge_case_rows(spark, model):
    long_runs = f"{'a' * 200_000} @ {'1 ' * 20_000}x{'7' * 100_000}."
    cases = [
        ((1, None), None),
        ((2, ""), ""),
        ((None, "\ufeff😀 a@b.cd\ufeff é"), "\ufeff😀 <EMAIL>\ufeff é"),
        ((3, "1.2.3.4@5.6.7.8"), "<EMAIL>"),
        ((3, "1.2.3.4@5.6.7.8"), "<EMAIL>"),
        ((4, "é a@b.cd " * 20_000), "é <EMAIL> " * 20_000),
        ((5, f"{long_runs} a@b{'.c' * 50_000}"), f"{long_runs} <EMAIL>"),
    ]
    docs_df = add_conflicting_columns(
        make_documents_df(spark, [row for row, _ in cases]), "spans", "candidates", "c"
    )
    result = redact_pii(docs_df, model).collect()
    assert to_multiset((row.doc_id, row.text) for row in result) == to_multiset(
        (r[0], text) for r, text in cases
    )
    assert conflicting_columns_preserved(result) and result[0].spans == "mine"
    assert redact_pii(docs_df.limit(0), model).collect() == []


def test_model_without_training_data_detects_only_rule_based_pii(spark):
    docs_df = make_documents_df(spark, [(1, "call 555-010-9999 or a@b.cd")])
    [row] = redact_pii(
        docs_df, fit_pii(generate_synthetic_examples(spark, 0))
    ).collect()
    assert row.text == "call 555-010-9999 or <EMAIL>"


def test_query_matches_reference_rules_without_shuffles_or_python_udfs(
    spark, data_root
):
    sf_dir, expected = f"{data_root}/sf0.01", []
    for doc_id, text in (
        connect_duckdb(sf_dir).sql("SELECT doc_id, text FROM documents").fetchall()
    ):
        spans = find_validated_spans(text)
        counts = [sum(span[0] == kind for span in spans) for kind in REFERENCE_RULES]
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        expected.append(
            (doc_id, *counts, hashlib.sha256(serialized_spans.encode()).hexdigest())
        )
    result_df = queries.personal_data(spark, sf_dir)
    rows = result_df.collect()
    assert to_multiset(row[:6] for row in rows) == to_multiset(expected)
    assert any("secret:" in row.spans for row in rows)
    assert not re.search("Exchange|Python|Arrow|Pandas", get_physical_plan(result_df))
