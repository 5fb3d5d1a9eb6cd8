import random
import zlib

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tableferry.llm import queries
from tableferry.llm.segments import find_maximal_segments
from tableferry.llm.toxicity import drop_toxic, fit_toxicity, score_toxicity
from tests.llm.support import (
    conflicting_columns_preserved,
    make_documents_df,
    make_df,
    add_conflicting_columns,
    words,
)
from tests.support import connect_duckdb

LABELS_SCHEMA = "doc_id long, toxic int"
# Nonsense words used as placeholders for real insults.
INSULTS = ["grok", "blarg", "snerk", "zünk"]


def find_max_scoring_segments(scores, start, end):
    """Find the shortest segment with the maximum positive sum, then recurse on both sides."""
    spans = [(a, b) for a in range(start, end) for b in range(a + 1, end + 1)]
    a, b = max(
        spans, key=lambda s: (sum(scores[s[0] : s[1]]), s[0] - s[1]), default=(0, 0)
    )
    if sum(scores[a:b]) <= 0:
        return []
    best_segment = (a, b, sum(scores[a:b]))
    return [
        *find_max_scoring_segments(scores, start, a),
        best_segment,
        *find_max_scoring_segments(scores, b, end),
    ]


@given(st.lists(st.integers(-5, 5), max_size=25))
def test_maximal_segments_match_brute_force(scores):
    assert find_maximal_segments(np.array(scores, float)) == find_max_scoring_segments(
        scores, 0, len(scores)
    )


@pytest.fixture(scope="module")
def model(spark):
    rng, rows = random.Random(3), []
    for doc_id in range(600):
        tokens = words(rng, 150, 800) + rng.choices(INSULTS, k=3 * (doc_id % 6 == 0))
        rows.append((doc_id, " ".join(rng.sample(tokens, len(tokens)))))
    rows += [(6 * n, f"harmless {rows[0][1]} copy") for n in range(100, 160)] + [
        (1, None)
    ]
    labels = [(doc_id, int(doc_id % 6 == 0)) for doc_id, _ in rows]
    labels += [(None, 1), (7, None), (6, 0), (10**9, 1)]
    return fit_toxicity(
        add_conflicting_columns(make_documents_df(spark, rows), "toxic"),
        make_df(spark, labels, LABELS_SCHEMA),
    )


def test_only_insults_have_high_log_odds_despite_duplicated_toxic_text(model):
    assert {
        word for word, log_odds in model.lexicon.log_odds.items() if log_odds > 3
    } == set(INSULTS)
    assert model.lexicon.background < 0


def test_unseen_insult_variant_is_detected_by_stem(model):
    assert (
        model.judge("such blargish snerking")[0]
        > 0.5
        > model.judge("such bland sneaking")[0]
    )


def test_stem_is_learned_from_many_variants_in_few_documents(spark):
    rng = random.Random(4)
    insults_by_doc = [
        [f"vexor{doc_id}{suffix}" for suffix in "abcde"] for doc_id in range(2)
    ]
    insults_by_doc += [INSULTS] * 18 + [[]] * 80
    rows = [
        (n, " ".join(words(rng, 150, 800) + insults))
        for n, insults in enumerate(insults_by_doc)
    ]
    labels_df = make_df(
        spark,
        [(n, int(bool(insults))) for n, insults in enumerate(insults_by_doc)],
        LABELS_SCHEMA,
    )
    assert (
        fit_toxicity(make_documents_df(spark, rows), labels_df).lexicon.stem_log_odds[
            "vexor"
        ]
        > 3
    )


def test_finds_all_toxic_passage_offsets_in_long_text(model):
    filler = "İ😀 plain " * 50_000
    text = f"{filler}GROK, you blarg snerk! {filler}Zünk grok blarg{'.' * 9}"
    score, passages = model.judge(text)
    assert [text[p[0] : p[1]] for p in passages] == [
        "GROK, you blarg snerk",
        "Zünk grok blarg",
    ]
    assert model.judge(filler)[0] < 0.5 < score


def test_edge_case_rows(spark, model):
    insult = "you grok blarg snerk"
    rows = [
        (1, None),
        (2, ""),
        (None, "kind words"),
        (3, insult),
        (3, insult),
        (None, insult),
    ]
    docs_df = add_conflicting_columns(make_documents_df(spark, rows), "score")
    scored_rows = score_toxicity(docs_df, model).collect()
    assert [row.score >= 0.5 for row in scored_rows] == [False] * 3 + [True] * 3
    assert all(0 <= row.score <= 1 for row in scored_rows)
    clean_rows = drop_toxic(docs_df, model).collect()
    assert [(row.doc_id, row.text, row.score) for row in clean_rows] == [
        (*r, "mine") for r in rows[:3]
    ]
    assert conflicting_columns_preserved(scored_rows) and conflicting_columns_preserved(
        clean_rows
    )
    assert drop_toxic(docs_df.limit(0), model).collect() == []


@pytest.mark.parametrize("rows", [[], [(1, "only clean text"), (2, "")]])
def test_model_without_toxic_examples_flags_nothing(spark, rows):
    labels_df = make_df(spark, [(doc_id, 0) for doc_id, _ in rows], LABELS_SCHEMA)
    score, passages = fit_toxicity(make_documents_df(spark, rows), labels_df).judge(
        "any text"
    )
    assert score < 0.5 and not passages


def test_query_has_high_precision_and_recall_on_held_out_labels(spark, data_root):
    sf_dir = f"{data_root}/sf0.1"
    labels = dict(
        connect_duckdb(sf_dir).sql("SELECT doc_id, toxic FROM labels").fetchall()
    )
    rows = queries.toxicity_scores(spark, sf_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    pairs = [
        (labels[r.doc_id], r.predicted)
        for r in rows
        if r.held_out and r.doc_id in labels
    ]
    true_pos = pairs.count((1, 1))
    false_neg = pairs.count((1, 0))
    false_pos = pairs.count((0, 1))
    assert true_pos / (true_pos + false_neg) > 0.9
    assert true_pos / (true_pos + false_pos) > 0.95
