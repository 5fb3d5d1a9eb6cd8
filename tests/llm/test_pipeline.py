import random

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from tableferry.llm.bpe import unpack_token_ids, get_tokenizer_path
from tableferry.runtime import store
from tests.llm.support import (
    conflicting_columns_preserved,
    make_documents_df,
    make_df,
    add_conflicting_columns,
    words,
)


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """Write tables that exercise every stage; return their directory and the expected texts."""
    rng = random.Random(5)
    corpus_dir = tmp_path_factory.mktemp("corpus")
    clean = {n: " ".join(words(rng, 120, 500)) for n in range(100)}
    # The insults and the email address are synthetic test data.
    toxic = {
        n: " ".join([*words(rng, 120, 500), "grok blarg"]) for n in range(100, 130)
    }
    edge_cases = {
        200: f"{clean[0]}\nA line of its own.\n{clean[1]}!",
        201: clean[2],
        202: f"{clean[3]} and a few more",
        203: "Write to nobody@example.org now",
        204: None,
        205: "",
        None: "No id at all",
    }
    docs_df = make_documents_df(
        spark, [*(clean | toxic | edge_cases).items(), (4, clean[4])]
    )
    docs_df = add_conflicting_columns(
        docs_df.withColumn("n_chars", F.length("text").cast("long")), "removed_lines"
    )
    docs_df.write.parquet(str(corpus_dir / "documents.parquet"))
    labels_df = make_df(
        spark, [(n, int(n in toxic)) for n in range(125)], "doc_id long, toxic int"
    )
    labels_df.write.parquet(str(corpus_dir / "labels.parquet"))
    expected_edge_cases = {
        200: "A line of its own.",
        203: "Write to <EMAIL> now",
        204: None,
        205: "",
    }
    return str(corpus_dir), clean | expected_edge_cases | {None: "No id at all"}


def test_pipeline_applies_all_stages_and_preserves_columns(spark, corpus, monkeypatch):
    corpus_dir, expected = corpus
    stage_inputs = {}

    def spy_on_stage(name, stage):
        def run(spark, docs_df, sf_dir):
            stage_inputs[name] = docs_df.collect()
            return stage(spark, docs_df, sf_dir)

        return name, run

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [spy_on_stage(*s) for s in corpus_pipeline.STAGES]
    )
    pieces = (
        corpus_pipeline.run(spark, corpus_dir)
        .select("doc_id", unpack_token_ids(F.col("ids")))
        .collect()
    )

    assert [len(rows) for rows in stage_inputs.values()] == [138, 108, 107, 105, 105]
    assert len({tuple(rows[0].asDict()) for rows in stage_inputs.values()}) == 1
    packing_input = stage_inputs["best_fit_packing"]
    assert {row.doc_id: row.text for row in packing_input} == expected
    assert all(
        row.n_chars == len(row.text) for row in packing_input if row.text is not None
    )
    assert (
        conflicting_columns_preserved(packing_input)
        and packing_input[0].removed_lines == "mine"
    )
    tokenizer = Tokenizer.from_file(str(get_tokenizer_path()))
    assert dict(pieces) == {
        n: [*tokenizer.encode(text or "").ids, 1] for n, text in expected.items()
    }


def test_all_stages_handle_empty_table(spark, corpus):
    docs_df = make_documents_df(spark, [])
    for _, stage in corpus_pipeline.STAGES:
        docs_df = store(stage(spark, docs_df, corpus[0])).rows
    assert docs_df.collect() == []
