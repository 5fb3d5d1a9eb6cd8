import hashlib
import json
import weakref
import zlib
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tableferry.llm import bpe, bpe_codec, queries
from tests.llm.support import (
    conflicting_columns_preserved,
    make_documents_df,
    make_df,
    add_conflicting_columns,
)
from tests.support import to_multiset, connect_duckdb

TOKENIZER_FILES = ["word_bpe_49k.json", "byte_bpe_50k.json"]
EDGE_CASE_FRAGMENTS = [
    *" \t\n\r\x0b\x1c\x85\xa0\u180e\u2003\u3000\0",
    *"aAeé1²'.ΣİßǅÅ日😀\u0301\u1100\u1161",
    *["'s", "'LL", "the", "<|endoftext|>", "<|ENDOFTEXT|>", "<|startoftext|>", "ΟΔΟΣ"],
]


@cache
def both(name):
    path = bpe.get_tokenizer_path(name)
    return bpe_codec.Codec(path.read_text(encoding="utf-8")), Tokenizer.from_file(
        str(path)
    )


def packed(ids):
    return np.array(ids, "<u4").tobytes()


def assert_matches_reference_tokenizer(name, texts):
    codec, reference = both(name)
    expected = [
        encoding.ids
        for encoding in reference.encode_batch(texts, add_special_tokens=False)
    ]
    ids = codec.encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == list(map(packed, expected))
    assert codec.decode(ids).to_pylist() == reference.decode_batch(expected, False)


@pytest.mark.parametrize("name", TOKENIZER_FILES)
@settings(deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=3)).map(
            "".join
        ),
        min_size=1,
    )
)
@example(texts=["", "\n\n", "a", " ", "b  ", "c", "\n\n<|endoftext|>"])
def test_arbitrary_text_matches_reference_tokenizer(name, texts):
    assert_matches_reference_tokenizer(name, texts)


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_encodes_latin_and_sampled_unicode_characters(name):
    chars = map(
        chr, [*range(0x400), *range(0x400, 0xD800, 37), *range(0xE000, 0x32000, 97)]
    )
    assert_matches_reference_tokenizer(
        name, [f"a{char}b {char}{char} 1{char}. " for char in chars]
    )


def test_encodes_very_long_word_with_full_cache(monkeypatch):
    monkeypatch.setattr(bpe_codec, "MEMO_BYTES", 0)
    assert_matches_reference_tokenizer(
        TOKENIZER_FILES[0],
        ["a" * 50_001 + "banana" * 5_000, "not remembered " * 20_000],
    )


def test_full_cache_admits_newly_frequent_word(monkeypatch):
    monkeypatch.setattr(bpe_codec, "MEMO_BYTES", 2000)
    bounded_cache = bpe_codec._BoundedCache()
    cache_misses = []

    def compute_upper(keys):
        cache_misses.extend(keys)
        return pa.array([key.upper() for key in keys])

    for batch_id in range(100):
        keys = [b"rare %d %d" % (batch_id, n) for n in range(5)] + [b"common"] * (
            batch_id >= 50
        )
        assert bounded_cache.get(pa.array(keys), compute_upper).to_pylist() == [
            key.upper() for key in keys
        ]
    assert cache_misses.count(b"common") <= 2


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_handles_adjacent_punctuation_and_hash_collisions(name):
    assert zlib.crc32(b"plumless") == zlib.crc32(b"buckeroo")
    punctuated_text = "Don't, I'LL.. a=\u0338 x<|endoftext|>y, été."
    for text in ("plumless", "buckeroo", "plumless", punctuated_text):
        assert_matches_reference_tokenizer(name, [text, ".", "a", "'s"])


def test_codec_is_freed_when_last_reference_is_dropped():
    codec = bpe_codec.Codec(bpe.get_tokenizer_path().read_text(encoding="utf-8"))
    codec.encode(pa.array(["some words"]))
    codec_ref = weakref.ref(codec)
    del codec
    assert codec_ref() is None


def test_edge_case_rows_round_trip(spark):
    path = bpe.get_tokenizer_path("byte_bpe_50k.json")
    rows = [(1, None), (2, ""), (None, " two\n\nlines "), (3, "é😀"), (3, "é😀")]
    rows += [(4, "long text " * 500_000), (5, "after a full portion")]
    encoded_df = bpe.encode(
        add_conflicting_columns(make_documents_df(spark, rows), "ids"), path
    )
    decoded_rows = bpe.decode(encoded_df, path).collect()
    assert to_multiset((row.doc_id, row.text) for row in decoded_rows) == to_multiset(
        (doc_id, text or "") for doc_id, text in rows
    )
    assert conflicting_columns_preserved(decoded_rows)
    assert bpe.encode(make_documents_df(spark, []), path).collect() == []


def test_handles_null_and_unknown_token_ids(spark):
    df = make_df(spark, [(None,), (packed([0, 2**32 - 1, 49407]),)], "ids binary")
    assert to_multiset(bpe.decode(df, bpe.get_tokenizer_path())) == to_multiset(
        [("",), ("! <|endoftext|>",)]
    )
    unpacked_df = df.select(bpe.unpack_token_ids(F.col("ids")))
    assert to_multiset(unpacked_df) == to_multiset([(None,), ([0, 2**32 - 1, 49407],)])


def test_rejects_unsupported_tokenizer_config(spark, tmp_path):
    spec = json.loads(bpe.get_tokenizer_path().read_text(encoding="utf-8"))
    (tmp_path / "other.json").write_text(
        json.dumps(spec | {"normalizer": {"type": "Strip"}})
    )
    with pytest.raises(ValueError, match="word by word"):
        bpe.encode(make_documents_df(spark, []), tmp_path / "other.json")


def test_round_trip_query_matches_reference_tokenizer(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    reference = both(TOKENIZER_FILES[0])[1]
    expected = []
    for doc_id, text in (
        connect_duckdb(data_dir).sql("SELECT doc_id, text FROM documents").fetchall()
    ):
        ids = reference.encode(text or "", add_special_tokens=False).ids
        payloads = (
            packed(ids),
            reference.decode(ids, skip_special_tokens=False).encode(),
        )
        expected.append(
            (doc_id, len(ids), *(hashlib.sha256(p).hexdigest() for p in payloads))
        )
    assert to_multiset(queries.token_round_trip(spark, data_dir)) == to_multiset(
        expected
    )
