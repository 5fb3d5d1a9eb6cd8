"""Byte-pair encoding and decoding of DataFrames, without a shuffle.

Token ids are stored as ``binary``: little-endian unsigned 32-bit integers, the format that training
jobs memory-map. Use ``unpack_token_ids`` to convert them to an array.
"""

from __future__ import annotations

import os
from pathlib import Path

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tableferry.llm.batches import derive_columns, columns_except
from tableferry.llm.bpe_codec import Codec
from tableferry.llm.frames import text_or_empty

ID_BYTES = 4


def get_tokenizer_path(
    name: str = "word_bpe_49k.json", directory: str | None = None
) -> Path:
    """Return the path of a tokenizer file in ``directory`` (default: ``$TOKENIZER_DIR``)."""
    return Path(directory or os.environ["TOKENIZER_DIR"], name)


class SharedCodec:
    """A codec built once on the driver from a tokenizer file and broadcast to the executors.

    Parsing the file retains far more memory than the codec itself needs, so workers never parse it.
    """

    def __init__(self, spark: SparkSession, tokenizer_path: str | Path):
        codec = Codec(Path(tokenizer_path).read_text(encoding="utf-8"))
        # Unlike the default broadcast pickler, cloudpickle also serializes the codec's code.
        self._shared = spark.sparkContext.broadcast(
            {"pickled": cloudpickle.dumps(codec)}
        )

    def get(self) -> Codec:
        """Return this worker process's codec, whose caches are reused across tasks."""
        state = self._shared.value
        if "codec" not in state:
            state["codec"] = cloudpickle.loads(state.pop("pickled"))
        return state["codec"]


def encode(
    docs: DataFrame, tokenizer_path: str | Path, *, round_trip: bool = False
) -> DataFrame:
    """Replace ``text`` with token ``ids``. With ``round_trip``, add ``decoded`` in the same pass.

    ``tokenizer_path`` must be a byte-level BPE file from the ``tokenizers`` library, with or without
    an end-of-word suffix; other tokenizers raise ``ValueError``. Special tokens are never inserted,
    but any that appear in the text are encoded as their ids. The file's truncation and padding
    settings are ignored, so texts of any length are encoded in full.

    Rows are processed independently, so duplicate rows and null ids are preserved, and empty input
    gives empty output. Null or empty text produces no tokens. Other columns pass through, but
    output columns overwrite existing columns of the same name.
    """
    codec = SharedCodec(docs.sparkSession, tokenizer_path)

    def encode_batch(texts: pa.Array) -> list[pa.Array]:
        ids = codec.get().encode(texts)
        return [ids, codec.get().decode(ids)] if round_trip else [ids]

    schema = "ids binary, decoded string" if round_trip else "ids binary"
    return derive_columns(
        docs, text_or_empty(), encode_batch, schema, keep=columns_except(docs, "text")
    )


def decode(df: DataFrame, tokenizer_path: str | Path) -> DataFrame:
    """Replace ``ids`` with the decoded ``text``, including special tokens.

    A tokenizer with a byte-level decoder restores the encoded text; one without a decoder returns
    space-separated tokens. Null ``ids`` are treated as empty, and unknown ids are skipped.
    """
    codec = SharedCodec(df.sparkSession, tokenizer_path)
    return derive_columns(
        df,
        F.coalesce("ids", F.lit(b"")),
        lambda ids: [codec.get().decode(ids)],
        "text string",
        keep=columns_except(df, "ids"),
    )


def token_count(ids: Column) -> Column:
    """Return the number of token ids in a packed binary value."""
    return (F.length(ids) / ID_BYTES).cast("long")


def unpack_token_ids(ids: Column) -> Column:
    """Convert packed token ids to an array of longs."""

    def unpack_id(_: Column, index: Column) -> Column:
        id_bytes = [
            F.substring(ids, index * ID_BYTES + pos, 1)
            for pos in range(ID_BYTES, 0, -1)
        ]
        return F.conv(F.hex(F.concat(*id_bytes)), 16, 10).cast("long")

    return F.transform(
        F.array_repeat(F.lit(0), token_count(ids).cast("int")), unpack_id
    )
