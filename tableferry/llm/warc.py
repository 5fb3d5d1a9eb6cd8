"""Write pages to WARC archives and read archives into DataFrames. One task streams each archive.

Tasks access storage through Arrow, using the credentials in the executor environment.
"""

from __future__ import annotations

import io
import re
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from itertools import chain
from typing import Any, BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tableferry.functions.joins import lookup
from tableferry.llm.batches import CHUNK_BYTES
from tableferry.llm.exact_dedup import mark_duplicates
from tableferry.llm.frames import text_or_empty
from tableferry.llm.warc_format import (
    CorruptRecordError,
    compress_record,
    compute_warc_digest,
    read_records,
)
from tableferry.runtime import materialize_result
from tableferry.sources.storage import is_missing_or_empty, qualify_path

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_RECORD_SCHEMA = (
    "archive string, offset long, headers map<string, string>, http_head string, payload binary, "
    "error string"
)


def write_archives(
    pages: DataFrame,
    output_dir: str,
    *,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    level: int = 4,
) -> DataFrame:
    """Write one record per page to a new or empty directory; return ``records`` per ``archive``.

    The payload is the full ``html`` as UTF-8, or empty if it is null. Among pages with an identical
    payload of at least ``min_revisit_bytes``, the one with the smallest ``page_id`` becomes a
    response record and the rest become revisit records. Null ids sort last, and ties (such as
    duplicate rows) produce a single response. A null ``url`` is written as ``about:blank``, and
    whitespace in URLs is percent-encoded. Other columns are ignored, and an empty input produces an
    empty directory.

    An archive is moved to its final name only when complete, and that name depends only on the
    partition id, so failed or repeated tasks never leave partial or duplicate archives.
    """
    spark = pages.sparkSession
    if not is_missing_or_empty(spark, output_dir):
        raise ValueError(f"{output_dir} is not empty")
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    writer = _ArchiveWriter(
        qualify_path(spark, output_dir), date, min_revisit_bytes, level
    )
    file_system, path = _resolve_file_system(writer.folder)
    file_system.create_dir(path)
    input_pages = pages.select(
        F.col("page_id").cast("long"),
        F.col("url").cast("string"),
        text_or_empty("html"),
    ).toDF("page_id", "url", "html")

    def write() -> DataFrame:
        marked = mark_duplicates(
            input_pages, id_column="page_id", text_column="html", normalise=lambda t: t
        )
        records = marked.withColumn("html", F.col("html").cast("binary"))
        return records.mapInArrow(writer.write, "archive string, records long")

    return materialize_result(spark, write)


def read_archives(
    spark: SparkSession,
    *paths: str,
    strict: bool = True,
    through_spark: bool = False,
    max_record_bytes: int = 2**30,
) -> DataFrame:
    """Read ``*.warc.gz`` files at or under the paths into one row per record, verifying digests.

    The columns are ``archive``, ``offset``, ``headers`` (with lowercase keys), ``http_head``,
    ``payload`` and ``error``, plus ``record_type``, ``record_id``, ``url``, ``page_id``,
    ``payload_digest`` and ``refers_to_record``, which are extracted from the headers.

    A record that is corrupt or decompresses to more than ``max_record_bytes`` fails the job. With
    ``strict=False`` it becomes a row with an ``error`` and reading continues. Use ``through_spark``
    for storage that only Spark can access; it loads each file fully into memory.
    """
    schema = StructType.fromDDL(_RECORD_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def read_file(file: dict[str, Any]) -> Iterator[dict[str, Any]]:
        with _open_archive(file) as stream:
            for record in read_records(stream, max_record_bytes):
                if record.error and strict:
                    raise CorruptRecordError(
                        f"{file['path']} at {record.offset}: {record.error}"
                    )
                yield {"archive": file["path"], **vars(record)}

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _to_record_batches(
            chain.from_iterable(map(read_file, _rows(batches))), arrow_schema
        )

    files = spark.read.load(
        list(paths), "binaryFile", recursiveFileLookup=True, pathGlobFilter="*.warc.gz"
    )
    header_by_column = {
        "record_type": "warc-type",
        "record_id": "warc-record-id",
        "url": "warc-target-uri",
        "page_id": "warc-page-id",
        "payload_digest": "warc-payload-digest",
        "refers_to_record": "warc-refers-to",
    }
    return (
        files.select(["path", "content"] if through_spark else ["path"])
        .mapInArrow(read_partition, schema)
        .withColumns(
            {
                name: F.col("headers")[header]
                for name, header in header_by_column.items()
            }
        )
        .withColumn("page_id", F.col("page_id").try_cast("long"))
    )


def resolve_revisits(records: DataFrame, *inherited_columns: str) -> DataFrame:
    """Join each revisit record to the response it refers to.

    Revisits get the response's ``inherited_columns``, and its ``page_id`` as ``refers_to``. These
    are null if the response is not in ``records``. The input is scanned twice.
    """
    original = F.struct(F.col("page_id").alias("refers_to"), *inherited_columns).alias(
        "original"
    )
    responses = records.where("record_type = 'response'").select(
        F.col("record_id").alias("refers_to_record"), original
    )
    is_revisit = F.col("record_type").eqNullSafe("revisit")
    revisits = lookup(
        records.where(is_revisit),
        responses.dropDuplicates(["refers_to_record"]),
        "refers_to_record",
    )
    response_columns = {
        name: F.col("original")[name] for name in ("refers_to", *inherited_columns)
    }
    resolved = revisits.withColumns(response_columns).drop("original")
    return records.where(~is_revisit).unionByName(resolved, allowMissingColumns=True)


@dataclass(frozen=True)
class _ArchiveWriter:
    folder: str
    date: str
    min_revisit_bytes: int
    level: int

    def write(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Write a partition's pages to one archive. Empty partitions are skipped."""
        pages = _rows(batches)
        if (first_page := next(pages, None)) is None:
            return
        name = f"part-{TaskContext.get().partitionId():05d}.warc.gz"
        file_system, output_dir = _resolve_file_system(self.folder)
        temp_path = f"{output_dir}/.{name}.{uuid.uuid4().hex}"
        with file_system.open_output_stream(
            temp_path, compression=None, buffer_size=2**20
        ) as stream:
            for record_number, page in enumerate(chain([first_page], pages), 1):
                stream.write(self._record(page, f"{name}#{record_number}"))
        if file_system.get_file_info(f"{output_dir}/{name}").is_file:
            file_system.delete_file(temp_path)
        else:
            file_system.move(temp_path, f"{output_dir}/{name}")
        yield pa.record_batch(
            {"archive": [f"{self.folder}/{name}"], "records": [record_number]}
        )

    def _record(self, page: dict[str, Any], position: str) -> bytes:
        payload = page["html"]
        digest = compute_warc_digest(page["html"])
        is_revisit = not page["kept"] and len(payload) >= self.min_revisit_bytes
        # The original record's id is deterministic, so revisits can derive it without a lookup.
        original_id = self._record_id(f"{page['keep_id']}/{digest}")
        url = re.sub(
            r"[\x00-\x20\x7f]",
            lambda match: quote(match[0]),
            page["url"] or "about:blank",
        )
        headers = {
            "WARC-Type": "revisit" if is_revisit else "response",
            "WARC-Record-ID": (
                original_id if page["kept"] else self._record_id(position)
            ),
            "WARC-Date": self.date,
            "WARC-Target-URI": url,
            "WARC-Page-ID": page["page_id"],
            "WARC-Profile": _REVISIT_PROFILE if is_revisit else None,
            "WARC-Refers-To": original_id if is_revisit else None,
            "WARC-Payload-Digest": digest,
            "Content-Type": "application/http; msgtype=response",
        }
        block = _HTTP_HEAD % len(payload) + (b"" if is_revisit else payload)
        return compress_record(headers, block, self.level)

    def _record_id(self, name: str) -> str:
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, self.folder + '/' + name).urn}>"


def _rows(
    batches: Iterable[pa.RecordBatch], chunk_size: int = 256
) -> Iterator[dict[str, Any]]:
    for batch in batches:
        for start in range(0, len(batch), chunk_size):
            yield from batch.slice(start, chunk_size).to_pylist()


def _to_record_batches(
    records: Iterable[dict[str, Any]], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    buffer, buffered_bytes = [], 0
    for record in records:
        buffer.append(record)
        buffered_bytes += len(record["payload"] or b"")
        if buffered_bytes >= CHUNK_BYTES or len(buffer) >= 1000:
            yield pa.RecordBatch.from_pylist(buffer, schema)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.RecordBatch.from_pylist(buffer, schema)


def _open_archive(file: dict[str, Any]) -> BinaryIO:
    if "content" in file:
        return io.BytesIO(file["content"])
    file_system, path = _resolve_file_system(file["path"])
    return io.BufferedReader(file_system.open_input_file(path), CHUNK_BYTES)


def _resolve_file_system(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark-style URI to an Arrow file system and path."""
    scheme, authority, path = re.fullmatch(r"([^:]+):(?://([^/]*))?(.*)", uri).groups(
        ""
    )
    return fs.FileSystem.from_uri(
        f"{re.sub('^s3[an]$', 's3', scheme)}://{authority}{quote(path)}"
    )
