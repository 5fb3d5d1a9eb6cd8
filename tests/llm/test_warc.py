import base64
import gzip
import hashlib
import io
import random
from types import SimpleNamespace

import pyarrow as pa
import pytest

from tableferry.llm import queries, warc, warc_format
from tableferry.llm.warc_format import (
    compress_record,
    compute_warc_digest,
    read_records,
)
from tests.llm.support import make_df, add_conflicting_columns
from tests.support import to_multiset, connect_duckdb

PAGES_SCHEMA = "page_id long, url string, html string"


def resource(content):
    return compress_record({"WARC-Type": "resource"}, content, 6)


def read(archive, max_record_bytes=2**20):
    return list(read_records(io.BytesIO(archive), max_record_bytes))


def make_corrupt_record(old, new):
    return gzip.compress(gzip.decompress(resource(b"middle")).replace(old, new))


@pytest.mark.parametrize("chunk", [1, 7, 2**14])
def test_records_are_framed_by_length_for_any_chunk_size(monkeypatch, chunk):
    monkeypatch.setattr(warc_format, "CHUNK_BYTES", chunk)
    payloads = [b"", b"\r\n\r\nWARC/1.1\r\n\r\n", random.Random(1).randbytes(40_000)]
    members = list(map(resource, payloads))
    records = read(b"".join(members))
    assert [record.payload for record in records] == payloads
    assert [record.offset for record in records] == [
        0,
        len(members[0]),
        len(b"".join(members[:2])),
    ]


def test_reads_record_from_third_party_writer():
    block = b"HTTP/1.1 200 OK\nServer: x\n\nbody"
    header = (
        f"WARC/1.0\r\nwarc-type: response\r\nX-Note: folded\r\n\tline\r\n"
        f"Content-Type: application/http;msgtype=response\r\nContent-Length: {len(block)}\r\n"
        f"WARC-Payload-Digest: SHA-256:{hashlib.sha256(b'body').hexdigest()}\r\n\r\n"
    )
    [record] = read(gzip.compress(header.encode() + block + b"\r\n\r\n"))
    assert (record.payload, record.headers["x-note"]) == (b"body", "folded line")


# Deliberately corrupted test records, keyed by a substring of the expected error.
CORRUPT_RECORDS = {
    "warc-block-digest": make_corrupt_record(b"middle", b"muddle"),
    "Content-Length": make_corrupt_record(b"Length: 6", b"Length: 5"),
    "no WARC record": gzip.compress(b"something else"),
    "corrupt": resource(b"middle")[:-8] + bytes(8),
    "larger than": resource(bytes(2**21)),
    "payload-digest": compress_record(
        {"WARC-Payload-Digest": compute_warc_digest(b"")}, b"x", 6
    ),
}


@pytest.mark.parametrize("complaint", CORRUPT_RECORDS)
def test_reports_corrupt_record_and_continues_reading(complaint):
    records = read(resource(b"first") + CORRUPT_RECORDS[complaint] + resource(b"last"))
    assert [record.payload for record in records] == [b"first", None, b"last"]
    assert complaint in records[1].error


def test_truncated_archive_fails_only_in_strict_mode(spark, tmp_path):
    (tmp_path / "cut.warc.gz").write_bytes(resource(b"whole") + resource(b"cut")[:-9])
    permissive_df = warc.read_archives(spark, str(tmp_path), strict=False).select(
        "payload", "error"
    )
    assert to_multiset(permissive_df) == to_multiset(
        [(b"whole", None), (None, "the gzip member is cut off")]
    )
    with pytest.raises(Exception, match="cut off"):
        warc.read_archives(spark, str(tmp_path)).collect()


def test_edge_case_pages_round_trip(spark, tmp_path):
    long_html = "<p>é😀</p>\r\n\r\n" * 400_000
    cases = [
        ((5, "http://a/", long_html), ("http://a/", "revisit", 2)),
        ((2, None, long_html), ("about:blank", "response", None)),
        (
            (None, "http://b/ \r\nX: y", long_html),
            ("http://b/%20%0D%0AX:%20y", "revisit", 2),
        ),
        ((6, "u", None), ("u", "response", None)),
        ((7, "u", ""), ("u", "response", None)),
        ((8, "u", "a b"), ("u", "response", None)),
        ((8, "u", "a b"), ("u", "revisit", 8)),
        ((9, "u", "a  b"), ("u", "response", None)),
    ]
    pages_df = add_conflicting_columns(
        make_df(spark, [page for page, _ in cases], PAGES_SCHEMA), "kept", "payload"
    )
    output_dir = str(tmp_path / "a 100% new folder")
    manifest_df = warc.write_archives(pages_df, output_dir, min_revisit_bytes=1)
    assert sum(row.records for row in manifest_df.collect()) == len(cases)

    expected = to_multiset(
        (page[0], (page[2] or "").encode(), *metadata) for page, metadata in cases
    )
    for through_spark in (False, True):
        records_df = warc.read_archives(spark, output_dir, through_spark=through_spark)
        resolved_df = warc.resolve_revisits(records_df, "payload")
        assert (
            to_multiset(
                resolved_df.select(
                    "page_id", "payload", "url", "record_type", "refers_to"
                )
            )
            == expected
        )
    with pytest.raises(ValueError, match="not empty"):
        warc.write_archives(pages_df, output_dir)


def test_archive_write_is_atomic_and_idempotent_across_task_retries(
    tmp_path, monkeypatch
):
    monkeypatch.setattr(
        warc.TaskContext, "get", lambda: SimpleNamespace(partitionId=lambda: 3)
    )
    writer = warc._ArchiveWriter(f"file:{tmp_path}", "2024-01-01T00:00:00Z", 0, 1)
    page = {"page_id": 1, "url": "u", "html": b"x", "keep_id": 1, "kept": True}
    batch = pa.RecordBatch.from_pylist([page])

    def yield_batch_then_fail():
        yield batch
        raise ConnectionError

    with pytest.raises(ConnectionError):
        list(writer.write(yield_batch_then_fail()))
    assert list(tmp_path.glob("*.warc.gz")) == []
    assert list(writer.write([batch])) == list(writer.write([batch]))
    [archive] = tmp_path.glob("*.warc.gz")
    assert [record.payload for record in read(archive.read_bytes())] == [b"x"]


def test_empty_table(spark, tmp_path):
    assert (
        warc.write_archives(
            make_df(spark, [], PAGES_SCHEMA), str(tmp_path / "new")
        ).collect()
        == []
    )
    assert warc.read_archives(spark, str(tmp_path / "new")).collect() == []


def test_query_matches_reference_page_digests(spark, data_root):
    sf_dir = f"{data_root}/sf0.01"
    first_id_by_html = {}
    expected = []
    pages = connect_duckdb(sf_dir).sql(
        "SELECT page_id, coalesce(html, '') FROM pages ORDER BY 1"
    )
    for page_id, html in pages.fetchall():
        digest = base64.b32encode(hashlib.sha1(html.encode()).digest()).decode()
        original_id = first_id_by_html.setdefault(html, page_id)
        metadata = (
            ("response", None) if original_id == page_id else ("revisit", original_id)
        )
        expected.append((page_id, len(html.encode()), digest, *metadata))
    assert to_multiset(queries.archived_pages(spark, sf_dir)) == to_multiset(expected)
