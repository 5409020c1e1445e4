"""WARC tests using round trips and hand-written files. All pages and URLs are synthetic."""

import base64
import gzip
import hashlib
import io
import random

import pytest
from pyspark.sql import datasource

from pacewatch.llm import queries
from pacewatch.llm.warc import layout, records
from pacewatch.llm.warc.pages import read_pages, write_pages
from pacewatch.llm.warc.source import WarcSource, read_warc
from tests.llm import corpus

PAGE_SCHEMA = "page_id long, url string, html string"

THIRD_PARTY_RECORDS = [
    b"WARC/1.0\r\nWARC-Type: warcinfo\r\nContent-Length: 4\r\n\r\ninfo\r\n\r\n",
    b"WARC/1.0\r\nwarc-type: response\r\nWARC-Target-URI: http://a.example/\r\n"
    b"Note: one\r\n two\r\nContent-Type: application/http\r\nContent-Length: 35\r\n\r\n"
    b"HTTP/1.1 404 No\r\nServer: x\r\n\r\nbody\n\r\n\r\n",
    b"WARC/1.0\r\nWARC-Type: resource\r\nWARC-Target-URI: ftp://b.example/\r\n"
    b"Content-Length: 0\r\n\r\n\r\n\r\n",
]

CHUNKED_BODY = b"5\r\none\r\n\r\nC;note=1\r\ntwo and more\r\n0\r\nExpires: 0\r\n\r\n"


def build_expected_records(pages, min_bytes=0):
    first_id_by_payload = {}
    for page_id, _, html in sorted(pages, key=lambda page: page[0]):
        payload = (html or "").encode()
        original_id = (
            first_id_by_payload.setdefault(payload, page_id)
            if len(payload) >= min_bytes
            else page_id
        )
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        type_and_ref = (
            ("response", None) if original_id == page_id else ("revisit", original_id)
        )
        yield page_id, len(payload), digest, *type_and_ref


def read_without_spark(path, *filters, **options):
    """Return rows by calling the data source's reader directly, without a Spark session."""
    source = WarcSource({"path": str(path), **options})
    reader = source.reader(source.schema())
    assert not reader.pushFilters(list(filters))
    batches = [
        batch for partition in reader.partitions() for batch in reader.read(partition)
    ]
    return [row for batch in batches for row in batch.to_pylist()]


@pytest.mark.parametrize(("gzip_level", "min_bytes"), [(1, 0), (0, 4)])
def test_edge_case_pages_round_trip(spark, tmp_path, gzip_level, min_bytes):
    texts = [
        *corpus.EDGE_CASE_TEXTS,
        "one",
        THIRD_PARTY_RECORDS[0].decode(),
        "é" * 2_000_000,
        *["copy"] * 50,
    ]
    urls = [None, "", "http://a.example/\r\nWARC-Type: forged", "http://ü.example/ x"]
    pages = [(index - 3, urls[index % 4], text) for index, text in enumerate(texts)]
    pages.append(pages[0])
    pages_df = corpus.with_conflicting_columns(
        corpus.make_dataframe(spark, pages, PAGE_SCHEMA, 1), "payload", "content"
    )
    write_pages(
        pages_df, str(tmp_path), min_bytes, gzip_level=gzip_level, split_bytes=2_000
    )

    (file,) = tmp_path.glob("*.warc*")
    # Simulate an orphan file from a failed task; it is not listed in the manifest.
    (tmp_path / f"lost-{file.name}").write_bytes(file.read_bytes())
    assert (gzip.decompress if gzip_level else bytes)(file.read_bytes()).startswith(
        b"WARC/1.1\r\n"
    )
    result_df = read_pages(spark, str(tmp_path)).selectExpr(
        "*", "spark_partition_id() AS task"
    )
    rows = sorted(result_df.collect(), key=lambda row: row.page_id)
    columns = ("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
    actual = [tuple(row[name] for name in columns) for row in rows]
    assert actual == list(build_expected_records(pages, min_bytes))
    assert len({row.task for row in rows}) > 1
    for row in rows:
        expected_payload = (
            (texts[row.page_id + 3] or "").encode() if row.refers_to is None else None
        )
        assert row.payload == expected_payload


def test_empty_input_creates_appendable_empty_archive(spark, tmp_path):
    write_pages(corpus.make_dataframe(spark, [], PAGE_SCHEMA, 1), str(tmp_path))
    assert read_pages(spark, str(tmp_path)).collect() == []
    write_pages(
        corpus.make_dataframe(spark, [(None, None, None)], PAGE_SCHEMA, 1),
        str(tmp_path),
    )
    assert [row["record_type"] for row in read_without_spark(tmp_path)] == ["response"]


@pytest.mark.parametrize(
    "content",
    [
        b"".join(THIRD_PARTY_RECORDS),
        gzip.compress(b"".join(THIRD_PARTY_RECORDS)),
        b"".join(map(gzip.compress, THIRD_PARTY_RECORDS)),
    ],
    ids=["plain", "one member", "a member per record"],
)
def test_reads_third_party_archives(tmp_path, content):
    (tmp_path / "crawl.warc").write_bytes(content)
    rows = read_without_spark(tmp_path)
    assert [row["payload"] for row in rows] == [b"info", b"body\n", b""]
    assert (rows[1]["http_status"], rows[1]["http_headers"]) == (404, [("server", "x")])
    assert dict(rows[1]["headers"])["note"] == "one two"
    assert (
        read_without_spark(tmp_path, datasource.EqualTo(("record_type",), "resource"))
        == rows[2:]
    )


def test_filtered_out_payload_is_not_decompressed(tmp_path):
    payload = random.Random(1).randbytes(50_000)
    member = records.compress_record(
        records.format_record({"WARC-Type": "resource"}, payload), 1
    )
    # Deliberately corrupt the payload in a way that only decompression would detect.
    corrupt_member = member[:30_000] + bytes(100) + member[30_100:]
    (tmp_path / "crawl.warc.gz").write_bytes(
        corrupt_member + gzip.compress(THIRD_PARTY_RECORDS[0])
    )
    assert (
        len(read_without_spark(tmp_path, datasource.LessThan(("content_length",), 10)))
        == 1
    )
    with pytest.raises(ValueError, match="crawl.warc.gz"):
        read_without_spark(tmp_path)


@pytest.mark.parametrize(
    "content",
    [
        THIRD_PARTY_RECORDS[1][:-10],
        gzip.compress(THIRD_PARTY_RECORDS[1])[:-10],
        b"<html>",
    ],
)
def test_corrupt_file_raises(content):
    with pytest.raises(ValueError, match="cut off|no record"):
        list(
            records.read_records(
                io.BufferedReader(io.BytesIO(content)), 0, len(content)
            )
        )


def make_numbered_record(record_id, **fields):
    payload = random.Random(record_id).randbytes(300_000)
    return records.format_record({"WARC-Record-ID": record_id, **fields}, payload)


# Each case corrupts a record on purpose.
@pytest.mark.parametrize(
    ("pack", "spoil"),
    [
        (bytes, lambda record: b"junk" + record),
        (
            bytes,
            lambda record: record.replace(
                b"Content-Length: ", b"Content-Length: 9999999"
            ),
        ),
        (gzip.compress, lambda member: member[:-1_000]),
        (gzip.compress, lambda member: member[:5_000] + bytes(9) + member[5_009:]),
        (
            gzip.compress,
            lambda _: gzip.compress(b"WARC/1.1\r\nContent-Length: 99999999999999\r\n"),
        ),
        (
            lambda record: records.compress_record(record, 1),
            lambda member: b"\0" + member[1:],
        ),
    ],
    ids=["junk", "too long", "member cut off", "checksum", "absurd length", "no magic"],
)
def test_report_mode_isolates_corrupt_records(tmp_path, pack, spoil):
    first, second, third = (
        pack(make_numbered_record(record_id)) for record_id in range(3)
    )
    (tmp_path / "crawl.warc").write_bytes(first + spoil(second) + third + third[:-500])
    rows = read_without_spark(tmp_path, on_damage="report")
    actual = [(row["record_id"], row["damage"] is not None) for row in rows]
    assert actual == [("0", False), (None, True), ("2", False), (None, True)]
    assert rows[1]["offset"] == len(first)
    has_record_id = datasource.IsNotNull(("record_id",))
    assert read_without_spark(tmp_path, has_record_id, on_damage="report") == rows[::2]
    with pytest.raises(ValueError, match=f"crawl.warc, byte {len(first)}"):
        read_without_spark(tmp_path, has_record_id)


def test_reported_digest_mismatch_keeps_all_records_in_gzip_member(spark, tmp_path):
    mismatched_record = make_numbered_record(
        0, **{"WARC-Payload-Digest": records.payload_digest(b"")}
    )
    (tmp_path / "crawl.warc.gz").write_bytes(
        gzip.compress(mismatched_record + make_numbered_record(1))
    )
    records_df = read_warc(
        spark, str(tmp_path), ["payload", "damage"], on_damage="report"
    )
    actual = records_df.selectExpr("length(payload)", "damage LIKE '%digest'").collect()
    assert actual == [(300_000, True), (300_000, None)]


def test_file_shorter_than_manifest_size_is_reported_as_truncated(tmp_path):
    (tmp_path / "crawl.warc").write_bytes(THIRD_PARTY_RECORDS[0])
    layout.add_to_manifest(
        str(tmp_path), {"crawl.warc": [len(THIRD_PARTY_RECORDS[0]) + 100]}
    )
    rows = read_without_spark(tmp_path, on_damage="report")
    assert [row["damage"] for row in rows] == [None, "the file is cut off"]


def test_recursive_read_includes_committed_and_third_party_files_but_skips_orphans(
    tmp_path,
):
    committed, orphaned, uncommitted = (
        layout.make_attempt_filename(0, gzipped=False) for _ in range(3)
    )
    layout.add_to_manifest(
        str(tmp_path / "monday"), {committed: [len(THIRD_PARTY_RECORDS[0])]}
    )
    WarcSource({"path": str(tmp_path / "tuesday")}).writer(None, overwrite=False)
    for name in (f"monday/{committed}", f"monday/{orphaned}", f"tuesday/{uncommitted}"):
        (tmp_path / name).write_bytes(THIRD_PARTY_RECORDS[0])
    (tmp_path / "monday/crawl.warc").write_bytes(THIRD_PARTY_RECORDS[2])
    for folder in (tmp_path, tmp_path / "monday"):
        assert [row["record_type"] for row in read_without_spark(folder)] == [
            "resource",
            "warcinfo",
        ]


def test_partition_has_one_byte_range_per_file(tmp_path):
    layout.add_to_manifest(
        str(tmp_path), {"a.warc": list(range(10, 151, 10)), "b.warc": [60, 90]}
    )
    path_a = f"{tmp_path}/a.warc"
    path_b = f"{tmp_path}/b.warc"
    partitions = layout.plan_partitions(
        str(tmp_path), partition_bytes=100, min_partitions=1
    )
    assert partitions == [
        [(path_a, 0, 100)],
        [(path_a, 100, 150), (path_b, 0, 60)],
        [(path_b, 60, 90)],
    ]


def test_payload_digest_mismatch_raises(tmp_path):
    record = records.format_record(
        {"WARC-Payload-Digest": records.payload_digest(b"a")}, b"b"
    )
    (tmp_path / "crawl.warc").write_bytes(record)
    with pytest.raises(ValueError, match="digest"):
        read_without_spark(tmp_path / "crawl.warc")


@pytest.mark.parametrize(
    ("body", "digested", "payload"),
    [
        (CHUNKED_BODY, b"one\r\ntwo and more", b"one\r\ntwo and more"),
        (CHUNKED_BODY, CHUNKED_BODY, b"one\r\ntwo and more"),
        (b"0\r\n\r\n", b"", b""),
        (b"already joined",) * 3,
        (CHUNKED_BODY[:20],) * 3,
    ],
    ids=[
        "digest of the payload",
        "digest of the chunks",
        "empty",
        "not chunked",
        "cut off",
    ],
)
def test_decodes_chunked_response_payload(tmp_path, body, digested, payload):
    http_header = records.format_header(
        "HTTP/1.1 200 OK", {"Transfer-Encoding": "Chunked"}
    )
    digest = records.payload_digest(digested)
    fields = {"Content-Type": "application/http", "WARC-Payload-Digest": digest}
    (tmp_path / "crawl.warc").write_bytes(
        records.format_record(fields, http_header + body)
    )
    assert [row["payload"] for row in read_without_spark(tmp_path)] == [payload]


def test_header_filters_are_pushed_down_without_leaking_into_later_queries(
    spark, tmp_path
):
    (tmp_path / "crawl.warc").write_bytes(b"".join(THIRD_PARTY_RECORDS))
    records_df = read_warc(spark, str(tmp_path), ["record_type", "target_uri"])
    filtered_df = records_df.filter(
        "record_type IN ('response', 'warcinfo') AND target_uri NOT LIKE 'ftp%'"
    )
    assert filtered_df.collect() == [("response", "http://a.example/")]
    assert "Filter (" not in corpus.get_physical_plan(filtered_df)
    assert len(records_df.collect()) == 3


def test_query_reports_every_page(spark):
    pages = [tuple(row.values()) for row in corpus.read_sample_rows("pages")]
    actual = (
        queries.archived_pages(spark, corpus.get_sample_data_dir())
        .orderBy("page_id")
        .collect()
    )
    assert actual == list(build_expected_records(pages))
