"""Tests for web archive packages. All pages and archives, including the corrupt ones, are synthetic."""

import base64
import gzip
import hashlib
import io
import json
import random
import zipfile
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.errors import PythonException

from flowlens.llm import archives
from flowlens.llm.archives import (
    find_packages,
    locate_records,
    read_records,
    summarize_captures,
    write_packages,
)
from flowlens.llm.jobs import archived_pages
from flowlens.llm.warc import parse_record
from flowlens.llm.zips import list_members, read_member
from flowlens.plans.statements import get_job_sql
from flowlens.storage.direct import DirectAccessError
from flowlens.storage.scratch import Workspace
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    add_clashing_columns,
    generate_text,
    run_corpus_sql,
    load_sample_rows,
    write_tables,
)
from tests.support import assert_same_table, collect_tuples

PAGE_SCHEMA = "page_id long, url string, html string"
WARC_RECORD = (
    b"WARC/1.0\r\nWARC-Type: resource\r\nWARC-Target-URI: http://example.org/\r\n"
    b"Content-Type: text/plain\r\nContent-Length: 5\r\n\r\nhello\r\n\r\n"
)


def make_zip(members: dict[str, tuple[bytes, int]], comment: bytes = b"") -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as package:
        package.comment = comment
        for name, (content, compression) in members.items():
            package.writestr(name, content, compression)
    return buffer.getvalue()


def make_index_line(filename: str, offset: int, length: int) -> bytes:
    entry = json.dumps({"filename": filename, "offset": str(offset), "length": length})
    return f"org,example)/ 20240101 {entry}\n".encode()


def test_archived_pages_matches_reference_sql(spark, tmp_path):
    rows = [tuple(row.values()) for row in load_sample_rows("pages")]
    rows += [
        (1000 + index, None, html)
        for index, html in enumerate([*EDGE_CASE_TEXTS, *["<p>hot</p>"] * 150])
    ]
    source = write_tables(
        tmp_path, pages=add_clashing_columns(spark.createDataFrame(rows, PAGE_SCHEMA))
    )
    assert_same_table(
        archived_pages(spark, source).toArrow(),
        run_corpus_sql(source, get_job_sql(archived_pages)),
    )


def test_payloads_round_trip_through_packages_readable_by_standard_tools(
    spark, tmp_path
):
    htmls = [
        WARC_RECORD.decode(),
        "\r\n\r\n",
        "PK\x05\x06",
        generate_text(1, 600_000),
        *(generate_text(seed, 200) for seed in range(2, 40)),
    ]
    rows = [
        (page_id, f"http://example.org/é {page_id}\r\nWARC-Type: revisit", html)
        for page_id, html in enumerate(htmls)
    ]
    folder = tmp_path / "with space"
    packages = write_packages(
        spark.createDataFrame(rows, PAGE_SCHEMA), str(folder), package_bytes=4000
    )
    expected = [
        (page_id, "response", html.encode()) for page_id, html in enumerate(htmls)
    ]
    for listing in (packages.union(packages), find_packages(spark, str(folder))):
        assert (
            collect_tuples(
                read_records(locate_records(listing)),
                "page_id",
                "record_type",
                "payload",
            )
            == expected
        )

    assert packages.count() == len(list(folder.glob("*.wacz"))) > 4
    for path in folder.glob("*.wacz"):
        with zipfile.ZipFile(path) as package:
            assert gzip.decompress(package.read("archive/data.warc.gz")).startswith(
                b"WARC/1.1\r\n"
            )
            for resource in json.loads(package.read("datapackage.json"))["resources"]:
                assert (
                    resource["hash"]
                    == f"sha256:{hashlib.sha256(package.read(resource['path'])).hexdigest()}"
                )


def test_handles_duplicate_rows_null_ids_and_empty_input(spark, tmp_path):
    pages = spark.createDataFrame(
        [(2, "u", "a"), (1, "v", "a")] * 2 + [(None, None, "a")], PAGE_SCHEMA
    )
    captures = summarize_captures(
        read_records(locate_records(write_packages(pages, str(tmp_path))))
    )
    assert collect_tuples(
        captures, "page_id", "record_type", "refers_to", "payload_bytes"
    ) == [
        (None, "revisit", 2, 1),
        *[(1, "revisit", 2, 1)] * 2,
        *[(2, "response", None, 1)] * 2,
    ]
    assert (
        archived_pages(spark, write_tables(tmp_path, pages=pages.limit(0))).collect()
        == []
    )


@pytest.mark.parametrize("limit", [zipfile.ZIP64_LIMIT, 100], ids=["ZIP", "ZIP64"])
def test_lists_members_from_zip_and_zip64_central_directories(monkeypatch, limit):
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", limit)
    members = {
        "a": (b"x" * 500, 0),
        "dir/é": (b"y" * 3_000_000, zipfile.ZIP_DEFLATED),
        "b": (b"z", 0),
        "c": (b"", 0),
    }
    data = make_zip(members, comment=b"PK\x05\x06" + b"\x00" * 30)
    assert (b"PK\x06\x06" in data) == (limit == 100)
    file = pa.BufferReader(data)
    actual = {
        member.name: (b"".join(read_member(file, member)), member.method)
        for member in list_members(file)
    }
    assert actual == members
    assert list_members(pa.BufferReader(make_zip({}))) == []
    for corrupt_data in (b"", data[:-60], data.replace(b"PK\x01\x02", b"PK\x01\x03")):
        with pytest.raises(ValueError, match="ZIP file"):
            list_members(pa.BufferReader(corrupt_data))


def test_reads_third_party_package_with_multiple_members_and_compressed_indexes(
    spark, tmp_path: Path
):
    compressed_record = gzip.compress(WARC_RECORD)
    index_lines = [
        b'!meta 0 {"format": "cdxj"}\n',
        *(
            make_index_line("a.warc", offset, len(WARC_RECORD))
            for offset in (0, len(WARC_RECORD))
        ),
    ]
    members = {
        "pages/pages.jsonl": (b"{}", zipfile.ZIP_DEFLATED),
        "archive/a.warc": (WARC_RECORD * 2, 0),
        "archive/b.warc.gz": (compressed_record, 0),
        "indexes/a.cdx.gz": (b"".join(map(gzip.compress, index_lines)), 0),
        "indexes/b.cdxj": (
            make_index_line("b.warc.gz", 0, len(compressed_record)).strip(),
            zipfile.ZIP_DEFLATED,
        ),
    }
    (tmp_path / "foreign.zip").write_bytes(make_zip(members))
    records = read_records(locate_records(find_packages(spark, str(tmp_path))))
    assert (
        collect_tuples(records, "record_type", "url", "payload")
        == [("resource", "http://example.org/", b"hello")] * 3
    )


def test_scans_unindexed_warc_files(spark, tmp_path):
    payloads = [
        b"",
        WARC_RECORD,
        random.Random(1).randbytes(1_500_000),
        *(generate_text(seed, 99).encode() for seed in range(300)),
    ]
    records = [
        WARC_RECORD.replace(
            b"5\r\n\r\nhello", b"%d\r\n\r\n%b" % (len(payload), payload)
        )
        for payload in payloads
    ]
    partly_indexed = {
        "archive/a.warc": (WARC_RECORD, 0),
        "archive/b.warc.gz": (b"".join(map(gzip.compress, records)), 0),
        "indexes/a.cdxj": (make_index_line("a.warc", 0, len(WARC_RECORD)), 0),
    }
    unindexed = {
        "crawl/c.warc": (b"".join(records), 0),
        "empty.warc.gz": (b"", 0),
        "crawl/._c.warc": (b"attributes", 8),
    }
    (tmp_path / "partly_indexed.wacz").write_bytes(make_zip(partly_indexed))
    (tmp_path / "bare.zip").write_bytes(make_zip(unindexed))
    actual = (
        read_records(locate_records(find_packages(spark, str(tmp_path))))
        .toArrow()["payload"]
        .to_pylist()
    )
    assert sorted(actual) == sorted([b"hello", *payloads, *payloads])


@pytest.mark.parametrize(
    ("members", "reason"),
    [
        ({"a.warc": (WARC_RECORD + WARC_RECORD[:-7], 0)}, "cut off"),
        (
            {"indexes/a.cdxj": (make_index_line("a.warc", 0, 9), 0)},
            "which the package lacks",
        ),
        ({"a.warc": (WARC_RECORD, 8)}, "not stored as it is"),
        ({"a.warc.gz": (gzip.compress(WARC_RECORD)[:-3], 0)}, "cut off"),
        (
            {"a.warc.gz": (gzip.compress(WARC_RECORD * 2), 0)},
            "not compressed one by one",
        ),
        (
            {
                "archive/a.warc": (WARC_RECORD, 8),
                "indexes/a.cdxj": (make_index_line("a.warc", 0, 9), 0),
            },
            "not stored as it is",
        ),
    ],
)
def test_error_names_package_that_cannot_be_range_read(
    spark, tmp_path, members, reason
):
    (tmp_path / "bad.wacz").write_bytes(make_zip(members))
    with pytest.raises(PythonException, match=f"bad.wacz.*{reason}"):
        locate_records(find_packages(spark, str(tmp_path))).collect()


def test_rejects_corrupt_record():
    digest = base64.b32encode(hashlib.sha1(b"hello").digest())
    record_with_digest = WARC_RECORD.replace(
        b"Content-Type", b"WARC-Payload-Digest: sha1:" + digest + b"\r\nContent-Type"
    )
    assert parse_record(record_with_digest)["payload_digest"] == digest.decode()
    with pytest.raises(ValueError, match="digest"):
        parse_record(record_with_digest.replace(b"hello", b"jello"))
    with pytest.raises(ValueError, match="no whole WARC record"):
        parse_record(WARC_RECORD[:-7])


@pytest.mark.parametrize(
    "is_broadcast", [True, False], ids=["few repeated payloads", "many"]
)
def test_captures_match_brute_force_deduplication(
    spark, tmp_path, monkeypatch, is_broadcast
):
    plans, original_store = [], Workspace.store

    def record_plan_and_store(workspace: Workspace, df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return original_store(workspace, df)

    monkeypatch.setattr(Workspace, "store", record_plan_and_store)
    monkeypatch.setattr(archives, "MAX_BROADCAST_BYTES", 10**6 if is_broadcast else 100)
    rng = random.Random(5)
    htmls = [
        *EDGE_CASE_TEXTS,
        *(generate_text(seed, 30) for seed in range(80)),
        *["<p>hot</p>"] * 40,
    ]
    rows = [
        (page_id, f"http://example.org/{page_id}", rng.choice(htmls))
        for page_id in range(-50, 150)
    ]
    expected = []
    for page_id, _, html in rows:
        payload = (html or "").encode()
        canonical_id = max(
            other_id
            for other_id, _, other_html in rows
            if (other_html or "") == (html or "")
        )
        capture = (
            ("response", None) if page_id == canonical_id else ("revisit", canonical_id)
        )
        expected.append(
            (
                page_id,
                len(payload),
                base64.b32encode(hashlib.sha1(payload).digest()).decode(),
                *capture,
            )
        )

    assert (
        collect_tuples(
            archived_pages(
                spark,
                write_tables(tmp_path, pages=spark.createDataFrame(rows, PAGE_SCHEMA)),
            )
        )
        == expected
    )
    (write_plan,) = (plan for plan in plans if "MapInArrow" in plan)
    assert ("Exchange hashpartitioning" not in write_plan) == is_broadcast


def test_writes_and_finds_packages_through_viewfs_mount(spark, tmp_path, configure):
    configure({"fs.viewfs.mounttable.crawls.link./packages": tmp_path.as_uri()})
    folder = "viewfs://crawls/packages/new"
    written_packages = write_packages(
        spark.createDataFrame([(1, "u", "a"), (2, "v", "b")], PAGE_SCHEMA), folder
    )
    for packages in (written_packages, find_packages(spark, folder)):
        assert collect_tuples(
            read_records(locate_records(packages)), "page_id", "payload"
        ) == [(1, b"a"), (2, b"b")]


def test_write_fails_fast_when_executors_cannot_access_folder(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        "flowlens.storage.files.Folder.target_uri",
        lambda folder: "unknown://host/packages",
    )
    pages = spark.range(1).selectExpr(
        "id AS page_id", "'u' AS url", "string(raise_error('read')) AS html"
    )
    with pytest.raises(DirectAccessError):
        write_packages(pages, str(tmp_path))


def test_executor_storage_uses_per_bucket_s3_settings(spark, configure):
    # The credentials and bucket names are dummy values.
    settings = {"access.key": "a", "secret.key": "b", "endpoint.region": "eu-west-1"}
    configure({f"fs.s3a.{key}": value for key, value in settings.items()})
    configure({"fs.s3a.bucket.far.away.endpoint.region": "ap-south-1"})
    storage = archives._get_storage(spark.range(1))
    resolved = [
        storage.resolve(uri)
        for uri in ("s3a://near/a%20b.wacz", "s3://far.away/c.wacz")
    ]
    assert [(filesystem.region, path) for filesystem, path in resolved] == [
        ("eu-west-1", "near/a b.wacz"),
        ("ap-south-1", "far.away/c.wacz"),
    ]
