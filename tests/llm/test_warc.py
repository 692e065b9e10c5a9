import base64
import gzip
import hashlib
import re
from pathlib import Path

import pytest
from pyspark.sql.functions import coalesce

from lendhall.llm import jobs
from lendhall.llm.statements import ARCHIVED_PAGES_SQL
from lendhall.llm.warc import resolve_revisits, read_archive, write_archive
from lendhall.sources.filesystem import HadoopPath
from tests.llm.support import make_pages_df, make_prose, query_duckdb
from tests.support import assert_same_rows, sample_data_path, collect_tuples

SHARED_TEXT = "é" * 500
# These pages are synthetic test data; some deliberately contain WARC syntax.
EDGE_CASE_PAGES = [
    (-5, "http://a.example/", SHARED_TEXT),
    (1, "http://b.example/", SHARED_TEXT),
    (2**40, None, SHARED_TEXT),
    (2, "http://c.example/", "x" * 999),
    (3, "http://c.example/", "x" * 999),
    (4, None, None),
    (5, "", ""),
    (
        6,
        "http://d.example/\r\nWARC-Type: revisit",
        "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n",
    ),
    (7, "http://long.example/", make_prose(7, 400_000)),
]
MANY_PAGES = [
    (n, f"http://site.example/{n}", make_prose(n % 150, 200)) for n in range(200)
]


def read_warc_files(archive_dir: Path) -> dict[str, bytes]:
    return {
        path.name: path.read_bytes() for path in sorted(archive_dir.glob("*.warc.gz"))
    }


def test_edge_case_pages_round_trip(spark, tmp_path):
    archive_dir = str(tmp_path / "an archive")
    write_archive(
        make_pages_df(
            spark, [*EDGE_CASE_PAGES, EDGE_CASE_PAGES[0], (None, "http://x/", "no id")]
        ),
        archive_dir,
    )
    records_df = read_archive(spark, archive_dir)

    restored_df = resolve_revisits(records_df, "payload", "original").select(
        "page_id", coalesce("payload", "original"), "payload_bytes", "payload_digest"
    )
    payloads = {page_id: (html or "").encode() for page_id, _, html in EDGE_CASE_PAGES}
    expected = [
        (n, p, len(p), hashlib.sha1(p).hexdigest()) for n, p in payloads.items()
    ]
    assert_same_rows(restored_df, expected)

    revisits_df = resolve_revisits(records_df, "page_id", "refers_to").filter(
        "record_type = 'revisit'"
    )
    assert sorted(collect_tuples(revisits_df, "page_id", "refers_to")) == [
        (-5, 2**40),
        (1, 2**40),
    ]
    urls = dict(collect_tuples(records_df, "page_id", "url"))
    assert (urls[1], urls[4], urls[5]) == ("http://b.example/", None, None)
    assert urls[6] == "http://d.example/%0D%0AWARC-Type:%20revisit"


def test_files_are_sorted_rolled_by_size_and_listed_in_manifest(spark, tmp_path):
    manifest_df = write_archive(
        make_pages_df(spark, MANY_PAGES), str(tmp_path), file_bytes=9000, shards=4
    )
    entries = sorted(manifest_df.collect())
    files = read_warc_files(tmp_path)
    assert [entry.file for entry in entries] == list(files)
    assert {entry.file[:10] for entry in entries} == {
        f"part-0000{shard}" for shard in range(4)
    }
    assert len(entries) > 12 and not list(tmp_path.glob("*.open"))
    for entry in entries:
        assert entry.bytes == len(files[entry.file]) <= 9000
        assert entry.sha256 == hashlib.sha256(files[entry.file]).hexdigest()
    content = gzip.decompress(b"".join(files.values()))
    assert list(map(int, re.findall(rb"WARC-Page-ID: (\d+)", content))) == list(
        range(200)
    )


def test_records_conform_to_warc_spec(spark, tmp_path):
    write_archive(
        make_pages_df(spark, EDGE_CASE_PAGES[:2]),
        str(tmp_path),
        date="2025-01-02T03:04:05Z",
    )
    remaining = gzip.decompress(b"".join(read_warc_files(tmp_path).values()))
    headers = []
    while remaining:
        raw_header, remaining = remaining.split(b"\r\n\r\n", 1)
        version, *lines = raw_header.decode().split("\r\n")
        fields = dict(line.split(": ", 1) for line in lines)
        block = remaining[: int(fields["Content-Length"])]
        remaining = remaining[int(fields["Content-Length"]) :]
        digest = base64.b32encode(hashlib.sha1(block).digest()).decode()
        assert (version, fields["WARC-Date"]) == ("WARC/1.1", "2025-01-02T03:04:05Z")
        assert fields["WARC-Block-Digest"] == f"sha1:{digest}" and remaining.startswith(
            b"\r\n\r\n"
        )
        remaining = remaining[4:]
        headers.append(fields)
    _, revisit, response = headers
    assert [fields["WARC-Type"] for fields in headers] == [
        "warcinfo",
        "revisit",
        "response",
    ]
    assert revisit["WARC-Refers-To"] == response["WARC-Record-ID"]
    assert revisit["WARC-Refers-To-Target-URI"] == response["WARC-Target-URI"]
    assert revisit["WARC-Payload-Digest"] == response["WARC-Payload-Digest"]


def test_output_bytes_are_independent_of_partitioning(spark, tmp_path, configure):
    write_archive(
        make_pages_df(spark, MANY_PAGES),
        str(tmp_path / "a"),
        file_bytes=20_000,
        shards=3,
    )
    configure(
        {"spark.sql.shuffle.partitions": "7", "spark.sql.adaptive.enabled": "false"}
    )
    shuffled_df = make_pages_df(spark, reversed(MANY_PAGES)).repartition(5)
    write_archive(shuffled_df, str(tmp_path / "b"), file_bytes=20_000, shards=3)
    assert read_warc_files(tmp_path / "a") == read_warc_files(tmp_path / "b")


def test_archive_is_committed_only_when_manifest_exists(spark, tmp_path, monkeypatch):
    def fail_rename(*_) -> None:
        raise OSError("stopped on purpose")

    pages_df = make_pages_df(spark, MANY_PAGES)
    archive_dir = str(tmp_path)
    with monkeypatch.context() as patch, pytest.raises(OSError, match="on purpose"):
        patch.setattr(HadoopPath, "rename", fail_rename)
        write_archive(pages_df, archive_dir, shards=2)
    with pytest.raises(FileNotFoundError):
        read_archive(spark, archive_dir)

    uncommitted_files = read_warc_files(tmp_path)
    write_archive(pages_df, archive_dir, shards=2)
    assert (
        read_warc_files(tmp_path) == uncommitted_files
        and read_archive(spark, archive_dir).count() == 200
    )
    with pytest.raises(FileExistsError):
        write_archive(pages_df, archive_dir)


@pytest.mark.parametrize(
    "damage", [lambda data: data[:-9], lambda data: data[:900] + data[901:]]
)
def test_corrupt_file_raises_on_read(spark, tmp_path, damage):
    write_archive(make_pages_df(spark, MANY_PAGES[:3]), str(tmp_path))
    [(name, content)] = read_warc_files(tmp_path).items()
    (tmp_path / name).write_bytes(damage(content))
    with pytest.raises(Exception, match="cut short|damaged"):
        read_archive(spark, str(tmp_path)).collect()


def test_empty_input_writes_empty_archive(spark, tmp_path):
    assert write_archive(make_pages_df(spark, []), str(tmp_path)).isEmpty()
    assert read_archive(spark, str(tmp_path)).isEmpty()


def test_job_matches_reference_sql(spark):
    data_dir = sample_data_path("sf0.01")
    assert_same_rows(
        jobs.warc_archive(spark, data_dir), query_duckdb(data_dir, ARCHIVED_PAGES_SQL)
    )
