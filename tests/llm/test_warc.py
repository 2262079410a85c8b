"""Test WARC archives of synthetic pages, read back via the library and as raw gzip members."""

import zlib
from hashlib import sha256

import pytest
from pyspark.errors import PythonException

from changeloom.llm.warc import read_archives, resolve_revisits, write_archives
from tests.llm.support import index_by_id, make_dirty_df

SCHEMA = "page_id long, url string, html string"
# Synthetic payload that mimics a record terminator followed by a new WARC header.
FAKE_HEADER_PAYLOAD = "é\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\x00" * 5


def generate_pages() -> list[tuple]:
    payloads = (
        [FAKE_HEADER_PAYLOAD, "é" * 50, "x" * 99, "", None] * 3
        + ["hot " * 50] * 60
        + ["y" * 2**24]
    )
    urls = [
        "http://example.org/é",
        None,
        "",
        "http://example.org/a b\r\nWARC-Type: made-up",
    ]
    return [(500 - i, urls[i % 4], payload) for i, payload in enumerate(payloads)]


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    archive_dir = tmp_path_factory.mktemp("warc") / "archive"
    write_archives(
        make_dirty_df(spark, generate_pages(), SCHEMA),
        str(archive_dir),
        records_per_file=20,
    )
    return archive_dir


def test_revisits_resolve_to_first_page_with_same_payload(spark, archive):
    first_id_by_payload, expected = {}, {}
    for page_id, _, page_html in sorted(generate_pages()):
        payload = (page_html or "").encode()
        is_revisit = (
            first_id_by_payload.setdefault(payload, page_id) != page_id
            and len(payload) >= 100
        )
        expected[page_id] = {
            "payload_bytes": len(payload),
            "payload_digest": sha256(payload).hexdigest(),
            "record_type": "revisit" if is_revisit else "response",
            "refers_to": first_id_by_payload[payload] if is_revisit else None,
        }
    index_df = resolve_revisits(read_archives(spark, str(archive)))
    assert index_by_id(index_df.drop("url"), "page_id") == expected


def test_only_response_records_store_payloads(spark, archive):
    records = index_by_id(read_archives(spark, str(archive)), "page_id")
    for page_id, _, page_html in generate_pages():
        is_response = records[page_id]["record_type"] == "response"
        assert records[page_id]["payload"] == (
            (page_html or "").encode() if is_response else b""
        )
    assert len({record["record_id"] for record in records.values()}) == len(records)
    assert {record["url"] for record in records.values()} == {
        "http://example.org/é",
        "about:blank",
        "http://example.org/a%20b%20%20WARC-Type:%20made-up",
    }


def test_each_record_is_a_gzip_member(archive):
    members = []
    for file in archive.glob("*.warc.gz"):
        remaining = file.read_bytes()
        while remaining:
            decompressor = zlib.decompressobj(wbits=31)
            members.append(decompressor.decompress(remaining))
            assert decompressor.eof
            remaining = decompressor.unused_data
    assert [member[:10] for member in members if member] == [b"WARC/1.1\r\n"] * len(
        generate_pages()
    )
    assert list(archive.parent.iterdir()) == [archive]


def test_revisit_without_matching_response_is_unresolved(spark, archive):
    revisits_df = read_archives(spark, str(archive)).filter("record_type = 'revisit'")
    index = index_by_id(resolve_revisits(revisits_df), "page_id")
    assert {(row["refers_to"], row["payload_bytes"]) for row in index.values()} == {
        (None, None)
    }


def test_existing_directory_is_not_overwritten(spark, archive):
    files_before = sorted(archive.iterdir())
    with pytest.raises(FileExistsError):
        write_archives(make_dirty_df(spark, [], SCHEMA), str(archive))
    assert sorted(archive.iterdir()) == files_before


def test_truncated_file_raises_error(spark, tmp_path):
    # Synthetic record whose payload is shorter than its declared Content-Length.
    (tmp_path / "cut.warc").write_bytes(b"WARC/1.1\r\nContent-Length: 50\r\n\r\nshort")
    with pytest.raises(PythonException, match="declared length"):
        read_archives(spark, str(tmp_path)).collect()


def test_empty_input_writes_empty_archive(spark, tmp_path):
    write_archives(make_dirty_df(spark, [], SCHEMA), str(tmp_path / "none"))
    assert resolve_revisits(read_archives(spark, str(tmp_path / "none"))).isEmpty()
