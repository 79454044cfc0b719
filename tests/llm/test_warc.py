"""Round-trip tests for WARC archives. The pages and corrupt archives are synthetic."""

import gzip
import hashlib
import io
import tracemalloc
import zlib
from collections import Counter
from pathlib import Path

import pytest

from tellermart.llm.warc import (
    find_archives,
    get_page_records,
    read_chunks,
    write_archives,
)
from tellermart.llm.warc_format import read_records, write_record
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    generate_text,
    with_conflicting_columns,
)

FOREIGN_ARCHIVE = (
    b"WARC/1.0\r\nwarc-type: warcinfo\r\nWARC-Record-ID: <urn:a>\r\nNote: folded\r\n over lines\r\n"
    b"Content-Length: 5\r\n\r\nhello\r\n\r\n"
    b"WARC/1.0\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:b>\r\nWARC-Payload-Digest: sha1:X\r\n"
    b"Content-Type: application/http\r\nContent-Length: 23\r\n\r\n"
    b"HTTP/1.0 200 OK\r\n\r\nbody\r\n\r\n"
)


def pages(spark, rows):
    return spark.createDataFrame(rows, "page_id long, url string, html string")


def digest(payload):
    return hashlib.sha256(payload).hexdigest()


def write_and_read_chunks(spark, path, content):
    path.write_bytes(content)
    return read_chunks(find_archives(spark, str(path.parent))).collect()


def test_payloads_round_trip_in_chunks_with_running_digests(spark, store):
    embedded_header = "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n"
    html_bodies = [
        *EDGE_CASE_TEXTS,
        embedded_header,
        "é" * 1_000,
        generate_text(1, 60_000),
    ]
    rows = [
        (n, f"http://example.org/ü {n}\r\nWARC-Type: x", html)
        for n, html in enumerate(html_bodies)
    ]
    pages_df = with_conflicting_columns(pages(spark, rows)).coalesce(1)
    archives_df = write_archives(pages_df, store, archive_bytes=1_000)
    chunks = read_chunks(archives_df, chunk_bytes=1_000).orderBy("chunk_no").collect()

    payloads, restored = {}, {}
    for chunk in chunks:
        assert len(payloads.setdefault(chunk.record_id, b"")) == chunk.offset
        payloads[chunk.record_id] += chunk.data
        assert len(chunk.data) <= 1_000 and chunk.record_type == "response"
        assert chunk.digest_so_far == digest(payloads[chunk.record_id])
        if chunk.is_last:
            restored[int(chunk.fields["page-id"])] = payloads[chunk.record_id].decode()
    assert restored == {page_id: html or "" for page_id, html in enumerate(html_bodies)}
    assert archives_df.count() > 2


def test_duplicate_payloads_of_100_bytes_become_revisits_of_smallest_page_id(
    spark, store
):
    at_threshold = "é" * 50
    below_threshold = "x" * 99
    rows = [(page_id, None, at_threshold) for page_id in (9, 3, 5)] + [
        (1, "", below_threshold),
        (2, "", below_threshold),
    ]
    archives_df = write_archives(pages(spark, rows), store)
    records = collect_by_id(get_page_records(read_chunks(archives_df)), "page_id")
    assert [records[page_id].refers_to for page_id in sorted(records)] == [
        None,
        None,
        None,
        3,
        3,
    ]
    revisit = records[9]
    assert (revisit.record_type, revisit.payload_bytes) == ("revisit", 100)
    assert (revisit.payload_digest, revisit.url) == (
        digest(at_threshold.encode()),
        "about:blank",
    )

    members = []
    remaining = b"".join(map(Path.read_bytes, Path(store.location).rglob("*.warc.gz")))
    while remaining:
        decompressor = zlib.decompressobj(wbits=31)
        members.append(decompressor.decompress(remaining))
        remaining = decompressor.unused_data
    assert [member[:10] + member[-4:] for member in members] == [
        b"WARC/1.1\r\n\r\n\r\n"
    ] * 5
    assert sum(at_threshold.encode() in member for member in members) == 1


def test_handles_duplicate_rows_null_ids_and_empty_input(spark, store):
    rows = [(page_id, "u", "x" * 200) for page_id in (1, 1, 2, 2, None)]
    records = get_page_records(
        read_chunks(write_archives(pages(spark, rows), store))
    ).collect()
    actual = Counter((row.page_id, row.refers_to) for row in records)
    assert actual == {(1, None): 2, (2, 1): 2, (None, None): 1}
    assert (
        get_page_records(read_chunks(write_archives(pages(spark, []), store))).count()
        == 0
    )


def test_reads_third_party_archives(spark, tmp_path):
    chunks = write_and_read_chunks(spark, tmp_path / "plain file.warc", FOREIGN_ARCHIVE)
    actual = [(chunk.record_type, chunk.data) for chunk in chunks]
    assert actual == [("warcinfo", b"hello"), ("response", b"body")]
    assert chunks[0].fields["note"] == "folded over lines"


@pytest.mark.parametrize(
    ("content", "message"),
    [
        (FOREIGN_ARCHIVE[:-6], "ends inside a record"),
        (FOREIGN_ARCHIVE.replace(b"sha1:X", b"sha256:" + b"0" * 64), "is damaged"),
        (FOREIGN_ARCHIVE.replace(b"Length: 5", b"Length: -5"), "no valid length"),
        (b"<html>", "expected a WARC record"),
    ],
)
def test_corrupt_archives_fail_the_job(spark, tmp_path, content, message):
    with pytest.raises(Exception, match=message):
        write_and_read_chunks(spark, tmp_path / "damaged.warc", content)


def test_large_record_round_trips_with_bounded_memory():
    one_mib_chunk = bytes(1 << 20)
    archive = io.BytesIO()
    tracemalloc.start()
    write_record(
        archive,
        {"Content-Length": 200 << 20},
        (one_mib_chunk for _ in range(200)),
        level=1,
    )
    archive.seek(0)
    records = read_records(gzip.GzipFile(fileobj=archive), 1 << 16)
    sizes = [sum(map(len, chunks)) for _, _, chunks in records]
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert sizes == [200 << 20] and peak_bytes < 5 << 20
