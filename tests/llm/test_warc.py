import base64
import gzip
import hashlib
import io

import pytest

from driftnet.llm.warc import archive_round_trip, read_archives, read_records, record, write_archives


def test_stored_pages_come_back(spark, odd_dir):
    pages = {r["page_id"]: (r["html"] or "").encode() for r in spark.read.parquet(f"{odd_dir}/pages.parquet").collect()}
    rows = archive_round_trip(spark, odd_dir).collect()
    assert sorted(r["page_id"] for r in rows) == sorted(pages)
    for r in rows:
        data = pages[r["page_id"]]
        assert (r["payload_bytes"], r["payload_digest"], r["intact"]) == (len(data), hashlib.sha1(data).hexdigest(), True)


def test_revisits_nulls_and_large_pages(spark, tmp_path):
    big = "a\r\n\r\nbé" * 2_500_000
    rows = [(1, "u v", big), (2, None, big), (3, "x", None), (4, "x", "s"), (5, "x", "s"), (None, "q", big), (6, "x", "y" * 1000), (7, "x", "y" * 1000)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    write_archives(pages, f"{tmp_path}/a")
    found = {r["page_id"]: r for r in read_archives(spark, f"{tmp_path}/a").collect()}
    told = {i: (r["record_type"], r["refers_to"]) for i, r in found.items()}
    assert told == {1: ("revisit", 2), 6: ("revisit", 7)} | {i: ("response", None) for i in (2, 3, 4, 5, 7, None)}
    assert found[2]["payload"] == found[None]["payload"] == big.encode() and found[1]["payload"] is None
    assert all(r["intact"] for r in found.values())
    write_archives(pages.where("false"), f"{tmp_path}/b")
    assert read_archives(spark, f"{tmp_path}/b").count() == 0


def test_damage_is_noticed():
    good = gzip.decompress(record(1, "u", b"payload", None, "2026-01-01T00:00:00Z"))
    (row,) = read_records(io.BytesIO(gzip.compress(good.replace(b"payload", b"pay1oad"))))
    assert row[6] is False
    with pytest.raises(EOFError):
        list(read_records(io.BytesIO(gzip.compress(good)[:-20])))


def crawled(kind, block, *fields):
    """A record as crawlers write them; its content is made up for the test."""
    head = ["WARC/1.0", f"WARC-Type: {kind}", "WARC-Record-ID: <urn:uuid:0f5b>", "WARC-Date: 2026-01-01T00:00:00Z", *fields, f"Content-Length: {len(block)}"]
    return gzip.compress("\r\n".join([*head, "", ""]).encode() + block + b"\r\n\r\n")


def test_archives_of_other_crawlers(spark, tmp_path):
    http = "Content-Type: application/http; msgtype=response"
    body = b"Wiki\r\n\r\npedia"
    sha1 = base64.b32encode(hashlib.sha1(body).digest()).decode()
    chunks = b"6\r\nWiki\r\n\r\n7;x=1\r\n\r\npedia\r\n0\r\n\r\n"
    records = [
        crawled("warcinfo", b"software: crawler 1.0\r\n", "Content-Type: application/warc-fields"),
        crawled("request", b"GET / HTTP/1.1\r\nHost: example.test\r\n\r\n", "Content-Type: application/http; msgtype=request", "WARC-Target-URI: http://example.test/"),
        crawled("response", b"HTTP/1.1 200 OK\r\ncontent-type:text/html\r\n\r\n" + body, http, "WARC-Target-URI: <http://example.test/>", f"WARC-Payload-Digest: sha1:{sha1}"),
        crawled("response", b"HTTP/1.1 200 OK\r\nTransfer-Encoding: chunked\r\n\r\n" + chunks, http, f"WARC-Payload-Digest: sha1:{sha1}"),
        crawled("response", b"HTTP/1.1 204 No Content\r\nContent-Length: 0\r\n\r\n", http, "WARC-Payload-Digest: md5:00"),
        crawled("response", b"HTTP/1.1 200 OK\r\nContent-Length: 99\r\n\r\ncut short", http),
        crawled("metadata", b"", "WARC-Concurrent-To: <urn:uuid:1>"),
    ]
    (tmp_path / "CC-MAIN.warc.gz").write_bytes(b"".join(records))
    rows = read_archives(spark, str(tmp_path), files="*.warc.gz").collect()
    assert [r["record_type"] for r in rows] == ["warcinfo", "request", "response", "response", "response", "response", "metadata"]
    assert [r["intact"] for r in rows] == [True] * 5 + [False, True]
    assert bytes(rows[2]["payload"]) == bytes(rows[3]["payload"]) == body and rows[3]["payload_bytes"] == len(body)
    assert rows[2]["payload_digest"] == rows[3]["payload_digest"] == hashlib.sha1(body).hexdigest()
    assert rows[2]["url"] == "http://example.test/" and {r["record_id"] for r in rows} == {"<urn:uuid:0f5b>"}
    assert {r["page_id"] for r in rows} == {None} and bytes(rows[0]["payload"]) == b"software: crawler 1.0\r\n"
