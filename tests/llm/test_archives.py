"""Web archives: exact round trips, the merged index against a plain sort, and damaged files. All pages are made up."""

from __future__ import annotations

import base64
import gzip
import hashlib
import heapq
import random
from collections import Counter
from datetime import datetime

import pytest

from snapfeed.llm import archives, queries

PAGES = [
    (1, "http://www.Example.com/b?x=1#top", "<p>One</p>"),
    (2, "https://example.com:443/a", "<p>Two\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n</p>"),
    (3, None, "<p>One</p>"),
    (4, "not a url\r\nWARC-Type: x", None),
    (5, "http://example.com/ä b", ""),
    (6, "", "日本" * 40_000),
    (1, "http://www.example.com/b?x=1", "<p>One</p>"),
    (None, "http://example.com", "<p>One</p>"),
    (None, "http://example.com", "no other has this"),
]
SCHEMA = "page_id long, url string, html string"


def plain_captures(pages: list[tuple]) -> Counter:
    """(id, bytes, digest, kind, refers to) of every page."""
    first: dict[str, int] = {}
    for i, _, html in pages:
        if i is not None:
            first[html or ""] = min(i, first.get(html or "", i))
    rows = []
    for i, _, html in pages:
        payload, origin = (html or "").encode(), first.get(html or "", i)
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        rows.append((i, len(payload), digest, *(("response", None) if i == origin else ("revisit", origin))))
    return Counter(rows)


def test_pages_come_back_from_archives(spark, scratch_dir):
    path = f"{scratch_dir}/warc"
    pages = spark.createDataFrame([(*p, "x") for p in PAGES], f"{SCHEMA}, hash string").repartition(3)
    archives.write_archives(pages, path)
    read = archives.read_archives(spark, path).collect()
    number = lambda x: None if x is None else int(x)
    assert Counter((number(r.id), r.payload_bytes, r.payload_digest, r.record_type, number(r.refers_to)) for r in read) == plain_captures(PAGES)
    originals = {(i, html or "") for i, _, html in PAGES}
    assert all((number(r.id), bytes(r.payload).decode()) in originals for r in read if r.record_type == "response")
    assert {r.url for r in read} == {
        "http://www.Example.com/b?x=1#top", "https://example.com:443/a", None, "not%20a%20url%0D%0AWARC-Type:%20x",
        "http://example.com/ä%20b", "", "http://www.example.com/b?x=1", "http://example.com",
    }


def test_history_is_in_global_order(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(archives, "SAMPLED", 3)
    monkeypatch.setattr(archives, "SAMPLES_EACH", 4)
    rnd = random.Random(8)
    # A third of all captures are of one page.
    urls = [rnd.choice(["http://hot.example.com/", f"http://h{rnd.randrange(40)}.example.com/p{rnd.randrange(9)}"][: rnd.choice([1, 2, 2])]) for _ in range(400)]
    rows = [(i, url, f"page {i % 350}", datetime(2024, 1, 1 + rnd.randrange(28), rnd.randrange(24))) for i, url in enumerate(urls)]
    pages = spark.createDataFrame(rows, f"{SCHEMA}, seen timestamp").repartition(5)
    archives.write_archives(pages, f"{scratch_dir}/warc", date_col="seen")
    got = sorted(archives.capture_history(spark, f"{scratch_dir}/warc").collect(), key=lambda r: r.number)
    assert [r.number for r in got] == list(range(400))
    wanted = sorted((archives.url_key(u).encode(), f"{t:%Y-%m-%dT%H:%M:%SZ}", str(i)) for i, u, _, t in rows)
    assert [(r.url_key.encode(), r.date, r.id) for r in got] == wanted


def test_merged_runs():
    rnd = random.Random(9)
    for k in (0, 1, 2, 3, 8, 13):
        runs = [sorted(str(rnd.randrange(50)).encode() for _ in range(rnd.randrange(30))) for _ in range(k)]
        assert list(archives.merge_runs(runs)) == list(heapq.merge(*runs))


def test_url_keys():
    keys = {
        "HTTP://www.Example.com:80/A?b=C#d": "com,example,www)/A?b=C", "https://example.com?q": "com,example)?q",
        "http://example.com": "com,example)/", "http://example.com:8080/": "com:8080,example)/", "a b": "a%20b", None: "",
    }
    assert {url: archives.url_key(url) for url in keys} == keys


def test_foreign_and_damaged_archives():
    payload, digest = b"<p>x</p>", base64.b32encode(hashlib.sha1(b"<p>x</p>").digest())
    block = b"HTTP/1.1 200 OK\r\n\r\n" + payload
    record = lambda kind, digest: (
        b"WARC/1.0\r\nWARC-Type: " + kind + b"\r\nWARC-Record-ID: <urn:uuid:1>\r\nWARC-Payload-Digest: sha1:" + digest
        + b"\r\nContent-Length: %d\r\n\r\n" % len(block) + block + b"\r\n\r\n"
    )
    whole = gzip.compress(record(b"warcinfo", b"-")) + gzip.compress(record(b"response", digest))
    assert [(r["payload"], r["record_type"]) for r in archives.records(whole)] == [(payload, "response")]
    for damaged in (record(b"response", digest)[:-20], record(b"response", b"A" * 32), b"text"):
        with pytest.raises(ValueError):
            list(archives.records(damaged))


def test_archives_of_nothing(spark, scratch_dir):
    archives.write_archives(spark.createDataFrame([], SCHEMA), f"{scratch_dir}/warc")
    assert archives.capture_history(spark, f"{scratch_dir}/warc").count() == 0


def test_query_on_odd_rows(spark, data_root):
    folder = f"{data_root}/odd"
    pages = [tuple(r) for r in spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url", "html").collect()]
    assert Counter(tuple(r)[:5] for r in queries.archived_pages(spark, folder).collect()) == plain_captures(pages)
