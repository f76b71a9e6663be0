"""Shards, URL rules and web archives."""

from __future__ import annotations

import base64
import gzip
import hashlib
import os
from collections import Counter

from feedtables.llm import shards, url_rules, web_archives
from tests.llm.texts import corpus, frame


def test_only_full_shards_split(spark):
    rows = [*corpus(8), (900, "long " * 2000)]
    got = shards.assign_shards(frame(spark, rows), limit=3000).collect()
    assert len(got) == len(rows)
    held, members = Counter(), Counter(r["shard"] for r in got)
    for r in got:
        assert r["n_bytes"] == len((r["text"] or "").encode())
        held[r["shard"]] += r["n_bytes"]
    assert all(held[r["shard"]] == r["shard_bytes"] for r in got)
    assert all(size <= 3000 or members[shard] == 1 for shard, size in held.items())
    for shard in held:  # whatever was split had been too large, and no shard lies in another
        assert sum(size for other, size in held.items() if other.startswith(shard[:-1])) > 3000
        assert not any(other != shard and other.startswith(shard) for other in held)
    assert {r["shard"] for r in shards.assign_shards(frame(spark, rows)).collect()} == {""}
    assert shards.assign_shards(frame(spark, rows).limit(0)).collect() == []


def test_equal_rows_are_spread_over_shards(spark, scratch):
    """Rows equal in every column, more than a shard holds, beside empty ones and a column that can't be hashed."""
    rows = [(1, "x" * 1000, {"a": 1})] * 100 + [(2, "", None)] * 50 + [(3, None, {}), (4, "y" * 5000, None), (5, "z" * 10, {"b": None})]
    documents = spark.createDataFrame(rows, "doc_id bigint, text string, hash map<string,int>")
    got = shards.assign_shards(documents, limit=3000).collect()
    held = Counter()
    for r in got:
        held[r["shard"]] += r["n_bytes"]
    assert len(got) == len(rows) and all(held[r["shard"]] == r["shard_bytes"] for r in got)
    long_ = {r["shard"] for r in got if r["n_bytes"] > 3000}
    assert len(long_) == 1 and all(size <= 3000 for shard, size in held.items() if shard not in long_)
    assert Counter((r["doc_id"], r["text"]) for r in got) == Counter((i, t) for i, t, _ in rows)
    shards.write_shards(documents, f"{scratch}/shards", limit=3000)
    stored = spark.read.parquet(f"{scratch}/shards")
    assert Counter(tuple(r) for r in stored.select("doc_id", "text").collect()) == Counter((i, t) for i, t, _ in rows)


def test_longest_site_rule_wins(spark):
    expected = {
        "http://A.Example.ORG/es/x?q#f": ("a.example.org", "/es/x", "example.org/es/", "block"),
        "http://example.org/en/12": ("example.org", "/en/12", "example.org/en/1", "block"),
        "https://myexample.org/es/": ("myexample.org", "/es/", "org/", "allow"),
        "http://b.com/fr/login": ("b.com", "/fr/login", "com/fr/", "allow"),
        "http://b.com/de/": ("b.com", "/de/", "com/de/", "block"),
        "http://b.com/de": ("b.com", "/de", None, "allow"),
        "http://b.net/login": ("b.net", "/login", None, "block"),
        "http://b.net/Login": ("b.net", "/Login", None, "block"),
        "http://b.net/a/CART?x": ("b.net", "/a/CART", None, "block"),
        "http://b.net/Casino": ("b.net", "/Casino", None, "block"),
        "http://b.com/DE/": ("b.com", "/DE/", None, "allow"),
        "http://x.org?a": ("x.org", "", None, "allow"),
        "x.org/es/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(i, u, "mine") for i, u in enumerate([*expected, *expected])], "page_id bigint, url string, verdict string")
    got = url_rules.judge_urls(pages, url_rules.rule_table(spark)).collect()
    assert len(got) == 2 * len(expected)
    assert all((r["host"], r["path"], r["rule"], r["verdict"]) == expected[r["url"]] for r in got)


def test_patterns_fit_with_each_of_their_tokens(spark):
    tokens = [token for _, token in url_rules.PATTERN_RULES]
    urls = [f"http://b.net/{t}" for token in tokens for t in (token, token.title(), token.upper())]
    pages = spark.createDataFrame(list(enumerate([*urls, "http://b.net/Loginx"])), "page_id bigint, url string")
    got = {r["url"]: r["verdict"] for r in url_rules.judge_urls(pages, url_rules.rule_table(spark)).collect()}
    assert got == dict.fromkeys(urls, "block") | {"http://b.net/Loginx": "allow"}


def test_every_record_can_be_read_by_itself(spark, scratch):
    big = "x" * 1500
    pages = [(1, "u", big), (2, "a\r\nb", None), (3, None, big), (4, "u", "é\r\n\r\n" * 400), (5, "u", big), (6, "u", "small"), (7, "u", "small")]
    html = {i: (h or "").encode() for i, _, h in pages}
    index = web_archives.archive_pages(spark.createDataFrame(pages, "page_id bigint, url string, html string"), f"{scratch}/a").collect()
    assert sorted(r["page_id"] for r in index) == list(html)
    for r in index:
        last = 5 if r["page_id"] in (1, 3) else None
        assert (r["record_type"], r["refers_to"]) == ("revisit" if last else "response", last)
        assert (r["payload_bytes"], r["payload_digest"]) == (len(html[r["page_id"]]), hashlib.sha1(html[r["page_id"]]).hexdigest())
        with open(r["file"].removeprefix("file:"), "rb") as archive:
            archive.seek(r["offset"])
            member = archive.read(r["length"])
        assert gzip.decompress(member).startswith(b"WARC/1.1\r\n")
        block = web_archives.read_record(member)[1]
        assert block == (b"" if last else web_archives.HTTP_HEAD.encode() + html[r["page_id"]])


def test_archives_of_other_writers(spark, scratch):
    """A made-up archive: one gzip stream, header names in any case, ids that name no page, and records that are not responses."""
    page = b"<p>\r\n\r\n</p>" * 100
    sha1 = hashlib.sha1(page)
    answer = b"HTTP/1.1 200 OK\r\nserver: x\r\nContent-Length: 1300\r\n\r\n"
    records = [
        ([b"WARC-Type: warcinfo", b"WARC-Record-ID: <urn:uuid:1>"], b"software: x\r\n\r\n"),
        ([b"warc-type:response", b"WARC-RECORD-ID: <urn:uuid:2>", b"WARC-Target-URI: http://a.org/?q=a: b"], answer + page),
        ([b"WARC-Type: revisit", b"WARC-Record-ID: <urn:uuid:3>", b"WARC-Refers-To: <urn:uuid:2>", b"WARC-Payload-Digest: sha1:" + base64.b32encode(sha1.digest())], answer),
        ([b"WARC-Type: response", b"WARC-Record-ID: <urn:uuid:4>"], b""),
    ]
    whole = b"".join(b"\r\n".join([b"WARC/1.0", *head, b"content-length: %d" % len(block)]) + b"\r\n\r\n" + block + b"\r\n\r\n" for head, block in records)
    os.makedirs(f"{scratch}/whole")
    with open(f"{scratch}/whole/crawl.warc.gz", "wb") as out:
        out.write(gzip.compress(whole))
    web_archives.normalise(spark, f"{scratch}/whole", f"{scratch}/records")
    index = sorted(web_archives.index_members(spark, f"{scratch}/records").collect(), key=lambda r: r["offset"])
    columns = ["record_id", "page_id", "url", "record_type", "payload_bytes", "payload_digest", "refers_to_id", "refers_to"]
    info, empty = hashlib.sha1(records[0][1]).hexdigest(), hashlib.sha1(b"").hexdigest()
    assert [tuple(r[c] for c in columns) for r in index] == [
        ("<urn:uuid:1>", None, None, "warcinfo", len(records[0][1]), info, None, None),
        ("<urn:uuid:2>", None, "http://a.org/?q=a: b", "response", len(page), sha1.hexdigest(), None, None),
        ("<urn:uuid:3>", None, None, "revisit", None, sha1.hexdigest(), "<urn:uuid:2>", None),
        ("<urn:uuid:4>", None, None, "response", 0, empty, None, None),
    ]
    for r, (_, block) in zip(index, records):
        with open(r["file"].removeprefix("file:"), "rb") as archive:
            archive.seek(r["offset"])
            assert web_archives.read_record(archive.read(r["length"]))[1] == block
