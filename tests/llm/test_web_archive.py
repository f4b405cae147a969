"""Archived pages are read back exactly, by any address."""

import gzip
import hashlib

from pyspark.sql import functions as F

from paddock.llm import web_archive
from paddock.llm.web_archive import capture_key, find_captures, read_records, shared_files, write_archive


def expected(rows):
    """Record type and reference of each page, by plain Python."""
    body = {i: (html or "").encode() for i, _, html in rows}
    first = {}
    for i in sorted(body):
        first.setdefault(body[i], i)
    refers = {i: first[b] if len(b) >= 100 and first[b] != i else None for i, b in body.items()}
    return sorted((i, len(b), hashlib.sha256(b).hexdigest(), "response" if refers[i] is None else "revisit", refers[i])
                  for i, b in body.items())


def test_every_page_is_read_back(spark, monkeypatch):
    monkeypatch.setattr(web_archive, "BLOCK_LINES", 7)
    monkeypatch.setattr(web_archive, "KEY_CHARS", 12)
    monkeypatch.setattr(web_archive, "ARCHIVE_BYTES", 3000)
    same = "é" * 50
    rows = [(i, f"http://a{i % 9}.example.org/x?{i}", f"page {i} " * (i % 40)) for i in range(120)]
    rows += [(200 + i, "http://hot.example.org/", same) for i in range(60)]
    rows += [(300, None, same), (301, "", None), (302, "no address\r\nat all", ""), (303, "http://u@H.Example.ORG:80?q", "é" * 49),
             (304, "//x", "é" * 49), (305, "http://a/#top", "WARC/1.1\r\n\r\nWARC-Type: x\r\n\r\n" * 9), (306, "http://é/" + "y" * 5000, "z" * 300_000)]
    pages = spark.createDataFrame([(*r, "k") for r in rows], "page_id long, url string, html string, digest string")
    archive = write_archive(pages)
    found = read_records(archive, find_captures(archive, pages)).collect()
    assert sorted((r.page_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in found) == expected(rows)
    kept = {i: (html or "").encode() for i, _, html in rows}
    assert all(r.payload == kept[r.page_id] for r in found if r.record_type == "response")
    hot = find_captures(archive, spark.createDataFrame([("https://HOT.example.org/#a",), ("http://never.example.org/",)], "url string"))
    assert sorted(r.page_id for r in read_records(archive, hot, payloads=False).collect()) == list(range(200, 260))
    # Any gzip reader can unpack an archive.
    files, path = shared_files(archive.folder)
    first = find_captures(archive, pages).first()
    with files.open_input_file(f"{path}/{first.file}") as file:
        assert gzip.decompress(file.read()).startswith(b"WARC/1.1\r\n")


def test_no_pages_and_repeated_rows(spark):
    schema = "page_id long, url string, html string"
    none = spark.createDataFrame([], schema)
    archive = write_archive(none)
    assert read_records(archive, find_captures(archive, none)).count() == 0
    rows = [(4, "http://a/", "x" * 100), (4, "http://a/", "x" * 100), (None, None, "x" * 100), (9, "http://b/", "x" * 100)]
    archive = write_archive(spark.createDataFrame(rows, schema))
    back = read_records(archive, find_captures(archive, spark.createDataFrame(rows, schema)), payloads=False).collect()
    assert sorted((r.page_id or 0, r.record_type, r.refers_to) for r in back) == [
        (0, "revisit", 4), (4, "response", None), (4, "response", None), (9, "revisit", 4)]


def test_keys_of_one_site_lie_together(spark):
    urls = ["https://www.Example.org/a?b#c", "http://example.org", "ftp://u:p@x.example.org:21/", None, "a b"]
    keys = [r[0] for r in spark.createDataFrame([(u,) for u in urls], "url string").select(capture_key(F.col("url"))).collect()]
    assert keys == ["org,example,www)/a?b", "org,example)/", "org:21,example,x)/", "", "a_b"]
