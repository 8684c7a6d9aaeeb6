import base64
import gzip
import hashlib
import uuid

from pyarrow import fs

from lodgekit.llm import warc
from lodgekit.session import work_dir


def test_archives_read_back_whole(spark, monkeypatch):
    monkeypatch.setattr(warc, "BLOCK_LINES", 7)
    html = [None, "", "é😀\r\n\r\nWARC/1.1", "<p>a</p>", "<p>a</p>", "x" * 100000] + [f"page {n % 30}" for n in range(80)]
    urls = [None, "", "http://[bad", "https://www.Example.com/a b\nc", "http://example.com:80"] + [f"http://h{n % 9}.example.org/{n}?q=é" for n in range(81)]
    pages = spark.createDataFrame([(2 * i + 2**60, u, h, 0) for i, (u, h) in enumerate(zip(urls, html))] + [(None, "http://x.org/", "page 1", 0), (None, None, "alone", 0)], "page_id long, url string, html string, payload int")
    folder = f"{work_dir(spark)}/warc-test-{uuid.uuid4().hex}"
    archive = warc.write_archive(pages.repartition(3), folder)
    rows = {(r.page_id, r.payload_bytes): r for r in warc.read_archive(archive).collect()}
    assert len(rows) == len(html) + 2
    for i, text in enumerate(html):
        data, page = (text or "").encode(), 2 * i + 2**60
        r, first = rows[page, len(data)], next(2 * j + 2**60 for j, t in enumerate(html) if (t or "") == (text or ""))
        assert r.payload_digest == base64.b32encode(hashlib.sha1(data).digest()).decode()
        assert (r.record_type, r.refers_to, r.payload) == (("response", None, data) if page == first else ("revisit", first, None))
    assert rows[None, 6].record_type == "revisit" and rows[None, 5].payload == b"alone"

    found = warc.read_archive(archive, [urls[10], urls[50], "http://nowhere.example/"]).collect()
    assert sorted(r.page_id for r in found) == [20 + 2**60, 100 + 2**60]

    # Many URLs at once: those of every other page, one of them captured in many blocks.
    asked = spark.createDataFrame([(u,) for u in urls[::2]] + [("http://nowhere.example/",), (None,)], "url string")
    keys = {warc.url_key(u) for u in urls[::2]} | {""}
    looked_up = warc.look_up(archive, asked).collect()
    pages_of = lambda rows: sorted((r.page_id or 0, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to or 0) for r in rows)
    assert pages_of(looked_up) == pages_of(r for r in rows.values() if warc.url_key(r.url) in keys) and len(looked_up) < len(rows)

    store, path = fs.FileSystem.from_uri(folder)
    files = [f for f in store.get_file_info(fs.FileSelector(path)) if f.path.endswith(".warc.gz")]
    text = b"".join(gzip.decompress(store.open_input_stream(f.path, compression=None).read()) for f in files)
    assert text.count(b"WARC-Record-ID") == len(rows)


def test_short_payloads_are_all_stored(spark):
    pages = spark.createDataFrame([(1, "u", "ab"), (2, "u", "ab"), (3, "u", "abc"), (4, "u", "abc")], "page_id long, url string, html string")
    archive = warc.write_archive(pages, f"{work_dir(spark)}/warc-test-{uuid.uuid4().hex}", least_bytes=3)
    assert {r.page_id: r.refers_to for r in warc.read_archive(archive).collect()} == {1: None, 2: None, 3: None, 4: 3}


def test_a_url_with_many_captures(spark, monkeypatch):
    monkeypatch.setattr(warc, "BLOCK_LINES", 5)
    pages = spark.range(60).selectExpr("id AS page_id", "CONCAT('http://x.org/', IF(id BETWEEN 10 AND 49, 'same', CAST(id AS STRING))) AS url", "CAST(id AS STRING) AS html")
    archive = warc.write_archive(pages, f"{work_dir(spark)}/warc-test-{uuid.uuid4().hex}")
    assert sorted(r.page_id for r in warc.look_up(archive, pages.filter("page_id = 12")).collect()) == list(range(10, 50))


def test_url_keys():
    assert warc.url_key("https://www.example.com:443/a?b=1#c") == "com,example)/a?b=1"
    assert warc.url_key("http://a.b") == "b,a)/" and warc.url_key("x y") == "x y" and warc.url_key(None) == ""


def test_empty_table(spark):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    archive = warc.write_archive(pages, f"{work_dir(spark)}/warc-test-{uuid.uuid4().hex}")
    assert warc.read_archive(archive).count() == warc.look_up(archive, pages).count() == 0
