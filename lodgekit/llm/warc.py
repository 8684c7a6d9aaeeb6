"""Web archives with a two-level capture index.

Pages become WARC records, each compressed on its own, so that one can be read
without the rest of its file. Of pages with equal payloads one is stored and
the others refer to it. The captures are sorted by reversed-host URL keys and
written as compressed blocks of lines; a sparse directory holds the first and
last key of each block. A search halves the directory to the blocks that can
hold a URL, reads and unpacks only those, and then reads single records.

A task writes files under names of its own and returns where its records lie.
Only files named in the returned tables count: what a lost executor leaves
behind is never read.
"""

from __future__ import annotations

import base64
import datetime as dt
import gzip
import hashlib
import json
import re
import uuid
from bisect import bisect_left, bisect_right
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from urllib.parse import urlsplit

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgekit.operators.ranking import latest_before
from lodgekit.session import work_dir

BLOCK_LINES = 1000
RECORD_ID = "<urn:page:{}>"


def url_key(url: str | None) -> str:
    """``https://www.example.com:80/a?b`` as ``com,example)/a?b``; text that is no URL stays as it is."""
    try:
        parts = urlsplit(url or "")
        host = (parts.hostname or "").removeprefix("www.")
    except ValueError:
        host = ""
    if not host:
        return url or ""
    return ",".join(reversed(host.split("."))) + ")" + (parts.path or "/") + (f"?{parts.query}" if parts.query else "")


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def write_record(page: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One record: the payload behind its HTTP head, or the head alone if the payload is that of ``refers_to``."""
    head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    revisit = refers_to is not None
    block = head if revisit else head + payload
    fields = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": RECORD_ID.format("" if page is None else page),
        "WARC-Date": date,
        "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    if url:
        fields["WARC-Target-URI"] = re.sub(r"\s", lambda m: "".join(f"%{b:02X}" for b in m[0].encode()), url)
    if revisit:
        fields |= {"WARC-Refers-To": RECORD_ID.format(refers_to), "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"}
    lines = "".join(f"{k}: {v}\r\n" for k, v in fields.items())
    return f"WARC/1.1\r\n{lines}\r\n".encode() + block + b"\r\n\r\n"


def read_record(data: bytes) -> dict:
    """The fields of a record, its ``payload`` (none for a revisit) and the payload's full length."""
    head, _, rest = data.partition(b"\r\n\r\n")
    version, *lines = head.decode().split("\r\n")
    fields = dict(line.split(": ", 1) for line in lines)
    block = rest[: int(fields["Content-Length"])]
    if version != "WARC/1.1" or rest[len(block) :] != b"\r\n\r\n":
        raise ValueError("not a whole WARC record")
    http, _, payload = block.partition(b"\r\n\r\n")
    length = int(re.search(rb"Content-Length: (\d+)", http)[1])
    number = lambda name: int(m[1]) if (m := re.fullmatch(r"<urn:page:(-?\d+)>", fields.get(name, ""))) else None
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    revisit = fields["WARC-Type"] == "revisit"
    if not revisit and (len(payload) != length or payload_digest(payload) != digest):
        raise ValueError("a payload differs from its digest")
    return {
        "page_id": number("WARC-Record-ID"), "url": fields.get("WARC-Target-URI"), "payload_bytes": length, "payload_digest": digest,
        "record_type": fields["WARC-Type"], "refers_to": number("WARC-Refers-To"), "payload": None if revisit else payload,
    }


class _Files:
    """Appends to a new file of a folder on any store that pyarrow knows."""

    def __init__(self, folder: str, suffix: str):
        store, path = fs.FileSystem.from_uri(folder)
        store.create_dir(path, recursive=True)
        self.name = f"{uuid.uuid4().hex}.{suffix}"
        self.stream = store.open_output_stream(f"{path}/{self.name}", compression=None)

    def add(self, data: bytes) -> tuple[int, int]:
        packed, at = gzip.compress(data, 4), self.stream.tell()
        self.stream.write(packed)
        return at, len(packed)


def _read(folder: str) -> Callable[[str, int, int], bytes]:
    """Reads and unpacks ranges; the last file stays open."""
    store, path = fs.FileSystem.from_uri(folder)
    held: dict = {}

    def read(name: str, offset: int, length: int) -> bytes:
        if name not in held:
            held.clear()
            held[name] = store.open_input_file(f"{path}/{name}")
        return gzip.decompress(held[name].read_at(length, offset))

    return read


@dataclass(frozen=True)
class Archive:
    """A folder of archives and index blocks, and the directory of these blocks."""

    folder: str
    directory: DataFrame


def write_archive(pages: DataFrame, folder: str, least_bytes: int = 0, date: str | None = None) -> Archive:
    """Writes a record per row of ``pages`` (``page_id``, ``url``, ``html``) and the index over them.

    Of equal payloads of ``least_bytes`` or more, the one with the smallest id
    is stored and the others revisit it; shorter ones are all stored. A null
    payload is empty. Rows that repeat the smallest id are stored each; rows
    without an id are stored only if none of their payload has one.
    """
    spark = pages.sparkSession
    work_dir(spark)
    date = date or dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    rows = pages.select(F.col("page_id").cast("long"), "url", F.encode(F.coalesce("html", F.lit("")), "UTF-8").alias("payload")).withColumn("digest", F.sha1("payload"))
    first = rows.filter(F.octet_length("payload") >= least_bytes).groupBy("digest").agg(F.min("page_id").alias("first"))
    linked = rows.join(first, "digest", "left").withColumn("refers_to", F.when(~F.col("page_id").eqNullSafe(F.col("first")), F.col("first")))

    def archive(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files = None
        for batch in batches:
            files = files or _Files(folder, "warc.gz")
            out = []
            for row in batch.to_pylist():
                at, length = files.add(write_record(row["page_id"], row["url"], row["payload"], row["refers_to"], date))
                out.append({"key": url_key(row["url"]), "page_id": row["page_id"], "file": files.name, "offset": at, "length": length})
            yield pa.RecordBatch.from_pylist(out, batch_schema)
        if files:
            files.stream.close()

    batch_schema = pa.schema([("key", pa.string()), ("page_id", pa.int64()), ("file", pa.string()), ("offset", pa.int64()), ("length", pa.int64())])
    captures = linked.select("page_id", "url", "payload", "refers_to").mapInArrow(archive, "key string, page_id long, file string, offset long, length long").checkpoint()

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, lines = None, []

        def block() -> pa.RecordBatch:
            at, length = files.add("\n".join(map(json.dumps, lines)).encode())
            row = {"first": lines[0][0], "last": lines[-1][0], "file": files.name, "offset": at, "length": length}
            lines.clear()
            return pa.RecordBatch.from_pylist([row], directory_schema)

        for batch in batches:
            files = files or _Files(folder, "cdx.gz")
            for row in batch.to_pylist():
                lines.append([row["key"], row["file"], row["offset"], row["length"]])
                if len(lines) == BLOCK_LINES:
                    yield block()
        if lines:
            yield block()
        if files:
            files.stream.close()

    directory_schema = pa.schema([("first", pa.string()), ("last", pa.string()), ("file", pa.string()), ("offset", pa.int64()), ("length", pa.int64())])
    order = ["key", "page_id", "file", "offset"]
    directory = captures.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(index, "first string, last string, file string, offset long, length long").checkpoint()
    return Archive(folder, directory)


_RECORD = "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long, payload binary"
_RECORD_SCHEMA = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()), ("payload", pa.binary())])


def look_up(archive: Archive, urls: DataFrame, url: str = "url") -> DataFrame:
    """All captures of the URLs in a column of ``urls``, however many, each read through the index.

    Both the directory and the wanted keys are sorted, so the search is one pass over both: a block is read if the last
    wanted key that is not behind its end is not before its beginning. Its lines are joined with the wanted
    keys, and only what they find is read from the archives. Returns what ``read_archive`` does.
    """
    folder = archive.folder
    to_key = F.pandas_udf(lambda texts: texts.map(url_key), "string")
    wanted = urls.select(url).distinct().select(to_key(url).alias("key")).distinct().checkpoint()
    keys = wanted.select(F.lit(0).alias("all"), F.col("key").alias("at"), F.col("key").alias("wanted"))
    hit = latest_before(archive.directory.select("*", F.lit(0).alias("all"), F.col("last").alias("at")), keys, ["all"], "at", "wanted").filter("wanted >= first")

    def lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = _read(folder)
        for batch in batches:
            for row in batch.to_pylist():
                places = map(json.loads, index(row["file"], row["offset"], row["length"]).decode().split("\n"))
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*places)], ["key", "file", "offset", "length"])

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        read = _read(folder)
        for batch in batches:
            places = batch.to_pylist()
            for at in range(0, len(places), 200):
                yield pa.RecordBatch.from_pylist([read_record(read(p["file"], p["offset"], p["length"])) for p in places[at : at + 200]], _RECORD_SCHEMA)

    found = hit.select("file", "offset", "length").mapInArrow(lines, "key string, file string, offset long, length long").join(wanted, "key", "left_semi")
    # Neighbours in an archive are read by one task, in order. The places are small and what they lead to is
    # not, so their number of partitions is given, which keeps Spark from putting them into few tasks.
    spark = urls.sparkSession
    tasks = max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
    places = found.select("file", "offset", "length").repartitionByRange(tasks, "file", "offset").sortWithinPartitions("file", "offset")
    return places.mapInArrow(records, _RECORD)


def read_archive(archive: Archive, urls: list[str] | None = None) -> DataFrame:
    """The records of ``urls``, a short list, or all, each read through the index.

    Returns ``page_id``, ``url``, ``payload_bytes`` and ``payload_digest`` (of the
    full payload), ``record_type``, ``refers_to`` and ``payload`` (null for revisits).
    """
    folder, wanted = archive.folder, None if urls is None else sorted(set(map(url_key, urls)), key=str.encode)
    def blocks(rows: list[dict]) -> list[dict]:
        """Of sorted blocks, those that can hold a wanted key."""
        if wanted is None:
            return rows
        first, last = [r["first"].encode() for r in rows], [r["last"].encode() for r in rows]
        return [rows[n] for n in sorted({n for k in map(str.encode, wanted) for n in range(bisect_left(last, k), bisect_right(first, k))})]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index, records = _read(folder), _read(folder)
        for batch in batches:
            for row in blocks(batch.to_pylist()):
                lines = map(json.loads, index(row["file"], row["offset"], row["length"]).decode().split("\n"))
                places = sorted(place for key, *place in lines if wanted is None or key in wanted)
                for at in range(0, len(places), 200):
                    yield pa.RecordBatch.from_pylist([read_record(records(*p)) for p in places[at : at + 200]], _RECORD_SCHEMA)

    return archive.directory.mapInArrow(run, _RECORD)
