"""Write web pages to WARC archives, and find and read captures through a two-level index.

The first level of the index lists all captures, sorted by URL with the host reversed
(``org,example)/path``), in compressed blocks. The second level is a sparse directory with the
first key of every block. A lookup searches the directory by bisection, reads the blocks that can
hold the key, and then reads only the byte ranges of the records found. Archives and index are
written by the tasks into one shared folder; a repeated task writes files of its own, and the
index names those of the attempt that counted.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from datetime import datetime, timezone
from typing import NamedTuple

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reportkit.llm.words import text_chunks
from reportkit.session import scratch_dir

#: Payloads from this size on are stored once; equal ones refer to that record.
REVISIT_BYTES = 1000
#: Captures in a block of the index.
BLOCK_CAPTURES = 1000
#: Level of the gzip members that hold one record or block each.
GZIP_LEVEL = 4

_CAPTURE = "url_key string, page_id long, file string, start long, size long"
_RECORD = "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary"
_ID = "urn:x-page:"


class CaptureIndex(NamedTuple):
    """An index: its shards in the order of keys, and the first key of each."""

    shards: list[str]
    first_keys: list[str]


def url_key(url: Column) -> Column:
    """The sort key of a URL: host reversed and in lower case, then port, path and query."""
    rest = F.regexp_replace(F.coalesce(url.cast("string"), F.lit("")), r"(?s)^[^/?#]*?://([^/?#@]*@)?", "")
    host = F.regexp_extract(rest, r"(?s)^([^/?#:]*)", 1)
    tail = F.regexp_replace(F.regexp_replace(rest, r"(?s)^[^/?#:]*", ""), r"(?s)#.*$", "")
    return F.concat(F.array_join(F.reverse(F.split(F.lower(host), r"\.")), ","), F.lit(")"), tail)


def _open(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path) if "://" in path or path.startswith("file:") else (fs.LocalFileSystem(), path)


def _header(url: str) -> str:
    """A URL as a header value: control characters would end the line."""
    return "".join(c if c > " " and c != "\x7f" else "".join(f"%{b:02X}" for b in c.encode()) for c in url)


def _record(page_id: int | None, url: str, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """One WARC record; a revisit keeps the HTTP header and leaves the payload out."""
    name = f"{_ID}{page_id}" if page_id is not None else f"urn:uuid:{uuid.uuid4()}"
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    lines = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: <{name}>", f"WARC-Date: {date}", f"WARC-Target-URI: {_header(url)}", f"WARC-Payload-Digest: sha1:{base64.b32encode(bytes.fromhex(digest)).decode()}"]
    if refers_to is not None:
        lines += [f"WARC-Refers-To: <{_ID}{refers_to}>", "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    lines += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}", "", ""]
    return "\r\n".join(lines).encode() + block + b"\r\n\r\n"


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write a record for every row of `page_id`, `url` and `html`, and return where each one is.

    The payload is the page in UTF-8, empty for null. Of equal payloads of at least REVISIT_BYTES
    the record with the largest page_id holds it, and the others are revisits of that record.
    Archives go to new files in `folder`, which all executors must reach; so does the list of captures.
    Keys are listed as URLs stand in the records, with white space and control characters escaped.
    """
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    html = F.coalesce(F.col("html").cast("string"), F.lit(""))
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), F.coalesce(F.col("url").cast("string"), F.lit("")).alias("url"), html.alias("html"), F.sha1(F.encode(html, "UTF-8")).alias("digest"), url_key(F.col("url")).alias("url_key"))
    repeated = rows.where(F.octet_length("html") >= REVISIT_BYTES).groupBy("digest").agg(F.max("page_id").alias("holder"), F.count("*").alias("n")).where("n > 1").drop("n")
    rows = rows.join(repeated, "digest", "left").withColumn("refers_to", F.when(F.col("holder").isNotNull() & ~F.col("holder").eqNullSafe(F.col("page_id")), F.col("holder")))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, out, at = f"{folder}/pages-{uuid.uuid4().hex}.warc.gz", None, 0
        for chunk in text_chunks(batches, "html"):
            if out is None:
                system, name = _open(path)
                system.create_dir(name.rpartition("/")[0], recursive=True)
                out = system.open_output_stream(name, compression=None)
            starts, sizes = [], []
            for row in chunk.select(["page_id", "url", "html", "digest", "refers_to"]).to_pylist():
                member = gzip.compress(_record(row["page_id"], row["url"], row["html"].encode(), row["digest"], row["refers_to"], date), GZIP_LEVEL, mtime=0)
                out.write(member)
                starts.append(at)
                sizes.append(len(member))
                at += len(member)
            keys = [_header(key) for key in chunk.column("url_key").to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(keys, pa.string()), chunk.column("page_id"), pa.array([path] * len(sizes)), pa.array(starts, pa.int64()), pa.array(sizes, pa.int64())], ["url_key", "page_id", "file", "start", "size"])
        if out is not None:
            out.close()

    # Written at once: what the tasks wrote must not be written again when the list is read.
    rows.mapInArrow(write, _CAPTURE).write.parquet(f"{folder}/captures")
    return pages.sparkSession.read.parquet(f"{folder}/captures")


def write_index(captures: DataFrame, folder: str) -> CaptureIndex:
    """Sort captures into shards of compressed blocks, each shard with its directory beside it."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, out, at, directory, lines = f"{folder}/index-{uuid.uuid4().hex}", None, 0, [], []

        def flush() -> None:
            nonlocal at
            block = gzip.compress("\n".join("\t".join(map(str, x)) for x in lines).encode(), GZIP_LEVEL, mtime=0)
            out.write(block)
            directory.append((lines[0][0], at, len(block)))
            at += len(block)
            lines.clear()

        for batch in batches:
            for row in batch.to_pylist():
                if out is None:
                    system, name = _open(path)
                    system.create_dir(name.rpartition("/")[0], recursive=True)
                    out = system.open_output_stream(name, compression=None)
                page = "" if row["page_id"] is None else row["page_id"]
                lines.append((row["url_key"], page, row["file"], row["start"], row["size"]))
                if len(lines) == BLOCK_CAPTURES:
                    flush()
        if out is not None:
            if lines:
                flush()
            out.close()
            with system.open_output_stream(f"{name}.directory", compression=None) as file:
                file.write("\n".join("\t".join(map(str, x)) for x in directory).encode())
            yield pa.RecordBatch.from_arrays([pa.array([path]), pa.array([directory[0][0]])], ["shard", "first_key"])

    tasks = int(captures.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = captures.repartitionByRange(tasks, F.encode("url_key", "UTF-8"), "page_id").sortWithinPartitions(F.encode("url_key", "UTF-8"), "page_id")
    shards = sorted(ordered.mapInArrow(write, "shard string, first_key string").collect(), key=lambda r: r["first_key"].encode())
    return CaptureIndex([r["shard"] for r in shards], [r["first_key"] for r in shards])


def find_captures(keys: DataFrame, index: CaptureIndex) -> DataFrame:
    """All captures of the URLs whose keys are in the column `url_key`; a repeated key counts once.

    White space and control characters in keys are equal to their percent escapes.
    """
    firsts = [k.encode() for k in index.first_keys]

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for key in batch.column("url_key").to_pylist():
                key = _header(key)
                low, high = bisect_left(firsts, key.encode()), bisect_right(firsts, key.encode())
                found += [(index.shards[i], key) for i in range(max(low - 1, 0), high)]
            yield pa.RecordBatch.from_arrays([pa.array([x[0] for x in found], pa.string()), pa.array([x[1] for x in found], pa.string())], ["shard", "url_key"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, system, name, directory, block, lines = None, None, "", [], None, {}
        for batch in batches:
            found = []
            for row in batch.to_pylist():
                if row["shard"] != shard:
                    shard, block = row["shard"], None
                    system, name = _open(shard)
                    with system.open_input_stream(f"{name}.directory", compression=None) as file:
                        directory = [(k.encode(), int(a), int(n)) for k, a, n in (x.split("\t") for x in file.read().decode().split("\n"))]
                    blocks = [x[0] for x in directory]
                key = row["url_key"]
                for i in range(max(bisect_left(blocks, key.encode()) - 1, 0), bisect_right(blocks, key.encode())):
                    if i != block:
                        with system.open_input_file(name) as file:
                            data = gzip.decompress(file.read_at(directory[i][2], directory[i][1]))
                        block, lines = i, {}
                        for line in data.decode().split("\n"):
                            k, page, path, start, size = line.split("\t")
                            lines.setdefault(k, []).append((k, int(page) if page else None, path, int(start), int(size)))
                    found += lines.get(key, ())
            yield pa.RecordBatch.from_pylist([dict(zip(("url_key", "page_id", "file", "start", "size"), x)) for x in found], schema=_CAPTURE_ARROW)

    wanted = keys.select("url_key").where("url_key IS NOT NULL").distinct().mapInArrow(route, "shard string, url_key string").distinct()
    tasks = int(keys.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return wanted.repartitionByRange(tasks, "shard", "url_key").sortWithinPartitions("shard", "url_key").mapInArrow(search, _CAPTURE)


_CAPTURE_ARROW = pa.schema([("url_key", pa.string()), ("page_id", pa.int64()), ("file", pa.string()), ("start", pa.int64()), ("size", pa.int64())])


def _parse(member: bytes) -> dict:
    head, _, rest = gzip.decompress(member).partition(b"\r\n\r\n")
    fields = dict(x.split(": ", 1) for x in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    number = lambda name: int(fields[name][1 + len(_ID) : -1]) if fields.get(name, "").startswith(f"<{_ID}") else None
    revisit = fields["WARC-Type"] == "revisit"
    size = next(int(x[16:]) for x in http.decode().split("\r\n") if x.startswith("Content-Length: "))
    digest = base64.b32decode(fields["WARC-Payload-Digest"][5:]).hex() if revisit else hashlib.sha1(payload).hexdigest()
    return {"page_id": number("WARC-Record-ID"), "url": fields.get("WARC-Target-URI", ""), "record_type": fields["WARC-Type"], "refers_to": number("WARC-Refers-To"), "payload_bytes": size if revisit else len(payload), "payload_digest": digest, "payload": None if revisit else payload}


def read_captures(captures: DataFrame, payloads: bool = True) -> DataFrame:
    """Read the records of some captures, each by its own byte range.

    A revisit has no payload of its own: size and digest come from its header, and `refers_to` tells
    the page whose record holds the payload. Without `payloads` that column stays null.
    """
    schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, file = None, None
        for batch in batches:
            found, held = [], 0
            for row in batch.to_pylist():
                if row["file"] != name:
                    if file is not None:
                        file.close()
                    name = row["file"]
                    system, path = _open(name)
                    file = system.open_input_file(path)
                record = _parse(file.read_at(row["size"], row["start"]))
                held += len(record["payload"] or b"") if payloads else 0
                found.append(record if payloads else record | {"payload": None})
                if held > 32 << 20:
                    yield pa.RecordBatch.from_pylist(found, schema=schema)
                    found, held = [], 0
            yield pa.RecordBatch.from_pylist(found, schema=schema)
        if file is not None:
            file.close()

    tasks = int(captures.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return captures.repartitionByRange(tasks, "file", "start").sortWithinPartitions("file", "start").mapInArrow(read, _RECORD)


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive the `pages` table, look every URL up in the index, and report what the records hold."""
    pages, out = spark.read.parquet(f"{folder}/pages.parquet"), scratch_dir(spark, "archives")
    index = write_index(write_archives(pages, f"{out}/records"), f"{out}/index")
    records = read_captures(find_captures(pages.select(url_key(F.col("url")).alias("url_key")), index), payloads=False)
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
