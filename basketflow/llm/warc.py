"""Web archives: WARC files of one gzip member per record, written and read in parallel.

Readers are given byte ranges, not files.  A task looks for gzip's magic bytes
in its range and takes a place for a record when the member there decodes to a
WARC header.  It owns the records that start in its range and reads the last
one beyond the range's end, so each record is read once wherever files are cut.
"""

from __future__ import annotations

import datetime as dt
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketflow.session import output_dir
from basketflow.sources.outputs import new_run_id

MAGIC = b"\x1f\x8b\x08"
RANGE_BYTES = 32 << 20
READ_BYTES = 1 << 20
BATCH_BYTES = 16 << 20
FILE_BYTES = 1 << 30
MAX_TASKS = 100_000
HEADER_BYTES = 1 << 16
#: Smaller payloads are stored again rather than referred to.
MIN_REVISIT_BYTES = 100
#: A response shared by many pages is joined in this many parts.
SALTS = 16
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def record_id(page_id: object, digest: str) -> str:
    """The record's URI: the same page and payload always have the same."""
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id} {digest}')}>"


def to_member(page_id: object, url: str | None, payload: bytes, digest: str, refers_to: object | None,
              is_revisit: bool, date: str) -> bytes:
    """A compressed record of a page.  A revisit holds the response's header
    but not its payload, and names the record that has it."""
    response = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": record_id(page_id, digest),
        "WARC-Date": date,
        "WARC-Target-URI": "".join(c for c in url or "" if c.isprintable()) or None,
        "WARC-Payload-Digest": f"sha256:{digest}",
        "WARC-Profile": REVISIT if is_revisit else None,
        "WARC-Refers-To": record_id(refers_to, digest) if is_revisit else None,
        "Page-ID": page_id,
        "Refers-To-Page-ID": refers_to if is_revisit else None,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(response) + (0 if is_revisit else len(payload)),
    }
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items() if value is not None)
    pack = zlib.compressobj(wbits=31)
    body = b"" if is_revisit else payload
    return pack.compress(b"WARC/1.1\r\n" + head.encode() + b"\r\n" + response + body + b"\r\n\r\n") + pack.flush()


def _open(path: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """File system and path of a URI; ``file:/x`` is Hadoop's way to write ``file:///x``."""
    if path.startswith("file:/") and not path.startswith("file://"):
        path = "file://" + path[len("file:"):]
    return pyarrow.fs.FileSystem.from_uri(path) if "://" in path else (pyarrow.fs.LocalFileSystem(), path)


def write_archives(pages: DataFrame, folder: str, captured: dt.datetime | None = None,
                   min_revisit_bytes: int = MIN_REVISIT_BYTES, file_bytes: int = FILE_BYTES) -> None:
    """Write a record for every row of ``pages`` (page_id, url, html) to the new ``folder``.

    Of records with equal payloads of ``min_revisit_bytes`` or more, that with
    the smallest page_id is a response and the others revisit it; rows that
    repeat that page_id are responses too, as are all where it is null.  A
    null page is an empty one.  Each task writes its own files, and the table
    ``files`` lists those of tasks that ended, so what a lost executor left
    half written is never read.
    """
    date = (captured or dt.datetime.now(dt.timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")
    rows = (pages.select("page_id", "url", F.coalesce("html", F.lit("")).cast("binary").alias("payload"))
            .withColumn("digest", F.sha2("payload", 256)).withColumn("salt", F.pmod(F.xxhash64("page_id"), F.lit(SALTS))))
    shared = (rows.where(F.octet_length("payload") >= min_revisit_bytes)
              .groupBy("digest").agg(F.min("page_id").alias("first_id"), F.count("*").alias("times")).where("times > 1")
              .select("digest", "first_id", F.explode(F.expr(f"sequence(0L, {SALTS - 1}L)")).alias("salt")))
    records = (rows.join(shared, ["digest", "salt"], "left")
               .select("page_id", "url", "payload", "digest", "first_id",
                       (F.col("first_id").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("first_id"))).alias("is_revisit")))

    def write(batches):
        store, base = _open(folder)
        store.create_dir(f"{base}/warc")
        name, file, count = None, None, 0
        for batch in batches:
            for page in zip(*(batch[c].to_pylist() for c in batch.schema.names)):
                if file is None:
                    name, count = f"{uuid.uuid4()}.warc.gz", 0
                    file = store.open_output_stream(f"{base}/warc/{name}", compression=None)
                file.write(to_member(*page, date))
                count += 1
                if file.tell() >= file_bytes:
                    yield closed(name, file, count)
                    file = None
        if file is not None:
            yield closed(name, file, count)

    def closed(name, file, count):
        size = file.tell()
        file.close()
        return pa.RecordBatch.from_arrays([pa.array([name]), pa.array([size]), pa.array([count])], ["name", "bytes", "records"])

    records.mapInArrow(write, "name string, bytes long, records long").write.parquet(f"{folder}/files")


def _header(data: bytes) -> tuple[dict[str, str], int] | None:
    """Fields of a WARC header, names in lower case, and where its block starts."""
    end = data.find(b"\r\n\r\n")
    if not data.startswith(b"WARC/") or end < 0:
        return None
    lines = data[:end].decode("utf-8", "replace").split("\r\n")[1:]
    return {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}, end + 4


class Window:
    """A file's bytes from a moving place on, read in steps."""

    def __init__(self, file: pa.NativeFile, start: int):
        self.file, self.start, self.data = file, start, b""

    def more(self) -> bool:
        """Read the next step; false at the end of the file."""
        self.file.seek(self.start + len(self.data))
        step = self.file.read(READ_BYTES)
        self.data += step
        return bool(step)

    def skip(self, to: int) -> None:
        self.data, self.start = self.data[to - self.start:], to


def _member(window: Window) -> tuple[dict[str, str], bytes, int] | None:
    """Header, block and end of the record at the window's start; None if there is none."""
    unpack, parts, size, at, header = zlib.decompressobj(wbits=31), [], 0, 0, None
    while not unpack.eof:
        if at == len(window.data) and not window.more():
            return None
        try:
            part = unpack.decompress(window.data[at:])
        except zlib.error:
            return None
        at = len(window.data)
        parts.append(part)
        size += len(part)
        if header is None:
            parts = [b"".join(parts)]
            header = _header(parts[0])
            if header is None and (size > HEADER_BYTES or unpack.eof or not b"WARC/".startswith(parts[0][:5])):
                return None
    fields, start = header
    block = b"".join(parts)[start:]
    length = int(fields["content-length"]) if fields.get("content-length", "").isdigit() else len(block)
    return fields, block[:length], window.start + at - len(unpack.unused_data)


def records_in_range(file: pa.NativeFile, start: int, end: int) -> Iterator[tuple[int, dict[str, str], bytes]]:
    """(place, header, block) of every record that starts at ``start`` or later and before ``end``."""
    window = Window(file, start)
    while window.start < end:
        found = window.data.find(MAGIC)
        if found < 0:
            kept = len(window.data) - len(MAGIC) + 1
            window.skip(window.start + max(kept, 0))
            if window.start >= end or not window.more():
                return
            continue
        window.skip(window.start + found)
        if window.start >= end:
            return
        record = _member(window)
        if record is None:  # the magic bytes lie inside a record
            window.skip(window.start + 1)
            continue
        fields, block, after = record
        yield window.start, fields, block
        window.skip(after)


def read_archives(spark: SparkSession, folder: str, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """The records of ``folder``: file, place, header (names in lower case),
    http_header and payload.  Damaged members are passed over."""
    ranges = (spark.read.parquet(f"{folder}/files").where("bytes > 0")
              .select("name", F.explode(F.expr(f"sequence(0L, bytes - 1, {range_bytes}L)")).alias("start")))

    def read(batches):
        held, size = [], 0
        for batch in batches:
            for name, start in zip(batch["name"].to_pylist(), batch["start"].to_pylist()):
                store, base = _open(folder)
                with store.open_input_file(f"{base}/warc/{name}") as file:
                    for place, fields, block in records_in_range(file, start, start + range_bytes):
                        head, _, payload = block.partition(b"\r\n\r\n")
                        held.append((name, place, list(fields.items()), head.decode("utf-8", "replace"), payload))
                        size += len(payload)
                        if size >= BATCH_BYTES:
                            yield rows(held)
                            held, size = [], 0
        if held:
            yield rows(held)

    def rows(held):
        types = [pa.string(), pa.int64(), pa.map_(pa.string(), pa.string()), pa.string(), pa.binary()]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), types)],
                                          ["file", "place", "header", "http_header", "payload"])

    tasks = max(1, min(ranges.count(), MAX_TASKS))  # a number keeps Spark from merging ranges that are few rows but much work
    return (ranges.repartition(tasks, "name", "start")
            .mapInArrow(read, "file string, place long, header map<string,string>, http_header string, payload binary"))


def archived_pages(records: DataFrame) -> DataFrame:
    """What the records say of each page: payload size and digest, and for a
    revisit the page that has the payload.  Those of a response are taken from
    the payload itself, those of a revisit from its headers."""
    kind, field = F.col("header")["warc-type"], lambda name: F.col("header")[name]
    is_response = kind == "response"
    return records.select(
        field("page-id").cast("long").alias("page_id"),
        F.when(is_response, F.octet_length("payload"))
        .otherwise(F.regexp_extract("http_header", r"Content-Length: (\d+)", 1).try_cast("long")).cast("long").alias("payload_bytes"),
        F.when(is_response, F.sha2("payload", 256))
        .otherwise(F.substring_index(field("warc-payload-digest"), ":", -1)).alias("payload_digest"),
        kind.alias("record_type"), field("refers-to-page-id").cast("long").alias("refers_to"))


def web_archive_job(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages and return what the archives say of them."""
    path = f"{output_dir(spark)}/web-archive-{new_run_id()}"
    write_archives(spark.read.parquet(f"{folder}/pages.parquet"), path)
    return archived_pages(read_archives(spark, path))
