"""Web archives: round trips, files cut at any byte, and readers of other makers."""

from __future__ import annotations

import gzip
import hashlib
import io
import os
import random
import tempfile
from collections import Counter

import pyarrow as pa
from pyspark.sql import functions as F

from basketflow.llm.warc import archived_pages, read_archives, records_in_range, to_member, write_archives


def test_round_trip(spark):
    """Made-up pages: null, empty, repeated, tied and long ones, in tiny ranges and files."""
    random.seed(4)
    long = "".join(random.choices("abcdefgh é日", k=300_000))
    pages = [(1, "http://a/", "x" * 100), (0, None, "x" * 100), (2, "http://b/\r\nx: y", "x" * 99), (3, "u", "x" * 99),
             (4, "u", None), (5, "u", ""), (6, "u", long), (7, "u", long), (7, "u", long), (6, "u", long), (None, "u", "n" * 200),
             *((100 + i, "u", "hot " * 50) for i in range(60))]
    df = spark.createDataFrame([(*p, "other") for p in pages], "page_id long, url string, html string, digest string").repartition(3)
    folder = tempfile.mkdtemp() + "/archive"
    write_archives(df, folder, file_bytes=100_000)
    first: dict = {}
    for page_id, _, html in pages:
        if page_id is not None:
            first[html] = min(first.get(html, page_id), page_id)
    repeated = Counter(html for *_, html in pages)
    want = []
    for page_id, _, html in pages:
        data = (html or "").encode()
        revisit = len(data) >= 100 and repeated[html] > 1 and page_id != first.get(html)
        want.append((page_id, len(data), hashlib.sha256(data).hexdigest(), "revisit" if revisit else "response",
                     first[html] if revisit else None))
    for range_bytes in (997, 32 << 20):
        records = read_archives(spark, folder, range_bytes)
        assert sorted(map(tuple, archived_pages(records).collect()), key=str) == sorted(want, key=str)
    texts = {r.html for r in records.where("header['warc-type'] = 'response'").select(F.col("payload").cast("string").alias("html")).collect()}
    assert texts == {html or "" for *_, html in pages}
    files = [f for f in os.listdir(f"{folder}/warc") if f.endswith(".warc.gz")]
    plain = b"".join(gzip.open(f"{folder}/warc/{f}").read() for f in files)  # any gzip reader takes the files
    assert plain.count(b"WARC/1.1\r\n") == len(pages)
    write_archives(df.where("false"), folder + "-empty")
    assert read_archives(spark, folder + "-empty").count() == 0


def test_every_cut_owns_its_records():
    """Magic bytes inside a stored member and rubbish between members are no records."""
    inner = gzip.compress(b"not a record", 0)
    members = [to_member(i, "u", bytes([65 + i]) * 40, "d", None, False, "2026-01-01T00:00:00Z") for i in range(5)]
    data = members[0] + members[1] + inner + b"\x1f\x8b\x08rubbish" + members[2] + gzip.compress(b"") + members[3] + members[4][:-20]
    want = [data.find(m) for m in members[:4]]
    for size in (1, 2, 3, 7, 64, 1000, len(data)):
        found = []
        for start in range(0, len(data), size):
            file = pa.PythonFile(io.BytesIO(data), mode="r")
            found += [place for place, *_ in records_in_range(file, start, start + size)]
        assert found == want
