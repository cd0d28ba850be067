"""WARC archives of captured pages and their merged capture index.

Spark's text writer makes the archives: a record is one value, and the two line ends that close a WARC
record are the separator. Any file system Spark can write to will do, and only finished tasks leave
files. A payload seen before is stored as a revisit of the first capture.

Reading an archive gives its captures as a run in (URL key, time) order. The runs are split by key
range, and each range merges its parts of all runs with a loser tree into the global capture history.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
from collections.abc import Callable, Iterator
from urllib.parse import urlsplit

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

RECORDS_PER_FILE = 2_000
REVISIT_PROFILE = "http://netpreserve.org/warc/1.0/revisit/identical-payload-digest"
CAPTURE_SCHEMA = pa.schema([
    ("url_key", pa.string()), ("timestamp", pa.string()), ("page_id", pa.int64()), ("url", pa.string()),
    ("record_type", pa.string()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
    ("refers_to", pa.int64()), ("archive", pa.string()), ("record_offset", pa.int64())])
CAPTURE_DDL = ("url_key string, timestamp string, page_id long, url string, record_type string, payload_bytes long, "
               "payload_digest string, refers_to long, archive string, record_offset long")


def write_archives(pages: DataFrame, path: str, min_revisit_bytes: int = 0, captured_at: Column | None = None,
                   id_column: str = "page_id", url_column: str = "url", payload_column: str = "html",
                   records_per_file: int = RECORDS_PER_FILE) -> None:
    """Write one WARC record per page to gzip-compressed archives in the new folder ``path``.

    Of pages with equal payloads of at least ``min_revisit_bytes``, the one with the smallest id
    becomes a response, the others revisit it; smaller payloads are always responses. A null
    payload is empty, a null URL gives a record without target, a null id one without number, which
    is never revisited. Pages without ``captured_at`` are dated at the epoch.
    """
    @F.pandas_udf("string")
    def base32(hex_digest: pd.Series) -> pd.Series:
        return hex_digest.map(lambda h: base64.b32encode(bytes.fromhex(h)).decode())

    payload = F.coalesce(F.col(payload_column).cast("string"), F.lit(""))
    rows = pages.select(
        F.col(id_column).cast("long").alias("id"), F.col(url_column).cast("string").alias("url"),
        payload.alias("payload"), F.octet_length(payload).alias("n"), F.sha1(payload.cast("binary")).alias("sha1"),
        (F.timestamp_seconds(F.lit(0)) if captured_at is None else captured_at).alias("at"))
    first = rows.filter((F.col("n") >= min_revisit_bytes) & F.col("id").isNotNull()).groupBy(
        F.col("sha1").alias("seen")).agg(F.min("id").alias("first"))
    joined = rows.join(first, (F.col("sha1") == F.col("seen")) & (F.col("n") >= min_revisit_bytes), "left")
    revisit = F.coalesce(F.col("first") != F.col("id"), F.lit(False))

    def line(name: str, value: Column) -> Column:
        """A header line, or nothing for a null value."""
        return F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit("\r\n")), F.lit(""))

    def record_id(number: Column) -> Column:
        return F.concat(F.lit("<urn:page:"), F.coalesce(number.cast("string"), F.lit("")), F.lit(">"))

    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"),
                    line("Content-Length", F.col("n").cast("string")), F.lit("\r\n"))
    block = F.concat(http, F.when(revisit, F.lit("")).otherwise(F.col("payload")))
    record = F.concat(
        F.lit("WARC/1.0\r\n"),
        line("WARC-Type", F.when(revisit, F.lit("revisit")).otherwise(F.lit("response"))),
        line("WARC-Record-ID", record_id(F.col("id"))),
        line("WARC-Target-URI", F.regexp_replace("url", r"[\x00-\x20]+", "%20")),
        line("WARC-Date", F.date_format("at", "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), base32("sha1"))),
        line("WARC-Refers-To", F.when(revisit, record_id(F.col("first")))),
        line("WARC-Profile", F.when(revisit, F.lit(REVISIT_PROFILE))),
        F.lit("Content-Type: application/http; msgtype=response\r\n"),
        line("Content-Length", F.octet_length(block).cast("string")), F.lit("\r\n"), block)
    joined.select(record.alias("value")).write.option("lineSep", "\r\n\r\n").options(
        maxRecordsPerFile=records_per_file, compression="gzip").text(path)


def url_key(url: str) -> str:
    """Sort key of a URL: host labels from the top domain down, then path and query, in lower case."""
    try:
        parts = urlsplit(url)
    except ValueError:
        return url.lower()
    host = ",".join(reversed(parts.netloc.rpartition("@")[2].split(".")))
    return f"{host}){parts.path or '/'}{'?' if parts.query else ''}{parts.query}".lower()


def _headers(data: memoryview | bytes, start: int, end: int) -> dict[str, str]:
    lines = bytes(data[start:end]).decode("utf-8", "replace").split("\r\n")[1:]
    return {name.lower(): value for name, _, value in (line.partition(": ") for line in lines)}


def _number(record_id: str | None) -> int | None:
    digits = (record_id or "").removeprefix("<urn:page:").removesuffix(">")
    return int(digits) if digits else None


def read_records(archive: str, data: bytes) -> Iterator[tuple]:
    """The captures of one archive, digests taken from the stored payload where there is one."""
    at = 0
    while at < len(data):
        head = data.index(b"\r\n\r\n", at)
        warc = _headers(data, at, head)
        begin, end = head + 4, head + 4 + int(warc["content-length"])
        body = data.index(b"\r\n\r\n", begin) + 4
        http = _headers(data, begin, body - 4)
        kind, url = warc["warc-type"], warc.get("warc-target-uri")
        if kind == "response":
            payload = data[body:end]
            size, digest = len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode()
        else:
            size, digest = int(http["content-length"]), warc["warc-payload-digest"].removeprefix("sha1:")
        stamp = "".join(c for c in warc["warc-date"] if c.isdigit())
        yield (url_key(url or ""), stamp, _number(warc["warc-record-id"]), url, kind, size, digest,
               _number(warc.get("warc-refers-to")), archive, at)
        at = end + 4


def loser_tree_merge(runs: list[list], key: Callable) -> Iterator:
    """Merge sorted runs. Each inner node keeps the loser of its match; only the winner's path is replayed."""
    k = len(runs)
    if not k:
        return
    positions = [0] * k

    def head(run: int) -> tuple:
        """Exhausted runs lose every match; equal keys go to the earlier run."""
        done = positions[run] >= len(runs[run])
        return (done, () if done else key(runs[run][positions[run]]), run)

    losers: list = [None] * k
    heads = [head(run) for run in range(k)]
    winners = [None] * k + heads
    for node in range(k - 1, 0, -1):
        a, b = winners[2 * node], winners[2 * node + 1]
        winners[node], losers[node] = (a, b) if a < b else (b, a)
    winner = winners[1] if k > 1 else heads[0]
    while not winner[0]:
        run = winner[2]
        yield runs[run][positions[run]]
        positions[run] += 1
        winner, node = head(run), (run + k) // 2
        while node:
            if losers[node] < winner:
                winner, losers[node] = losers[node], winner
            node //= 2


def capture_key(capture: tuple) -> tuple:
    """URL key, time, page number (missing ones first), place in the archives."""
    return capture[0], capture[1], capture[2] is not None, capture[2] or 0, capture[8], capture[9]


def read_capture_history(spark: SparkSession, path: str, work_dir: str) -> DataFrame:
    """All captures under ``path``, ordered by URL key and time across the result's partitions.

    Columns: url_key, timestamp (14 digits), page_id, url, record_type, payload_bytes, payload_digest,
    refers_to, archive, record_offset (in the uncompressed archive). Size and digest are those of the full payload, for revisits too.
    ``work_dir`` is a new folder that all executors share; it receives the runs.
    """
    def batch_of(captures: list[tuple]) -> pa.RecordBatch:
        columns = list(zip(*captures)) or [[]] * len(CAPTURE_SCHEMA)
        return pa.record_batch([pa.array(c, f.type) for c, f in zip(columns, CAPTURE_SCHEMA)], schema=CAPTURE_SCHEMA)

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                archive, data = batch.column(0)[i].as_py(), gzip.decompress(batch.column(1)[i].as_py())
                yield batch_of(sorted(read_records(archive, data), key=capture_key))

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts: dict[str, list] = {}
        for batch in batches:
            for capture in zip(*(c.to_pylist() for c in batch.columns)):
                parts.setdefault(capture[8], []).append(capture)
        merged = loser_tree_merge(list(parts.values()), capture_key)
        while block := [c for _, c in zip(range(10_000), merged)]:
            yield batch_of(block)

    files = spark.read.format("binaryFile").load(path).select("path", "content")
    files.mapInArrow(runs, CAPTURE_DDL).write.parquet(f"{work_dir}/runs")
    stored = spark.read.schema(CAPTURE_DDL).parquet(f"{work_dir}/runs")
    key = ["url_key", "timestamp", "page_id", "archive", "record_offset"]
    # Inside a range the parts of each run are brought together, in the run's own order.
    ranges = stored.repartitionByRange(*key).sortWithinPartitions("archive", *key[:3], "record_offset")
    return ranges.mapInArrow(merge, CAPTURE_DDL)
