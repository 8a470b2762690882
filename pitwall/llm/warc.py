"""Web archives (WARC) and a globally ordered index of their captures.

Pages are written as gzip-compressed WARC records. A payload that occurs more than once is
stored once, as a response; the other captures become revisit records that refer to it.
Reading the archives back gives a capture index. Each archive is one run of it; the runs are
sorted on their own and merged with a loser tree by URL key and time.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import zlib
from collections.abc import Iterator
from datetime import datetime, timedelta
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.llm.arrow import small_pieces
from pitwall.llm.files import read_files, write_records
from pitwall.session import shared_dir

EPOCH = datetime(1970, 1, 1)
ID_PREFIX = "urn:page:"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
CAPTURE = ("url_key string, captured_at timestamp, page_id long, url string, record_type string, "
           "refers_to long, payload_bytes long, payload_digest string, file string, "
           "record_start long, record_bytes long")


def digest_of(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def url_key(url: str | None) -> str:
    """Sort key of a URL: host labels in reverse order, then port, path and query, lower
    case, without scheme. URLs that cannot be split are their own key; null gives ''."""
    if not url:
        return ""
    try:
        parts = urlsplit(url.strip())
        host = ",".join(reversed((parts.hostname or "").split(".")))
        port = f":{parts.port}" if parts.port else ""
    except ValueError:
        return url.lower()
    return f"{host}{port}){parts.path or '/'}{'?' + parts.query if parts.query else ''}".lower()


def record(page_id: int, url: str | None, micros: int, payload: bytes, refers_to: int | None) -> bytes:
    """One compressed record. A revisit holds the HTTP head of its page without the payload."""
    http = ("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {len(payload)}\r\n\r\n").encode()
    block = http if refers_to is not None else http + payload
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
            f"WARC-Record-ID: <{ID_PREFIX}{page_id}>", f"WARC-Date: {(EPOCH + timedelta(microseconds=micros)).isoformat()}Z",
            f"WARC-Payload-Digest: sha1:{digest_of(payload)}",
            "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    if url is not None:
        head.append("WARC-Target-URI: " + url.replace("\r", "%0D").replace("\n", "%0A"))
    if refers_to is not None:
        head += [f"WARC-Profile: {REVISIT_PROFILE}", f"WARC-Refers-To: <{ID_PREFIX}{refers_to}>"]
    data = gzip.compress("\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n", 6, mtime=0)
    # A gzip member ends with its length, high byte last. That byte is zero below 16 MB; an
    # empty member after a longer record restores that, as the writer supplies the last byte.
    return (data if data[-1] == 0 else data + gzip.compress(b"", mtime=0))[:-1]


def write_archives(pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url",
                   html_col: str = "html", captured_at: Column | None = None,
                   revisit_bytes: int = 0) -> None:
    """Write one record per row of `pages` into archives below `path`.

    Of pages with equal payloads of at least `revisit_bytes` bytes, the one with the largest
    id is a response and the others revisit it. Null html is an empty payload, a null URL
    leaves its header out. `captured_at` is a timestamp expression over `pages`; captures
    without a time get the start of 1970. Ids must be unique and not
    null. Other columns are ignored.
    """
    shared_dir(pages.sparkSession)
    time = F.lit(None).cast("timestamp") if captured_at is None else captured_at
    captures = pages.select(F.col(id_col).cast("long").alias("page_id"), F.col(url_col).alias("url"),
                            F.coalesce(F.col(html_col), F.lit("")).alias("html"),
                            F.coalesce(F.unix_micros(time), F.lit(0)).alias("micros"))
    payloads = captures.filter(F.octet_length("html") >= revisit_bytes).select(
        "page_id", F.unhex(F.sha2("html", 256)).alias("payload")).checkpoint(eager=True)
    copied = (payloads.groupBy("payload").agg(F.max("page_id").alias("refers_to"),
                                              F.count(F.lit(1)).alias("n"))
              .filter("n > 1").select("payload", "refers_to").checkpoint(eager=True))
    revisits = (payloads.join(copied, "payload").filter("page_id <> refers_to")
                .select("page_id", "refers_to"))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_pieces(batches, "html"):
            rows = zip(*(batch.column(c).to_pylist() for c in ("page_id", "url", "micros", "html", "refers_to")))
            yield pa.RecordBatch.from_arrays(
                [pa.array((record(i, u, t, h.encode(), r) for i, u, t, h, r in rows), pa.binary())],
                ["record"])

    rows = captures.join(revisits, "page_id", "left")
    write_records(rows.mapInArrow(pack, "record binary"), "record", path)


def records(archive: bytes) -> Iterator[tuple[int, int, bytes]]:
    """Start, length and uncompressed bytes of every record of an archive."""
    at = 0
    while at < len(archive):
        start, member, parts = at, zlib.decompressobj(wbits=31), []
        while not member.eof and at < len(archive):
            piece = archive[at:at + 8192]
            parts.append(member.decompress(piece))
            at += len(piece) - len(member.unused_data)
        if data := b"".join(parts):
            yield start, at - start, data


def parse(data: bytes) -> dict:
    """Headers and payload of an uncompressed record; header names in lower case."""
    head, _, block = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    found = {name.lower(): value for name, value in fields.items()}
    http, _, payload = block[:int(found["content-length"])].partition(b"\r\n\r\n")
    length = [x for x in http.decode().split("\r\n") if x.lower().startswith("content-length: ")]
    return found | {"payload": payload, "payload-length": int(length[0].split(": ")[1])}


def page_number(uri: str) -> int:
    return int(uri.strip("<>").removeprefix(ID_PREFIX))


def capture(file: str, start: int, size: int, data: bytes) -> tuple:
    """The index row of a record. The digest of a response is taken from its payload, that
    of a revisit, which has none, from its header."""
    r = parse(data)
    url, refers_to = r.get("warc-target-uri"), r.get("warc-refers-to")
    return (url_key(url), datetime.fromisoformat(r["warc-date"]), page_number(r["warc-record-id"]), url,
            r["warc-type"], page_number(refers_to) if refers_to else None, r["payload-length"],
            r["warc-payload-digest"].removeprefix("sha1:") if refers_to else digest_of(r["payload"]),
            file, start, size)


def merge_runs(runs: list[list]) -> Iterator:
    """Merge ascending runs with a loser tree.

    Each inner node keeps the loser of the match between its two sides, so replacing the
    overall winner by the next item of its run costs one match per level.
    """
    rest = [iter(run) for run in runs]
    heads = [next(r, None) for r in rest]  # None: the run is used up
    losers = [-1] * len(runs)
    winner = -1

    def play(run: int) -> int:
        node = (run + len(runs)) // 2
        while node:
            other = losers[node]
            if other < 0:  # the first to arrive waits for the other side
                losers[node] = run
                return -1
            if heads[run] is None or heads[other] is not None and heads[other] < heads[run]:
                losers[node], run = run, other
            node //= 2
        return run

    for run in range(len(runs)):
        winner = max(winner, play(run))
    while runs and heads[winner] is not None:
        yield heads[winner]
        heads[winner] = next(rest[winner], None)
        winner = play(winner)


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """Capture histories of the archives below `path`, one row per record (see `CAPTURE`),
    in global order of URL key, time and page id: partitions follow one another in that
    order, and so do the rows in each.

    Every archive is a run. Its captures are sorted on their own, cut at the same key ranges
    as all others, and each range merges its part of every run.
    """
    names = [field.split()[0] for field in CAPTURE.split(", ")]
    order = ["url_key", "captured_at", "page_id"]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, content in zip(batch.column("file").to_pylist(), batch.column("content")):
                run = sorted((capture(file, *r) for r in records(content.as_py())), key=lambda c: c[:3])
                yield pa.RecordBatch.from_pylist([dict(zip(names, c)) for c in run], schema)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = pa.Table.from_batches(batches, schema)
        runs: dict[str, list] = {}
        for row, (file, *key) in enumerate(zip(*(part.column(c).to_pylist() for c in ["file", *order]))):
            runs.setdefault(file, []).append((*key, row))
        merged = [item[-1] for item in merge_runs(list(runs.values()))]
        yield from part.take(pa.array(merged, pa.int64())).to_batches()

    schema = pa.schema([(n, {"string": pa.string(), "long": pa.int64(),
                             "timestamp": pa.timestamp("us", "UTC")}[kind])
                        for n, kind in (field.split() for field in CAPTURE.split(", "))])
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return (read_files(spark, path).mapInArrow(scan, CAPTURE)
            .repartitionByRange(parts, *order).sortWithinPartitions("file", *order)
            .mapInArrow(merge, CAPTURE))
