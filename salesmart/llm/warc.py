"""Web pages as WARC archives, and capture histories merged from them.

Spark's text writer stores one WARC record per page, so tasks can fail and be
repeated without leaving half-written archives. Every record is compressed on its
own, so the index gives the bytes from which a single capture can be unpacked. Pages with equal content are
stored once; later ones become revisit records. Reading an archive gives an
index run, sorted by URL key and time. Runs are dealt out by key range, and
each task joins the runs that reach it with a loser tree, which yields every
URL's captures in order across all archives.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm.storage import stored

#: Records per archive file; a reader holds one file in memory.
RECORDS_PER_FILE = 2000
#: Time stamp of captures whose table has no column ``captured_at``.
DEFAULT_TIME = "1970-01-01T00:00:00Z"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
INDEX_SCHEMA = ("url_key string, captured_at string, page_id long, payload_bytes long, payload_digest string, "
                "record_type string, refers_to long, archive string, offset long, length long")


def base32_sha1(payload: Column) -> Column:
    """SHA-1 of a binary column in upper-case base32, as archives write it."""
    digest = F.sha1(payload)
    digits = F.concat(*(F.lpad(F.conv(F.substring(digest, 5 * i + 1, 5), 16, 32), 4, "0") for i in range(8)))
    return F.translate(digits, "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def write_archives(pages: DataFrame, path: str, smallest_revisit: int = 0, records_per_file: int = RECORDS_PER_FILE) -> None:
    """Write one record per row of ``pages`` to gzipped WARC files under ``path``.

    The payload is ``html`` in UTF-8, null counts as empty. Of pages with equal
    payloads of at least ``smallest_revisit`` bytes, the smallest ``page_id`` is
    stored as a response, and so are rows that repeat this id; the others become
    revisit records that refer to it. A null id never is the smallest unless all
    are null. Line breaks in a URL are percent-encoded, a null URL is written as
    an empty one. An optional column ``captured_at`` (ISO 8601 text) dates the records.
    """
    spark = pages.sparkSession
    captured = F.coalesce("captured_at", F.lit(DEFAULT_TIME)) if "captured_at" in pages.columns else F.lit(DEFAULT_TIME)
    uri = F.coalesce(F.replace(F.replace("url", F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A")), F.lit(""))
    payload = F.coalesce("html", F.lit(""))
    rows = pages.select("page_id", uri.alias("uri"), captured.alias("at"), payload.alias("payload"),
                        base32_sha1(payload.cast("binary")).alias("digest"), F.octet_length(payload).alias("bytes"))
    copies = (rows.where(F.col("bytes") >= smallest_revisit).groupBy("digest")
              .agg(F.min("page_id").alias("original"), F.count("*").alias("n")).where("n > 1").drop("n"))
    rows = rows.join(stored(copies, "warc-copies"), "digest", "left")
    revisit = F.col("original").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("original")) & (F.col("bytes") >= smallest_revisit)
    page = lambda c: F.concat(F.lit("<urn:page:"), F.coalesce(F.col(c).cast("string"), F.lit("")), F.lit(">"))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.col("bytes").cast("string"), F.lit("\r\n\r\n"))
    block = F.when(revisit, http).otherwise(F.concat(http, "payload"))
    extra = F.when(revisit, F.concat(F.lit(f"WARC-Profile: {REVISIT_PROFILE}\r\nWARC-Refers-To: "), page("original"), F.lit("\r\n"))).otherwise("")
    record = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: "), F.when(revisit, "revisit").otherwise("response"),
        F.lit("\r\nWARC-Record-ID: "), page("page_id"), F.lit("\r\nWARC-Date: "), F.col("at"),
        F.lit("\r\nWARC-Target-URI: "), F.col("uri"), F.lit("\r\nWARC-Payload-Digest: sha1:"), F.col("digest"), F.lit("\r\n"), extra,
        F.lit("Content-Type: application/http; msgtype=response\r\nContent-Length: "), F.octet_length(block).cast("string"),
        F.lit("\r\n\r\n"), block, F.lit("\r\n\r\n"))

    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([_packed(r.as_py()) for r in batch.column(0)], pa.binary())], ["value"])

    # The text writer ends each record with the zero byte that _packed leaves out.
    rows.select(record.cast("binary").alias("value")).mapInArrow(compress, "value binary").select(F.col("value").cast("string")).write.options(
        compression="none", lineSep="\0", maxRecordsPerFile=records_per_file).text(path)


def _packed(record: bytes) -> bytes:
    """A record as a gzip member without its last byte, which is zero.

    The last byte belongs to the record's size; from 16 MB on it can differ, so an
    empty member follows.
    """
    packed = gzip.compress(record, 6, mtime=0)
    return (packed if packed[-1] == 0 else packed + gzip.compress(b"", mtime=0))[:-1]


def _members(raw: bytes) -> Iterator[tuple[int, int, bytes]]:
    """Start, end and content of every gzip member that is not empty."""
    at, view = 0, memoryview(raw)
    while at < len(raw):
        reader, start, parts = zlib.decompressobj(31), at, []
        while not reader.eof:
            if at >= len(raw):
                raise ValueError("the archive ends within a record")
            parts.append(reader.decompress(view[at:at + 65536]))
            at = min(at + 65536, len(raw))
        at -= len(reader.unused_data)
        if data := b"".join(parts):
            yield start, at, data


def url_key(url: str) -> str:
    """Sort key of a URL: host labels in reverse, then path and query, without scheme and fragment."""
    rest = url.partition("://")[2].partition("#")[0]
    cut = min((i for i in map(rest.find, "/?") if i >= 0), default=len(rest))
    return ",".join(reversed(rest[:cut].lower().split("."))) + ")" + rest[cut:]


def parse_archive(raw: bytes, name: str) -> list[tuple]:
    """Index rows of one archive, sorted by URL key and time.

    Payload sizes and digests of responses come from the payload itself, those
    of revisits from their headers.
    """
    out = []
    page_of = lambda v: int(i) if (i := v.removeprefix("<urn:page:").removesuffix(">")) else None
    for at, after, data in _members(raw):
        body = data.index(b"\r\n\r\n") + 4
        fields = dict(line.split(": ", 1) for line in data[:body - 4].decode().split("\r\n")[1:])
        end = body + int(fields["Content-Length"])
        payload = data.index(b"\r\n\r\n", body, end) + 4
        kind = fields["WARC-Type"]
        if kind == "revisit":
            http = dict(line.split(": ", 1) for line in data[body:payload - 4].decode().split("\r\n")[1:])
            size, digest = int(http["Content-Length"]), fields["WARC-Payload-Digest"].removeprefix("sha1:")
        else:
            size, digest = end - payload, base64.b32encode(hashlib.sha1(memoryview(data)[payload:end]).digest()).decode()
        refers_to = page_of(fields["WARC-Refers-To"]) if "WARC-Refers-To" in fields else None
        out.append((url_key(fields["WARC-Target-URI"]), fields["WARC-Date"], page_of(fields["WARC-Record-ID"]), size, digest, kind, refers_to, name, at, after - at))
    return sorted(out, key=_order)


def _order(row: tuple) -> tuple:
    return row[0], row[1], row[2] is not None, row[2] or 0


def merge_runs(runs: list[list[tuple]]) -> Iterator[tuple]:
    """All rows of sorted runs in order, by a loser tree over the runs' heads.

    The tree's inner nodes keep the run that lost there, so each row taken costs
    one comparison per level.
    """
    k = len(runs)
    places = [0] * k
    heads = [_order(run[0]) if run else None for run in runs]

    def beats(a: int, b: int) -> bool:
        if heads[a] is None or heads[b] is None:
            return heads[b] is None and heads[a] is not None
        return heads[a] < heads[b]

    losers = [-1] * k
    for run in range(k):
        node, winner = (run + k) // 2, run
        while node > 0:
            if losers[node] < 0:
                losers[node], winner = winner, -1
                break
            if beats(losers[node], winner):
                losers[node], winner = winner, losers[node]
            node //= 2
        if winner >= 0:
            losers[0] = winner
    while k and heads[winner := losers[0]] is not None:
        yield runs[winner][places[winner]]
        places[winner] += 1
        own = runs[winner]
        heads[winner] = _order(own[places[winner]]) if places[winner] < len(own) else None
        node = (winner + k) // 2
        while node > 0:
            if beats(losers[node], winner):
                losers[node], winner = winner, losers[node]
            node //= 2
        losers[0] = winner


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), schema.types, strict=True)], schema.names)


_ARROW_SCHEMA = pa.schema([(c.split()[0], pa.int64() if c.split()[1] == "long" else pa.string()) for c in INDEX_SCHEMA.split(", ")])


def capture_history(spark: SparkSession, path: str) -> DataFrame:
    """Every capture in the archives under ``path``, ordered by URL key, time and page.

    One row per record, with payload size and digest, record type, the page that
    a revisit refers to, and where the record lies: ``length`` bytes of ``archive``
    from ``offset`` on unpack to this record alone.
    """

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, raw in zip(batch.column("path"), batch.column("content"), strict=True):
                if rows := parse_archive(raw.as_py(), name.as_py()):
                    yield _batch(rows, _ARROW_SCHEMA)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs: list[list[tuple]] = []
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                # Rows of one archive arrive in order: a smaller one begins the next run.
                if not runs or _order(row) < _order(runs[-1][-1]):
                    runs.append([])
                runs[-1].append(row)
        chunk: list[tuple] = []
        for row in merge_runs(runs):
            chunk.append(row)
            if len(chunk) == 10_000:
                yield _batch(chunk, _ARROW_SCHEMA)
                chunk = []
        if chunk:
            yield _batch(chunk, _ARROW_SCHEMA)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path).select("path", "content")
    runs = stored(files.mapInArrow(index, INDEX_SCHEMA), "warc-runs")
    return runs.repartitionByRange("url_key", "captured_at", "page_id").mapInArrow(merge, INDEX_SCHEMA)
