"""Web archives: writing records, and giving every record its own gzip member.

Spark's text writer makes archives that are one gzip stream each, which can
only be read from the start. ``normalise_archives`` inflates such a stream
once and rewrites every record as a member of its own, with an index of
offsets beside it, so that single records can be read.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import uuid
import zlib
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

LINE = "\r\n"
RECORD_END = "\r\n\r\n"
RECORDS_PER_FILE = 5_000
READ_BYTES = 1 << 20
GZIP_LEVEL = 1


def payload_digest(payload: Column) -> Column:
    """SHA-1 of a text in upper-case base32: every five hex digits make four of base 32."""
    digits = F.sha1(payload)
    groups = F.transform(
        F.sequence(F.lit(0), F.lit(7)), lambda i: F.lpad(F.conv(F.substr(digits, i * 5 + 1, F.lit(5)), 16, 32), 4, "0")
    )
    return F.translate(F.array_join(groups, ""), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


# What a revisit record has in common with the one it refers to, as the WARC format names it.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def write_archives(
    pages: DataFrame,
    out_dir: str,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
    min_revisit_bytes: int = 0,
    captured_at: str = "1970-01-01T00:00:00Z",
) -> None:
    """Write one WARC record per page into gzip archives below ``out_dir``.

    Of pages with equal payloads of at least ``min_revisit_bytes`` bytes, the
    one with the largest id is stored in full and the others as revisits of
    it. Rows that share that largest id and the payload are all stored in
    full. A null page has an empty payload; a page without an id counts as
    the smallest. Line breaks and blanks in addresses are escaped.
    """
    payload = F.coalesce(F.col(html_col), F.lit(""))
    records = pages.select(
        F.col(id_col).cast("long").alias("id"),
        F.regexp_replace(F.coalesce(F.col(url_col), F.lit("")), "[\\x00-\\x20]", "%20").alias("url"),
        payload.alias("payload"),
        F.octet_length(payload).alias("size"),
        payload_digest(payload).alias("digest"),
    )
    latest = records.groupBy("digest").agg(F.max("id").alias("latest"), F.count("*").alias("copies"))
    latest = latest.where("copies > 1").drop("copies")
    again = (F.col("size") >= min_revisit_bytes) & F.col("latest").isNotNull() & ~F.col("id").eqNullSafe(F.col("latest"))
    joined = records.join(latest, "digest", "left").withColumn("again", again)
    web = F.concat(F.lit("HTTP/1.1 200 OK"), F.lit(LINE), F.lit("Content-Type: text/html; charset=utf-8"), F.lit(RECORD_END))
    body = F.concat(web, F.when(F.col("again"), "").otherwise(F.col("payload")))
    name = lambda column: F.concat(F.lit("<urn:page:"), F.coalesce(column.cast("string"), F.lit("")), F.lit(">"))
    head = F.concat_ws(
        LINE,
        F.lit("WARC/1.1"),
        F.concat(F.lit("WARC-Type: "), F.when(F.col("again"), "revisit").otherwise("response")),
        F.concat(F.lit("WARC-Record-ID: "), name(F.col("id"))),
        F.when(F.col("again"), F.concat(F.lit("WARC-Refers-To: "), name(F.col("latest")))),
        F.when(F.col("again"), F.lit(f"WARC-Profile: {REVISIT_PROFILE}")),
        F.concat(F.lit("WARC-Target-URI: "), F.col("url")),
        F.lit(f"WARC-Date: {captured_at}"),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), F.col("digest")),
        F.concat(F.lit("Payload-Length: "), F.col("size")),
        F.lit("Content-Type: application/http; msgtype=response"),
        F.concat(F.lit("Content-Length: "), F.octet_length(body)),
    )
    text = joined.select(F.concat(head, F.lit(RECORD_END), body).alias("value"))
    text.write.option("lineSep", RECORD_END).option("compression", "gzip").option(
        "maxRecordsPerFile", RECORDS_PER_FILE
    ).text(out_dir)


def open_store(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or address, and the path in it."""
    if path.startswith("file:"):
        return fs.LocalFileSystem(), "/" + path[5:].lstrip("/")
    return fs.FileSystem.from_uri(path)


class RecordStream:
    """Reads WARC records one by one from a stream of bytes."""

    def __init__(self, read: Callable[[], bytes]):
        self.read, self.held = read, bytearray()

    def fill(self, enough: Callable[[], bool]) -> bool:
        while not enough():
            more = self.read()
            if not more:
                return False
            self.held += more
        return True

    def __iter__(self) -> Iterator[tuple[dict[str, str], bytes, int]]:
        """Headers, the whole record with its closing blank lines, and where its body starts."""
        end = RECORD_END.encode()
        while self.fill(lambda: end in self.held):
            start = self.held.index(end) + len(end)
            lines = bytes(self.held[:start]).decode().split(LINE)[1:]
            headers = dict(line.split(": ", 1) for line in lines if ": " in line)
            size = start + int(headers["Content-Length"]) + len(end)
            if not self.fill(lambda: len(self.held) >= size):
                raise ValueError("the archive ends inside a record")
            record = bytes(self.held[:size])
            del self.held[:size]
            yield headers, record, start
        if self.held:
            raise ValueError("the archive ends inside a record")


def inflated(file) -> Callable[[], bytes]:
    """Reads a gzip stream bit by bit, on through all its members."""
    state = {"inflate": zlib.decompressobj(31), "rest": b""}

    def read() -> bytes:
        while True:
            raw = state["rest"] or file.read(READ_BYTES)
            if not raw:
                return b""
            out = state["inflate"].decompress(raw, 4 * READ_BYTES)
            state["rest"] = state["inflate"].unconsumed_tail
            if state["inflate"].eof:
                state["rest"], state["inflate"] = state["inflate"].unused_data, zlib.decompressobj(31)
            if out:
                return out

    return read


def _files(spark: SparkSession, folder: str, suffix: str) -> DataFrame:
    """Paths of the files of a folder, dealt out over tasks."""
    found = spark.read.format("binaryFile").option("pathGlobFilter", f"*{suffix}").load(folder).select("path")
    return found.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "path")


def normalise_archives(spark: SparkSession, source_dir: str, out_dir: str) -> int:
    """Rewrite archives so that each record is a gzip member, with an index beside each file.

    ``x.gz`` becomes ``x.warc.gz`` and ``x.index.jsonl``, whose lines give each
    record's offset, length, id and type. Files appear under their names only
    when complete, so a task that is repeated leaves no half archive. Returns
    the number of records.
    """

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column("path").to_pylist():
                store, place = open_store(path)
                target, folder = open_store(out_dir)
                target.create_dir(folder, recursive=True)
                base = f"{folder}/{place.rsplit('/', 1)[-1].split('.')[0]}"
                unfinished, offset, index = f"{base}.{uuid.uuid4().hex}", 0, []
                with store.open_input_file(place) as file, target.open_output_stream(unfinished) as out:
                    for headers, record, _ in RecordStream(inflated(file)):
                        member = gzip.compress(record, GZIP_LEVEL, mtime=0)
                        out.write(member)
                        entry = {"offset": offset, "length": len(member)}
                        index.append(json.dumps(entry | {"id": headers["WARC-Record-ID"], "type": headers["WARC-Type"]}))
                        offset += len(member)
                with target.open_output_stream(f"{unfinished}.index") as out:
                    out.write("".join(f"{line}\n" for line in index).encode())
                target.move(f"{unfinished}.index", f"{base}.index.jsonl")
                target.move(unfinished, f"{base}.warc.gz")
                yield pa.RecordBatch.from_arrays([pa.array([len(index)], pa.int64())], names=["records"])

    written = _files(spark, source_dir, ".gz").mapInArrow(rewrite, "records long")
    return written.groupBy().sum("records").first()[0] or 0


def _page_number(name: str | None) -> int | None:
    digits = (name or "").removeprefix("<urn:page:").removesuffix(">")
    return int(digits) if digits else None


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """One row per record of normalised archives, each read at its place in the index.

    page_id, url, payload_bytes and payload_digest of the full payload,
    record_type, refers_to, and html (null for revisits). A stored payload
    whose digest differs from its header is an error.
    """
    names = ["page_id", "url", "payload_bytes", "payload_digest", "record_type", "refers_to", "html"]
    kinds = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string()]

    def record(headers: dict[str, str], raw: bytes, start: int) -> tuple:
        digest, full = headers["WARC-Payload-Digest"].removeprefix("sha1:"), headers["WARC-Type"] == "response"
        payload = raw[raw.index(RECORD_END.encode(), start) + 4 : -4] if full else None
        if full and base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
            raise ValueError(f"record {headers['WARC-Record-ID']} is damaged")
        return (
            _page_number(headers["WARC-Record-ID"]), headers["WARC-Target-URI"],
            len(payload) if full else int(headers["Payload-Length"]), digest, headers["WARC-Type"],
            _page_number(headers.get("WARC-Refers-To")), payload.decode() if full else None,
        )

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column("path").to_pylist():
                store, place = open_store(path)
                rows, size = [], 0
                with store.open_input_file(place) as index:
                    entries = [json.loads(line) for line in index.read().splitlines()]
                with store.open_input_file(place.removesuffix(".index.jsonl") + ".warc.gz") as file:
                    for entry in entries:
                        member = gzip.decompress(file.read_at(entry["length"], entry["offset"]))
                        rows += [record(*parts) for parts in RecordStream(iter([member, b""]).__next__)]
                        size += len(member)
                        if size > READ_BYTES:
                            yield _batch(rows)
                            rows, size = [], 0
                if rows:
                    yield _batch(rows)

    def _batch(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=names)

    schema = "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long, html string"
    return _files(spark, folder, ".index.jsonl").mapInArrow(read, schema)
