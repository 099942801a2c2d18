"""Web archives (WARC): writing pages, and reading archives back even where they are damaged.

Every record is a gzip member of its own.  The reader checks each one; when a
check fails it looks for the next place where a valid record begins, goes on
from there, and reports the bytes in between.
"""

from __future__ import annotations

import datetime
import zlib
from collections.abc import Iterable, Iterator
from hashlib import sha1
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm.frames import slices
from paddock.session import work_path
from paddock.sources.tables import read_table

VERSION = b"WARC/1.1"
MEMBER = b"\x1f\x8b\x08"  # how a gzip member begins
EMPTY_MEMBER = zlib.compress(b"", wbits=31)
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
REVISIT_BYTES = 1000  # smaller payloads are stored again
RECORD = ("archive string, offset long, length long, damage string, record_type string, record_id string, "
          "target string, refers_to string, payload_digest string, payload_bytes long, payload binary")


def record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """One record: the page as an HTTP response, or without its payload if it is that of page ``refers_to``."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = http + (payload if refers_to is None else b"")
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": None if url is None else "".join(c for c in url if c >= " "),
        "WARC-Refers-To": None if refers_to is None else f"<urn:page:{refers_to}>",
        "WARC-Profile": None if refers_to is None else PROFILE,
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": str(len(block)),
    }
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None)
    return VERSION + b"\r\n" + head.encode("utf-8", "replace") + b"\r\n" + block + b"\r\n\r\n"


def write_pages(pages: DataFrame, path: str, records_per_file: int = 20_000) -> None:
    """Write every row of ``pages`` (page_id, url, html) as a WARC record, in gzipped archives under ``path``.

    Of equal payloads of at least 1000 bytes only that of the largest page_id
    is stored; the others revisit it.  A null html is an empty payload.
    """
    pages = pages.select("page_id", "url", F.coalesce(F.col("html").cast("binary"), F.lit(b"")).alias("html"))
    pages = pages.withColumn("digest", F.sha1("html"))
    copies = (pages.where(F.length("html") >= REVISIT_BYTES).groupBy("digest")
              .agg(F.max("page_id").alias("kept"), F.count("*").alias("n")).where("n > 1").select("digest", "kept"))
    date = datetime.datetime.now(datetime.UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                out = []
                for row in part.to_pylist():
                    kept = row["kept"] if row["kept"] != row["page_id"] else None
                    member = zlib.compress(record(row["page_id"], row["url"], row["html"], row["digest"], kept, date), wbits=31)
                    # The writer adds the last byte, a zero, which members of 16 MB and more may lack.
                    out.append((member if not member[-1] else member + EMPTY_MEMBER)[:-1])
                yield pa.RecordBatch.from_arrays([pa.array(out, pa.binary())], names=["member"])

    # Spark's text writer puts bytes out as they are, so archives go wherever Spark can write.
    (pages.join(copies, "digest", "left").mapInArrow(members, "member binary")
     .select(F.col("member").cast("string")).write.option("lineSep", "\x00")
     .option("maxRecordsPerFile", records_per_file).text(path))


def _parse(data: bytes, start: int = 0) -> tuple[dict, int]:
    """The record at ``start`` of uncompressed data, and where it ends; ValueError says what is wrong with it."""
    if data[start:start + 7] != b"WARC/1.":
        raise ValueError("no version line")
    body = data.find(b"\r\n\r\n", start) + 4
    if body < 4:
        raise ValueError("header not ended")
    lines = data[start:body - 4].decode("utf-8", "replace").split("\r\n")[1:]
    fields = {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}
    if not fields.get("content-length", "").isdigit():
        raise ValueError("no content length")
    end = body + int(fields["content-length"])
    if data[end:end + 4] != b"\r\n\r\n":
        raise ValueError("record not ended")
    kind, digest = fields.get("warc-type"), fields.get("warc-payload-digest", "").removeprefix("sha1:") or None
    if not kind or not fields.get("warc-record-id"):
        raise ValueError("no type or id")
    block, size = data[body:end], None
    if "application/http" in fields.get("content-type", ""):
        http, _, block = block.partition(b"\r\n\r\n")
        size = next((int(v) for k, _, v in (h.partition(b":") for h in http.split(b"\r\n"))
                     if k.lower() == b"content-length" and v.strip().isdigit()), None)
    if kind != "revisit":
        size = len(block)
        if digest and len(digest) == 40 and sha1(block).hexdigest() != digest.lower():
            raise ValueError("payload differs from its digest")
    return {"record_type": kind, "record_id": fields.get("warc-record-id"), "target": fields.get("warc-target-uri"),
            "refers_to": fields.get("warc-refers-to"), "payload_digest": digest, "payload_bytes": size,
            "payload": None if kind == "revisit" else block}, end + 4


def _member(data: bytes, start: int) -> tuple[bytes, int]:
    """The content of the gzip member at ``start``, and where it ends."""
    stream, at, out = zlib.decompressobj(31), start, []
    try:
        while not stream.eof and at < len(data):
            out.append(stream.decompress(data[at:at + 8192]))
            at += 8192
    except zlib.error as error:
        raise ValueError("member does not unpack") from error
    if not stream.eof:
        raise ValueError("member not ended")
    return b"".join(out), min(at, len(data)) - len(stream.unused_data)


def _inside(content: bytes) -> Iterable[dict]:
    """The records of an unpacked gzip member and the damage between them; an error if none can be read."""
    rows, seen = read_records(content), []
    for row in rows:
        seen.append(row)
        if "damage" not in row:
            return chain(seen, rows)
    if seen:
        raise ValueError(seen[0]["damage"])
    return ()


def read_records(data: bytes) -> Iterator[dict]:
    """All records of an archive and the damaged stretches between them.

    Archives may be plain, gzipped record by record, or gzipped as a whole.
    ``offset`` and ``length`` tell where a record lies, or the gzip member that
    holds it; damage inside a member is reported with the place of the member.
    """
    at, lost, reason = 0, None, None
    while at < len(data):
        try:
            if data.startswith(MEMBER, at):
                content, end = _member(data, at)
                found = _inside(content)
            else:
                row, end = _parse(data, at)
                found = [row]
        except ValueError as error:
            if lost is None:
                lost, reason = at, str(error)
            at = min((p for p in (data.find(MEMBER, at + 1), data.find(b"WARC/1.", at + 1)) if p >= 0), default=len(data))
            continue
        if lost is not None:
            yield {"offset": lost, "length": at - lost, "damage": reason}
            lost = None
        for row in found:
            yield {**row, "offset": at, "length": end - at}
        at = end
    if lost is not None:
        yield {"offset": lost, "length": len(data) - lost, "damage": reason}


def read_archives(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """A row for every record of the archives under ``path``, and one with ``damage`` for every stretch given up.

    ``offset`` and ``length`` are bytes of the archive.  A task holds one
    archive at a time, so archives should be of a size that fits.  Without
    ``payloads`` they are checked but not returned.
    """
    schema = spark.createDataFrame([], RECORD).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_schema

        arrow = to_arrow_schema(schema)
        for batch in batches:
            for name, content in zip(batch.column(0), batch.column(1)):
                rows, size = [], 0
                for row in read_records(content.as_py()):
                    if not payloads:
                        row.pop("payload", None)
                    rows.append({"archive": name.as_py(), **row})
                    size += len(row.get("payload") or b"") + 1000
                    if size > 4 << 20:
                        yield pa.RecordBatch.from_pylist(rows, arrow)
                        rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, arrow)

    return spark.read.format("binaryFile").load(path).select("path", "content").mapInArrow(run, schema)


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Archive all pages, each distinct payload once, and list the records as read back from the archives."""
    path = work_path(spark, "pages-warc")
    write_pages(read_table(spark, root, "pages"), path)

    def page(urn: str):
        return F.regexp_extract(urn, r"^<urn:page:(-?\d+)>$", 1).try_cast("long")

    return read_archives(spark, path, payloads=False).where("damage is null").select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", page("refers_to").alias("refers_to"))
