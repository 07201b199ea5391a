"""Web pages as WARC archives, and a reader that salvages damaged ones.

The writer puts each page into a ``response`` record; a page whose payload equals
that of a page with a smaller id becomes a ``revisit`` that refers to it and holds
no payload. Archives are plain WARC/1.1 files.

The reader checks each record's length and digest. Where a check fails, it looks
for the next place with a valid record, or a valid gzip member that holds one,
goes on from there, and reports the bytes between as a gap. One damaged record
thus costs only itself. A gzip member may hold any number of records; each of them,
and each gap between them, has the member's offset.

A null page has an empty payload. Rows that repeat the smallest id of a payload are
all responses; a null id counts as larger than others and comes back as null.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopscope.llm.pairs import small_side
from shopscope.session import work_path
from shopscope.sources.tables import table_path

RECORDS_PER_ARCHIVE = 5000
_GZIP = b"\x1f\x8b\x08"
_NEXT = re.compile(rb"WARC/1\.[01]\r\n|\x1f\x8b\x08")
_RECORDS = ("archive string, offset long, record_type string, page_id long, url string, refers_to long, "
            "payload_bytes long, payload_digest string")


def _digest(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def _record(page_id: int | None, url: str | None, html: str | None, first: int | None, date: str) -> str:
    """One record, without its last line feed."""
    payload = (html or "").encode()
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block += b"" if first is not None else payload
    lines = ["WARC/1.1", f"WARC-Type: {'response' if first is None else 'revisit'}",
             f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>", f"WARC-Date: {date}"]
    if url is not None:
        lines.append("WARC-Target-URI: " + re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url))
    if first is not None:
        lines += [f"WARC-Refers-To: <urn:page:{first}>",
                  "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    lines += [f"WARC-Payload-Digest: sha1:{_digest(payload)}", f"WARC-Block-Digest: sha1:{_digest(block)}",
              "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(lines) + "\r\n\r\n" + block.decode() + "\r\n\r"


def write_archives(pages: DataFrame, path: str, least: int = 0, date: str = "1970-01-01T00:00:00Z") -> None:
    """Write ``pages`` (``page_id, url, html``) as WARC files below ``path``.

    Payloads under ``least`` bytes are always stored in full.
    """
    pages = pages.select("page_id", "url", "html")
    html = F.coalesce("html", F.lit(""))
    keyed = pages.withColumn("digest", F.sha2(html, 256))
    repeated = small_side(
        keyed.filter(F.octet_length(html) >= least).groupBy("digest")
        .agg(F.min("page_id").alias("first"), F.count(F.lit(1)).alias("n")).filter("n > 1").drop("n"))
    keyed = keyed.join(repeated, "digest", "left").select(
        "page_id", "url", "html", F.when(~F.col("page_id").eqNullSafe(F.col("first")), F.col("first")).alias("first"))

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 500):
                rows = zip(*(c.to_pylist() for c in batch.slice(start, 500).columns))
                yield pa.RecordBatch.from_arrays([pa.array([_record(*r, date) for r in rows], pa.string())], ["value"])

    keyed.mapInArrow(records, "value string").write.option("maxRecordsPerFile", RECORDS_PER_ARCHIVE).text(path)


def _unpack(raw: bytes, at: int) -> tuple[bytes, int] | None:
    """Content and end of the gzip member at ``at``, or nothing if it is damaged."""
    member, fed, parts = zlib.decompressobj(31), at, []
    try:
        while not member.eof and fed < len(raw):
            parts.append(member.decompress(raw[fed: fed + 65536]))
            fed = min(fed + 65536, len(raw))
    except zlib.error:
        return None
    return (b"".join(parts), fed - len(member.unused_data)) if member.eof else None


def parse_record(raw: bytes, at: int) -> tuple[dict[str, str], bytes, int] | None:
    """Headers, block and end of the plain record at ``at``, or nothing if a check fails."""
    if raw.startswith(_GZIP, at):
        return None
    head = raw.find(b"\r\n\r\n", at)
    if head < 0 or not _NEXT.match(raw, at):
        return None
    lines = [x.partition(":") for x in raw[at:head].decode("utf-8", "replace").split("\r\n")[1:]]
    headers = {name.strip().lower(): value.strip() for name, _, value in lines}
    if not re.fullmatch("[0-9]{1,18}", headers.get("content-length", "")):
        return None
    end = head + 4 + int(headers["content-length"])
    block = raw[head + 4: end]
    digest = headers.get("warc-block-digest")
    if end > len(raw) or (_digest(block) != digest.removeprefix("sha1:") if digest else raw[end: end + 4] != b"\r\n\r\n"):
        return None
    return headers, block, end + 4 if raw.startswith(b"\r\n\r\n", end) else end


def salvage(raw: bytes, packed: bool = True) -> Iterator[tuple[int, int, dict[str, str] | None, bytes]]:
    """``(start, end, headers, block)`` of each valid record; gaps have no headers.

    What lies in a gzip member starts and ends with the member, but a gap in it ends
    as many bytes after the member's start as it has when unpacked. Members are
    looked for if ``packed``, and not within members.
    """
    at = gap = 0
    while at < len(raw):
        found, end = [], at
        if packed and raw.startswith(_GZIP, at):
            content, end = _unpack(raw, at) or (b"", at)
            found = [(at, end if headers else at + stop - start, headers, block)
                     for start, stop, headers, block in salvage(content, packed=False)]
            # a member without a valid record is no part of an archive
            found = found if any(headers for _, _, headers, _ in found) else []
        elif record := parse_record(raw, at):
            headers, block, end = record
            found = [(at, end, headers, block)]
        if found:
            if gap < at:
                yield gap, at, None, b""
            yield from found
            at = gap = end
        else:
            following = _NEXT.search(raw, at + 1)
            at = following.start() if following else len(raw)
    if gap < len(raw):
        yield gap, len(raw), None, b""


def _page(value: str | None) -> int | None:
    found = re.fullmatch("<urn:page:(-?[0-9]+)>", value or "")
    return int(found[1]) if found else None


def read_archives(spark: SparkSession, path: str, payload: bool = True) -> DataFrame:
    """One row for each record, and one with type ``gap`` for each run of unreadable bytes.

    A gap's ``payload_bytes`` is its length. A revisit has the length and digest of
    the payload it stands for, but no ``payload``.
    """
    names = [*(x.split()[0] for x in _RECORDS.split(", ")), *["payload"] * payload]

    def rows(archive: str, raw: bytes) -> Iterator[tuple]:
        for start, end, headers, block in salvage(raw):
            if headers is None:
                yield archive, start, "gap", None, None, None, end - start, None, None
                continue
            http, _, body = block.partition(b"\r\n\r\n")
            kind = headers.get("warc-type")
            size, digest = len(body), _digest(body)
            if kind == "revisit":
                told = re.search(rb"(?i)\ncontent-length: *([0-9]+)", http)
                size, digest, body = int(told[1]) if told else None, headers.get("warc-payload-digest", "").removeprefix("sha1:"), None
            yield (archive, start, kind, _page(headers.get("warc-record-id")), headers.get("warc-target-uri"),
                   _page(headers.get("warc-refers-to")), size, digest, body)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive, content in zip(batch.column("path"), batch.column("content")):
                found, held = [], 0
                for row in rows(archive.as_py(), content.as_py() or b""):
                    found.append(row[: len(names)])
                    held += len(row[-1] or b"") + 100
                    if held > 8 << 20:
                        yield batch_of(found)
                        found, held = [], 0
                yield batch_of(found)

    def batch_of(found: list[tuple]) -> pa.RecordBatch:
        kinds = [pa.string(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.binary()]
        columns = list(zip(*found)) or [()] * len(names)
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)

    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return files.mapInArrow(read, _RECORDS + ", payload binary" * payload)


def page_archives(spark: SparkSession, root: str) -> DataFrame:
    """Write all pages of a dataset folder as archives in the shared folder, and list what they hold."""
    path = work_path(spark, "warc", uuid.uuid4().hex)
    write_archives(spark.read.parquet(table_path(root, "pages")), path)
    return read_archives(spark, path, payload=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
