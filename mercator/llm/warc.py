"""WARC archives: writing page records with Spark's text writer, and a reader that salvages damaged files.

The writer emits one WARC/1.1 record per page. Records whose payload (the page's
HTML in UTF-8) already exists under a smaller page id become ``revisit`` records
that refer to it and carry no payload. Records are text, and the blank lines that
end a record are the writer's line separator, so Spark writes the archives to
whatever store the path names.

The reader takes archives in any store, plain or with one gzip member per record.
When a record or member fails its checks, it looks for the next gzip member or
version line, goes on from there, and reports the bytes in between as a gap.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import work_dir

RECORD_END = "\r\n\r\n"
_VERSION_LINE = re.compile(rb"WARC/1\.[01]\r?\n")
_GZIP_START = b"\x1f\x8b\x08"
_HEX32 = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"

SALVAGED_SCHEMA = (
    "archive string, start long, end long, problem string, record_type string, page_id long, "
    "target_uri string, payload_bytes long, payload_digest string, refers_to long, payload binary"
)


def payload_digest(payload: Column) -> Column:
    """Upper-case base32 SHA-1 of a string's UTF-8 bytes."""
    digest = F.sha1(payload.cast("binary"))
    parts = [
        F.lpad(F.conv(F.substring(digest, start, 5), 16, 32), 4, "0") for start in range(1, 41, 5)
    ]
    return F.translate(F.upper(F.concat(*parts)), _HEX32, _BASE32)


def page_records(pages: DataFrame, least_payload: int = 0) -> DataFrame:
    """One record text per page row, column ``value``.

    Of pages with equal payloads of ``least_payload`` bytes or more, that with the
    smallest page id keeps its payload. Further rows with that same page id keep
    theirs too, and so does every row of a payload that only pages without an id
    have. A null HTML is an empty payload, a null URL an empty target.
    """
    rows = pages.select(
        F.col("page_id").cast("long").alias("page_id"),
        F.coalesce(F.regexp_replace("url", r"[\r\n]+", " "), F.lit("")).alias("url"),
        F.coalesce("html", F.lit("")).alias("payload"),
    ).withColumns({"digest": payload_digest(F.col("payload")), "size": F.octet_length("payload")})
    first = rows.groupBy(F.col("digest").alias("same"), F.col("size").alias("same_size")).agg(
        F.min("page_id").alias("first_id"), F.count("*").alias("copies")
    )
    # Written first, the repeated digests have a known size: while they are few, Spark
    # sends them to the pages instead of shuffling every payload.
    path = work_dir(pages.sparkSession, "repeated-payloads")
    first.where((F.col("copies") > 1) & (F.col("same_size") >= least_payload)).write.parquet(path)
    first = pages.sparkSession.read.parquet(path)
    rows = rows.join(
        first, (F.col("digest") == F.col("same")) & (F.col("size") == F.col("same_size")), "left"
    )
    revisit = F.col("first_id").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("first_id"))
    kept = F.when(revisit, "").otherwise(F.col("payload"))
    line = lambda name, value: F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit("\r\n")), F.lit(""))
    head = F.concat(
        F.lit("WARC/1.1\r\n"),
        line("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        line("WARC-Record-ID", F.concat(F.lit("<urn:page:"), F.col("page_id").cast("string"), F.lit(">"))),
        line("WARC-Refers-To", F.when(revisit, F.concat(F.lit("<urn:page:"), F.col("first_id"), F.lit(">")))),
        line("WARC-Target-URI", F.col("url")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
        line("X-Payload-Length", F.col("size").cast("string")),
        line("Content-Type", F.lit("text/html")),
        line("Content-Length", F.octet_length(kept).cast("string")),
        F.lit("\r\n"),
    )
    return rows.select(F.concat(head, kept).alias("value"))


def write_archives(pages: DataFrame, path: str, records_per_file: int = 20_000) -> None:
    """Write the pages as WARC archives into a new folder."""
    page_records(pages).write.option("lineSep", RECORD_END).option(
        "maxRecordsPerFile", records_per_file
    ).text(path)


def read_archives(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """Every record of every archive in a folder, and a row with a ``problem`` for every damaged stretch.

    ``start`` and ``end`` are byte positions in the file, in compressed bytes where
    the file is compressed. A gap's other columns are null. ``payload_bytes`` and
    ``payload_digest`` describe the full payload, also for a revisit. An archive is
    read whole by one task, so archives should stay well under a gigabyte. An empty
    file has no rows.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    files = files.where(F.col("length") > 0).select("path", "content")

    def salvage(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        columns = [field.split()[0] for field in SALVAGED_SCHEMA.split(", ")]
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"]):
                rows, held = [], 0
                for record in scan_archive(content):
                    if not payloads:
                        record["payload"] = None
                    rows.append({"archive": path} | record)
                    held += len(record.get("payload") or b"")
                    if held > 16 << 20 or len(rows) == 10_000:
                        yield pd.DataFrame(rows, columns=columns).astype(_NULLABLE)
                        rows, held = [], 0
                if rows:
                    yield pd.DataFrame(rows, columns=columns).astype(_NULLABLE)

    return files.mapInPandas(salvage, SALVAGED_SCHEMA)


_NULLABLE = {name: "Int64" for name in ("start", "end", "page_id", "payload_bytes", "refers_to")}


def scan_archive(content: bytes) -> Iterator[dict]:
    """Records of one archive in order; each unreadable stretch is one row with its first ``problem``."""
    position, gap = 0, None
    while position < len(content):
        try:
            if content.startswith(_GZIP_START, position):
                record, end = _inflate(content, position)
                parsed, used = _parse_record(record, 0)
                if record[used:].strip(b"\r\n"):
                    raise ValueError("bytes after the record")
            else:
                parsed, end = _parse_record(content, position)
        except (ValueError, zlib.error) as problem:
            end = _next_start(content, position + 1)
            gap = gap or {"start": position, "problem": str(problem)[:200]}
            gap["end"] = end
        else:
            if gap:
                yield gap
                gap = None
            yield {"start": position, "end": end, "problem": None} | parsed
        position = end
    if gap:
        yield gap


def _inflate(content: bytes, start: int, step: int = 1 << 16) -> tuple[bytes, int]:
    """The gzip member at ``start``, fed in steps so that later members aren't copied; and its end."""
    member, parts, position = zlib.decompressobj(wbits=31), [], start
    while not member.eof:
        if position >= len(content):
            raise ValueError("gzip member ends early")
        parts.append(member.decompress(content[position : position + step]))
        position += step
    return b"".join(parts), min(position, len(content)) - len(member.unused_data)


def _next_start(content: bytes, position: int) -> int:
    line = _VERSION_LINE.search(content, position)
    member = content.find(_GZIP_START, position, line.start() if line else len(content))
    return member if member >= 0 else line.start() if line else len(content)


def _parse_record(content: bytes, start: int) -> tuple[dict, int]:
    version = _VERSION_LINE.match(content, start)
    if not version:
        raise ValueError("no version line")
    head_end = content.find(b"\r\n\r\n", start)
    if head_end < 0:
        raise ValueError("header without an end")
    fields = {}
    for line in content[version.end() : head_end].split(b"\r\n"):
        name, colon, value = line.partition(b":")
        if not colon:
            raise ValueError("header line without a colon")
        fields[name.strip().lower().decode("ascii", "replace")] = value.strip().decode("utf-8", "replace")
    length = fields.get("content-length", "")
    if not length.isdigit():
        raise ValueError("no content length")
    body = head_end + 4
    end = body + int(length)
    if content[end : end + 4] != b"\r\n\r\n":
        raise ValueError("record does not end where its length says")
    payload, checked = bytes(content[body:end]), True
    if fields.get("content-type", "").lower().startswith("application/http"):
        # Crawlers keep the answer's own headers; the payload and its digest are about what follows.
        headers, _, payload = payload.partition(b"\r\n\r\n")
        # Sent in chunks, it may have been put together before it was digested.
        checked = b"transfer-encoding:" not in headers.lower()
    kind, digest = fields.get("warc-type", ""), fields.get("warc-payload-digest", "")
    method, colon, value = digest.partition(":")
    if not colon or method.lower() == "sha1":
        digest = value or digest
        if kind == "response" and checked and len(digest) == 32:
            if base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest.upper():
                raise ValueError("payload does not match its digest")
    size = fields.get("x-payload-length", "")
    return {
        "record_type": kind,
        "page_id": _page_id(fields.get("warc-record-id")),
        "target_uri": fields.get("warc-target-uri"),
        "payload_bytes": int(size) if kind == "revisit" and size.isdigit() else len(payload),
        "payload_digest": digest or None,
        "refers_to": _page_id(fields.get("warc-refers-to")),
        "payload": payload,
    }, end + 4


def _page_id(value: str | None) -> int | None:
    found = re.fullmatch(r"<urn:page:(-?\d+)>", value or "")
    return int(found[1]) if found else None
