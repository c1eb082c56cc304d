"""WARC archives of web pages, written and read in parallel.

Every task writes archives of its own and reports them; only reported files
count, so the leftovers of a failed attempt are never read. Payloads are
compressed, hashed and read back a chunk at a time. Reading gives a table of
chunks, so a record may be far larger than the memory of a task.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import re
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.storage import shared_folder, store

CHUNK = 1 << 20
ARCHIVE_BYTES = 1 << 30
READ_ROWS_BYTES = 8 << 20
CHUNKS = ("record_id string, record_type string, target_uri string, refers_to string, chunk int, data binary, "
          "payload_bytes long, payload_digest string, last boolean")
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def mark_revisits(pages: DataFrame, least_bytes: int = 1000) -> DataFrame:
    """``page_id``, ``url``, ``html`` and ``refers_to``: the page that already holds an equal payload, if any.

    Of equal payloads of at least ``least_bytes`` the page with the largest id
    holds the payload, and the others refer to it. Rows that share this largest
    id each hold it. The table of repeated payloads is written before the join,
    so Spark can split a payload that very many pages share.
    """
    html = F.coalesce("html", F.lit(""))
    rows = pages.select("page_id", "url", html.alias("html")).withColumn(
        "_payload", F.when(F.octet_length("html") >= least_bytes, F.sha2("html", 256)))
    repeated = store(
        rows.filter("_payload IS NOT NULL").groupBy("_payload")
        .agg(F.max("page_id").alias("_holder"), F.count(F.lit(1)).alias("_n")).filter("_n > 1").drop("_n"), "payloads")
    refers = F.when(~F.col("page_id").eqNullSafe(F.col("_holder")), F.col("_holder"))
    return rows.join(repeated, "_payload", "left").select("page_id", "url", "html", refers.alias("refers_to"))


def _slices(text: str) -> Iterator[bytes]:
    for i in range(0, len(text), CHUNK):
        yield text[i:i + CHUNK].encode("utf-8", "replace")


def _record_name(page_id) -> str:
    return f"<urn:page:{'' if pd.isna(page_id) else page_id}>"


def write_record(out: io.RawIOBase, page_id, url: str | None, html: str, refers_to, written: str) -> None:
    """Append one record as a gzip member: the page as an HTTP response, or a revisit with its headers alone."""
    sha, size = hashlib.sha1(), 0
    for part in _slices(html):
        sha.update(part)
        size += len(part)
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    revisit = not pd.isna(refers_to)
    fields = {
        "WARC-Type": "revisit" if revisit else "response", "WARC-Record-ID": _record_name(page_id), "WARC-Date": written,
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(sha.digest()).decode()}",
        "Content-Type": "application/http; msgtype=response", "Content-Length": len(http) + (0 if revisit else size),
    }
    if isinstance(url, str):
        fields["WARC-Target-URI"] = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url)
    if revisit:
        fields |= {"WARC-Refers-To": _record_name(refers_to), "WARC-Profile": REVISIT_PROFILE}
    with gzip.GzipFile(fileobj=out, mode="wb", compresslevel=1, mtime=0) as member:
        member.write("".join(["WARC/1.1\r\n", *(f"{k}: {v}\r\n" for k, v in fields.items()), "\r\n"]).encode() + http)
        for part in () if revisit else _slices(html):
            member.write(part)
        member.write(b"\r\n\r\n")


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write ``page_id``, ``url``, ``html``, ``refers_to`` as archives in ``folder``; return their ``path`` and ``records``.

    ``folder`` must be reachable from all executors. An empty table writes nothing.
    """
    from pyarrow import fs

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        target, root = fs.FileSystem.from_uri(folder)
        target.create_dir(root, recursive=True)
        out, path, records, done = None, "", 0, []
        for batch in batches:
            for row in batch.itertuples(index=False):
                if out is None:
                    name, records = f"pages-{uuid.uuid4().hex}.warc.gz", 0
                    path = f"{folder}/{name}"
                    out = target.open_output_stream(f"{root}/{name}", compression=None)
                write_record(out, row.page_id, row.url, row.html, row.refers_to,
                             datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ"))
                records += 1
                if out.tell() >= ARCHIVE_BYTES:
                    out.close()
                    out = None
                    done.append((path, records))
        if out is not None:
            out.close()
            done.append((path, records))
        yield pd.DataFrame(done, columns=["path", "records"])

    ids = [F.col(c).cast("string").alias(c) for c in ("page_id", "refers_to")]
    written = pages.select(ids[0], "url", "html", ids[1]).mapInPandas(write, "path string, records long")
    return store(written, "archives")


def _fields(stream: io.BufferedIOBase) -> tuple[dict[str, str], int]:
    """Header fields up to the empty line, and the bytes read."""
    fields, size = {}, 0
    while (line := stream.readline()) not in (b"\r\n", b"\n", b""):
        size += len(line)
        name, _, value = line.decode("utf-8", "replace").partition(":")
        fields[name.strip().lower()] = value.strip()
    return fields, size + len(line)


def read_records(stream: io.BufferedIOBase, chunk: int = CHUNK) -> Iterator[tuple]:
    """Rows of the chunk table for the records of one uncompressed archive stream.

    ``payload_bytes`` and ``payload_digest`` cover the payload up to and with the
    chunk, so the last chunk has those of the whole. A revisit has one row
    without data and with the figures that its headers give.
    """
    name = lambda value: value[len("<urn:page:"):-1] if value else None
    while line := stream.readline():
        if not line.startswith(b"WARC/"):
            continue
        warc, _ = _fields(stream)
        status = stream.readline()
        http, size = _fields(stream)
        left = int(warc["content-length"]) - len(status) - size
        about = name(warc["warc-record-id"]), warc["warc-type"], warc.get("warc-target-uri"), name(warc.get("warc-refers-to"))
        if warc["warc-type"] == "revisit":
            digest = base64.b32decode(warc["warc-payload-digest"].partition(":")[2]).hex()
            yield *about, 0, None, int(http["content-length"]), digest, True
            continue
        sha, total, number = hashlib.sha1(), 0, 0
        while left or not number:
            data = stream.read(min(chunk, left))
            if left and not data:
                raise EOFError(f"record {about[0]} ends early")
            sha.update(data)
            left, total = left - len(data), total + len(data)
            yield *about, number, data, total, sha.hexdigest(), not left
            number += 1


def read_archives(archives: DataFrame) -> DataFrame:
    """The chunk table of the archives at ``path``, each read as a stream by a task of its own."""
    from pyarrow import fs

    columns = [c.split()[0] for c in CHUNKS.split(", ")]

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows, size = [], 0
        for batch in batches:
            for path in batch["path"]:
                source, name = fs.FileSystem.from_uri(path)
                with source.open_input_stream(name, compression=None) as raw, gzip.GzipFile(fileobj=raw) as stream:
                    for row in read_records(io.BufferedReader(stream, CHUNK)):
                        rows.append(row)
                        size += len(row[5] or b"") + 200
                        if size >= READ_ROWS_BYTES:
                            yield pd.DataFrame(rows, columns=columns)
                            rows, size = [], 0
        if rows:
            yield pd.DataFrame(rows, columns=columns)

    return archives.select("path").repartition(max(1, archives.count())).mapInPandas(read, CHUNKS)


def archive_round_trip(pages: DataFrame, least_bytes: int = 1000) -> DataFrame:
    """Write a record per row of ``pages`` (``page_id``, ``url``, ``html``), read the archives and describe each record.

    Returns ``page_id``, ``payload_bytes``, ``payload_digest``, ``record_type``
    and ``refers_to``. A null page is an empty payload; other columns are ignored.
    """
    folder = shared_folder(pages.sparkSession, "warc")
    chunks = read_archives(write_archives(mark_revisits(pages, least_bytes), folder)).filter("last")
    as_id = lambda c: F.when(F.col(c) != "", F.col(c)).cast(pages.schema["page_id"].dataType)
    return chunks.select(as_id("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
                         as_id("refers_to").alias("refers_to"))
