"""Web archives: pages as WARC records, in ZIP packages that are read in place.

Every task writes its pages to a package with two stored members:

    archive/data.warc.gz   the records, each compressed on its own
    indexes/records.json   one JSON line per record, with its offset and length

Pages with equal payloads keep one response; the others become revisits, which
refer to it and have no payload of their own.

Reading lists the packages' members, cuts each archive into ranges of whole
records with the help of its index, and deals the ranges to tasks.  So a package of
any size is read by many tasks, and none has to hold it.
"""

from __future__ import annotations

import base64
import hashlib
import json
import uuid
import zipfile
import zlib
from collections import defaultdict
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow import NativeFile
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.zip_package import list_members, read_range
from marketlens.session import write_once
from marketlens.sources.storage import open_storage, storage_path

ARCHIVES, INDEXES = "archive/", "indexes/"
ARCHIVE, INDEX = "data.warc.gz", "records.json"
RESPONSE, REVISIT = "response", "revisit"
RECORD_ID = "urn:page:"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: Compressed bytes of records that one range covers; a longer record has a range of its own.
RANGE_BYTES = 8 << 20
#: Bytes that a reader takes from a package at a time, and bytes of payload that it passes on together.
READ_BYTES, BATCH_BYTES = 1 << 16, 16 << 20
#: Hot payloads are dealt to this many tasks.
SALTS = 16
PACKAGE = "package string, records long"
RECORDS = {"page_id": "long", "url": "string", "record_type": "string", "refers_to": "long", "payload_digest": "string",
           "payload_bytes": "long", "payload": "string"}
#: Characters that a header may hold as they are.  Others, above all line breaks, are percent-encoded.
URL_CHARACTERS = "".join(map(chr, range(33, 127)))


def mark_revisits(pages: DataFrame, id_col: str, payload_col: str, min_bytes: int) -> DataFrame:
    """`pages` (id_col, payload_col, ...) with the payload's digest and refers_to, the page that a revisit refers to.

    Of pages with equal payloads of at least `min_bytes`, the largest id refers to
    nothing.  Where all ids are null, or the largest id is repeated, those rows
    refer to nothing either.
    """
    digested = pages.withColumn("digest", F.unhex(F.sha1(payload_col)))
    large = digested.filter(F.octet_length(payload_col) >= min_bytes)
    # Counted within each task first, so a payload that a third of all pages share costs one row per task.
    shared = large.groupBy("digest").agg(F.max(id_col).alias("kept"), F.count(F.lit(1)).alias("n")).filter("n > 1")
    salted = shared.select("digest", "kept", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt"))
    dealt = digested.withColumn("salt", F.pmod(F.xxhash64(id_col), F.lit(SALTS)).cast("int"))
    other = F.col("kept").isNotNull() & ~F.col("kept").eqNullSafe(F.col(id_col))
    return dealt.join(salted, ["digest", "salt"], "left").select(*pages.columns, "digest", F.when(other, F.col("kept")).alias("refers_to"))


def _record(page: int | None, url: str | None, payload: bytes, digest: bytes, refers_to: int | None, date: str) -> bytes:
    """One WARC record: its headers, the page's HTTP headers and, unless it is a revisit, the payload."""
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    headers = {
        "WARC-Type": RESPONSE if refers_to is None else REVISIT,
        "WARC-Record-ID": f"<{RECORD_ID}{'' if page is None else page}>",
        "WARC-Date": date,
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(digest).decode(),
        "Content-Type": "application/http; msgtype=response",
    }
    if url is not None:
        headers["WARC-Target-URI"] = quote(url, safe=URL_CHARACTERS)
    if refers_to is None:
        block += payload
    else:
        headers |= {"WARC-Refers-To": f"<{RECORD_ID}{refers_to}>", "WARC-Profile": REVISIT_PROFILE}
    headers["Content-Length"] = str(len(block))
    return "".join(["WARC/1.1\r\n", *(f"{k}: {v}\r\n" for k, v in headers.items()), "\r\n"]).encode() + block + b"\r\n\r\n"


def _compressed(data: bytes) -> bytes:
    packer = zlib.compressobj(wbits=31)
    return packer.compress(data) + packer.flush()


def write_packages(pages: DataFrame, folder: str, date: str, id_col: str = "page_id", url_col: str = "url", payload_col: str = "html",
                   min_bytes: int = 1000) -> DataFrame:
    """Write a record for every row of `pages` to packages in `folder`; returns (package, records).

    `date` is the time of capture, such as 2024-07-01T00:00:00Z.  A null payload is
    empty; a null url or id is left out.  `mark_revisits` says which records become
    revisits.  An empty table writes no package.

    Packages have names of their own and count once their task has reported them,
    so what a lost task leaves behind is never read.
    """
    folder = storage_path(pages.sparkSession, folder)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        first = next(rows, None)
        if first is None:
            return
        files, root = open_storage(folder)
        files.create_dir(root, recursive=True)
        name = f"{uuid.uuid4().hex}.wacz"
        index, at = [], 0
        with files.open_output_stream(f"{root}/{name}") as out, zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as package:
            with package.open(ARCHIVES + ARCHIVE, "w", force_zip64=True) as archive:
                row = first
                while row is not None:
                    data = _compressed(_record(**row, date=date))
                    archive.write(data)
                    index.append((at, len(data)))
                    at += len(data)
                    row = next(rows, None)
            with package.open(INDEXES + INDEX, "w", force_zip64=True) as lines:
                for offset, length in index:
                    lines.write(json.dumps({"offset": offset, "length": length, "filename": ARCHIVE}).encode() + b"\n")
        yield pa.RecordBatch.from_pydict({"package": [f"{folder}/{name}"], "records": [len(index)]})

    payload = F.coalesce(F.col(payload_col).cast("string"), F.lit("")).cast("binary")
    named = pages.select(F.col(id_col).cast("long").alias("page"), F.col(url_col).cast("string").alias("url"), payload.alias("payload"))
    return write_once(mark_revisits(named, "page", "payload", min_bytes).mapInArrow(run, PACKAGE))


def _ranges(path: str, range_bytes: int) -> Iterator[tuple[int, int]]:
    """Start and size of ranges that hold whole records, over all archives of a package."""
    files, root = open_storage(path)
    with files.open_input_file(root) as file:
        members = [m for m in list_members(file) if m.size and m.name.startswith((ARCHIVES, INDEXES))]
        if packed := [m.name for m in members if not m.stored]:
            raise ValueError(f"{path}: these members are compressed and cannot be read in place: {packed}")
        offsets = defaultdict(set)
        for member in members:
            if member.name.startswith(INDEXES):
                # An index may have a key and a time before the JSON part of each line.
                for line in filter(None, read_range(file, member.start, member.size).splitlines()):
                    entry = json.loads(line[line.index(b"{") :])
                    offsets[entry["filename"]].add(int(entry["offset"]))
        for member in members:
            if member.name.startswith(ARCHIVES):
                begin = 0
                # An archive without an index is one range.
                for end in [*sorted(offsets[member.name.removeprefix(ARCHIVES)]), member.size]:
                    if end == member.size or end - begin >= range_bytes:
                        yield member.start + begin, end - begin
                        begin = end


def _unpacked(file: NativeFile, start: int, size: int) -> Iterator[bytes]:
    """The records of a range, each compressed on its own."""
    file.seek(start)
    held = b""
    while held or size:
        unpacker, parts = zlib.decompressobj(wbits=31), []
        while not unpacker.eof:
            if not held:
                held = file.read(min(size, READ_BYTES))
                size -= len(held)
                if not held:
                    raise ValueError("a record is cut off")
            parts.append(unpacker.decompress(held))
            held = unpacker.unused_data
        yield b"".join(parts)


def _headers(lines: bytes) -> dict[str, str]:
    pairs = (line.split(":", 1) for line in lines.decode("utf-8", "replace").split("\r\n")[1:] if ":" in line)
    return {name.strip().lower(): value.strip() for name, value in pairs}


def _page_of(record_id: str | None) -> int | None:
    number = (record_id or "").strip("<>").removeprefix(RECORD_ID)
    return int(number) if number else None


def _parse(record: bytes) -> dict:
    """The fields of one record.  A revisit's size is that of the full payload, as its HTTP headers say."""
    top, _, rest = record.partition(b"\r\n\r\n")
    warc = _headers(top)
    http, _, payload = rest[: int(warc["content-length"])].partition(b"\r\n\r\n")
    full = warc["warc-type"] == RESPONSE
    digest = base64.b32decode(warc["warc-payload-digest"].removeprefix("sha1:")).hex()
    if full and hashlib.sha1(payload).hexdigest() != digest:
        raise ValueError(f"the payload of {warc['warc-record-id']} does not match its digest")
    return {"page_id": _page_of(warc["warc-record-id"]), "url": warc.get("warc-target-uri"), "record_type": warc["warc-type"],
            "refers_to": _page_of(warc.get("warc-refers-to")), "payload_digest": digest,
            "payload_bytes": len(payload) if full else int(_headers(http)["content-length"]), "payload": payload if full else None}


def read_packages(packages: DataFrame, columns: list[str] | None = None, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """The records of all `packages` (package): page_id, url, record_type, refers_to, payload_digest, payload_bytes, payload.

    payload is null for revisits.  `columns` picks some of these.  A payload that does
    not match its digest is an error.
    """
    columns = list(RECORDS) if columns is None else columns

    def list_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column("package").to_pylist():
                found = list(_ranges(path, range_bytes))
                yield pa.RecordBatch.from_pydict({
                    "package": pa.array([path] * len(found), pa.string()), "start": pa.array([s for s, _ in found], pa.int64()),
                    "size": pa.array([n for _, n in found], pa.int64())})

    kinds = {"long": pa.int64(), "string": pa.string()}

    def batch_of(rows: list[dict]) -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({c: pa.array([r[c] for r in rows], kinds[RECORDS[c]]) for c in columns})

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in batch.to_pylist():
                files, root = open_storage(part["package"])
                with files.open_input_file(root) as file:
                    rows, held = [], 0
                    for record in _unpacked(file, part["start"], part["size"]):
                        rows.append(_parse(record))
                        held += len(record)
                        if held > BATCH_BYTES:
                            yield batch_of(rows)
                            rows, held = [], 0
                    yield batch_of(rows)

    n = packages.sparkSession.conf.get("spark.sql.shuffle.partitions")
    ranges = packages.select("package").mapInArrow(list_ranges, "package string, start long, size long")
    return ranges.repartition(int(n)).mapInArrow(read, ", ".join(f"{c} {RECORDS[c]}" for c in columns))
