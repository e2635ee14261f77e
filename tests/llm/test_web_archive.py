"""Web archives: an exact round trip of made-up pages, and packages that the standard library wrote."""

from __future__ import annotations

import gzip
import hashlib
import io
import os
import struct
import zipfile

import pyarrow as pa
import pytest

from marketlens.llm import web_archive, zip_package

DATE = "2024-07-01T00:00:00Z"


def test_pages_come_back_from_their_packages(spark, scratch):
    # Made-up pages: three large copies, small copies, copies without ids or with one id, odd texts and urls.
    big, other, lost, same = ("x\r\n\r\né" * 300, "y" * 999, "z" * 1000, "q" * 2000)
    rows = [(1, "http://a/1", big), (5, None, big), (3, "http://a/é \r\nX: 1", big), (4, "http://a", other), (6, "http://a", other), (7, "u", None),
            (8, "", ""), (None, "u", lost), (None, "u", lost), (9, "u", same), (9, "u", same), (2, "u", same), (None, "u", same), (10, "u", "漢" * 3_000_000)]
    pages = spark.createDataFrame([(*r, "old", 1) for r in rows], "page_id long, url string, html string, digest string, salt int").repartition(4)
    packages = web_archive.write_packages(pages, scratch, DATE)
    assert sum(r.records for r in packages.collect()) == len(rows) and packages.count() == len(os.listdir(scratch))
    refers = {(1, big): 5, (3, big): 5, (2, same): 9, (None, same): 9}
    expected = []
    for page, url, html in rows:
        payload, refers_to = html or "", refers.get((page, html))
        url = url and url.replace("é", "%C3%A9").replace(" ", "%20").replace("\r\n", "%0D%0A")
        expected.append((page, url, "revisit" if refers_to else "response", refers_to, hashlib.sha1(payload.encode()).hexdigest(),
                         len(payload.encode()), None if refers_to else payload))
    for range_bytes in (1, web_archive.RANGE_BYTES):
        found = web_archive.read_packages(packages, range_bytes=range_bytes).collect()
        assert sorted(map(repr, map(tuple, found))) == sorted(map(repr, expected))
    for name in os.listdir(scratch):
        with zipfile.ZipFile(os.path.join(scratch, name)) as package:
            assert package.testzip() is None and package.namelist() == ["archive/data.warc.gz", "indexes/records.json"]


def test_an_archive_without_an_index_is_read_whole(spark, scratch):
    records = b"".join(gzip.compress(web_archive._record(i, "u", b"p%d" % i, hashlib.sha1(b"p%d" % i).digest(), None, DATE)) for i in range(50))
    path = os.path.join(scratch, "other.wacz")
    with zipfile.ZipFile(path, "w") as package:
        package.writestr("pages/pages.jsonl", "{}", zipfile.ZIP_DEFLATED)
        package.writestr("archive/rec.warc.gz", records)
    found = web_archive.read_packages(spark.createDataFrame([(f"file://{path}",)], "package string"), ["page_id", "payload"])
    assert sorted(map(tuple, found.collect())) == [(i, f"p{i}") for i in range(50)]


def test_an_empty_table_writes_nothing(spark, scratch):
    packages = web_archive.write_packages(spark.createDataFrame([], "page_id long, url string, html string"), scratch, DATE)
    assert packages.count() == 0 and os.listdir(scratch) == [] and web_archive.read_packages(packages).count() == 0


@pytest.mark.parametrize("wide", [False, True])
@pytest.mark.parametrize("comment", [b"", b"PK\x05\x06 in a comment" * 3])
def test_members_are_found_without_unpacking(monkeypatch, wide, comment):
    if wide:
        # The standard library then uses 64-bit fields for small members too.
        monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 10)
    held, contents = io.BytesIO(), {f"m{i}é": os.urandom(i * 7) for i in range(40)}
    with zipfile.ZipFile(held, "w") as package:
        package.comment = comment
        for name, data in contents.items():
            with package.open(name, "w", force_zip64=True) as member:
                member.write(data)
    data = bytearray(held.getvalue())
    if wide:
        struct.pack_into("<HHII", data, len(data) - len(comment) - 14, 0xFFFF, 0xFFFF, 0xFFFFFFFF, 0xFFFFFFFF)
    file = pa.BufferReader(bytes(data))
    found = zip_package.list_members(file)
    assert {m.name: zip_package.read_range(file, m.start, m.size) for m in found} == contents and all(m.stored for m in found)


def test_other_files_are_refused():
    with pytest.raises(ValueError, match="not a ZIP file"):
        zip_package.list_members(pa.BufferReader(b"hello"))
