"""Read ZIP packages in place: find stored members, then read ranges of their bytes.

A ZIP file ends with a directory of its members.  Members that are stored, not
compressed, can be read from any byte on, so a package in remote storage serves
small reads without being copied or unpacked.
"""

from __future__ import annotations

import struct
from dataclasses import dataclass

from pyarrow import NativeFile

END, END_LOCATOR_64, END_64, ENTRY, LOCAL = b"PK\x05\x06", b"PK\x06\x07", b"PK\x06\x06", b"PK\x01\x02", b"PK\x03\x04"
#: The end record is 22 bytes long and may be followed by a comment of up to 65,535.
END_SIZE, MOST_COMMENT = 22, 65_535
SIZE_64_FIELD = 1
#: These values say that the real one is in a 64-bit field.
FULL_16, FULL_32 = 0xFFFF, 0xFFFFFFFF


@dataclass(frozen=True)
class Member:
    """A member of a package, and where its bytes begin."""

    name: str
    stored: bool
    start: int
    size: int


def read_range(file: NativeFile, start: int, size: int) -> bytes:
    file.seek(start)
    data = file.read(size)
    if len(data) < size:
        raise ValueError(f"the file ends before byte {start + size}")
    return data


def _directory_place(file: NativeFile) -> tuple[int, int]:
    """Where the directory starts, and its size."""
    length = file.size()
    tail_start = max(0, length - END_SIZE - MOST_COMMENT)
    tail = read_range(file, tail_start, length - tail_start)
    at = tail.rfind(END)
    # The signature may also occur inside the comment, whose length tells where the real record is.
    while at >= 0 and at + END_SIZE + int.from_bytes(tail[at + 20 : at + 22], "little") != len(tail):
        at = tail.rfind(END, 0, at)
    if at < 0:
        raise ValueError("not a ZIP file: it has no end record")
    entries, size, start = struct.unpack_from("<HII", tail, at + 10)
    if FULL_16 != entries and FULL_32 not in (size, start):
        return start, size
    locator = read_range(file, tail_start + at - 20, 20) if tail_start + at >= 20 else b""
    if locator[:4] != END_LOCATOR_64:
        return start, size
    end = read_range(file, *struct.unpack_from("<Q", locator, 8), 56)
    if end[:4] != END_64:
        raise ValueError("the 64-bit end record is missing")
    size, start = struct.unpack_from("<QQ", end, 40)
    return start, size


def _extra_field(extra: bytes, kind: int) -> bytes:
    at = 0
    while at + 4 <= len(extra):
        found, size = struct.unpack_from("<HH", extra, at)
        if found == kind:
            return extra[at + 4 : at + 4 + size]
        at += 4 + size
    return b""


def list_members(file: NativeFile) -> list[Member]:
    """The members of a package, in the order of its directory."""
    directory, members, at = read_range(file, *_directory_place(file)), [], 0
    while directory[at : at + 4] == ENTRY:
        method, = struct.unpack_from("<H", directory, at + 10)
        packed, size, name_size, extra_size, comment_size = struct.unpack_from("<IIHHH", directory, at + 20)
        header, = struct.unpack_from("<I", directory, at + 42)
        name_end = at + 46 + name_size
        wide = _extra_field(directory[name_end : name_end + extra_size], SIZE_64_FIELD)
        # The 64-bit field holds only those values that are full here, in this order.
        values = []
        for value in (size, packed, header):
            if value == FULL_32 and wide:
                value, wide = int.from_bytes(wide[:8], "little"), wide[8:]
            values.append(value)
        size, packed, header = values
        # The header before the data repeats the name and may have other extra fields.
        local = read_range(file, header, 30)
        if local[:4] != LOCAL:
            raise ValueError(f"no member begins at byte {header}")
        start = header + 30 + sum(struct.unpack_from("<HH", local, 26))
        members.append(Member(directory[at + 46 : name_end].decode("utf-8", "replace"), method == 0, start, packed))
        at = name_end + extra_size + comment_size
    return members
