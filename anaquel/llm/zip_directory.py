"""Locate ZIP and ZIP64 members with range reads, without extracting the archive."""

import struct
import zlib
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa

STORED, DEFLATED = 0, 8

# Signature and struct format of each ZIP record's fixed-size part. Unused fields are skipped as pad bytes.
_END_RECORD = b"PK\x05\x06", "<4s8xIIH"
_ZIP64_LOCATOR = b"PK\x06\x07", "<4s4xQ4x"
_ZIP64_END_RECORD = b"PK\x06\x06", "<4s36xQQ"
_CENTRAL_HEADER = b"PK\x01\x02", "<4s4xHH8xIIHHH8xI"
_LOCAL_HEADER = b"PK\x03\x04", "<4s22xHH"
_ZIP64_EXTRA_ID = 1
_ZIP64_SENTINEL = 0xFFFFFFFF
_ENCRYPTED_FLAG, _UTF8_FLAG = 0x1, 0x800
_MAX_COMMENT_BYTES = 0xFFFF

_BYTES_PER_READ = 2**20


class ZipMember(NamedTuple):
    name: str
    method: int
    size: int
    stored_size: int
    header_offset: int


def read_directory(file: pa.NativeFile) -> dict[str, ZipMember]:
    """Read the central directory and return the members keyed by name."""
    directory_size, directory_offset = _locate_directory(file)
    directory = file.read_at(directory_size, directory_offset)
    members = {}
    pos = 0
    while pos < directory_size:
        entry = _unpack_record(_CENTRAL_HEADER, directory, pos)
        (
            flags,
            method,
            stored_size,
            size,
            name_len,
            extra_len,
            comment_len,
            header_offset,
        ) = entry
        pos += _record_size(_CENTRAL_HEADER)
        name = directory[pos : pos + name_len].decode(
            "utf-8" if flags & _UTF8_FLAG else "cp437"
        )
        if flags & _ENCRYPTED_FLAG:
            raise ValueError(f"the member {name} is encrypted")
        zip64_values = _parse_zip64_extra(
            directory[pos + name_len : pos + name_len + extra_len]
        )
        resolved = [
            next(zip64_values, value) if value == _ZIP64_SENTINEL else value
            for value in (size, stored_size, header_offset)
        ]
        members[name] = ZipMember(name, method, *resolved)
        pos += name_len + extra_len + comment_len
    return members


def read_data_offset(file: pa.NativeFile, member: ZipMember) -> int:
    """Return a member's data offset. Reads the local header, whose length may differ from the directory entry's."""
    name_len, extra_len = _unpack_record(
        _LOCAL_HEADER, file.read_at(_record_size(_LOCAL_HEADER), member.header_offset)
    )
    return member.header_offset + _record_size(_LOCAL_HEADER) + name_len + extra_len


def read_lines(file: pa.NativeFile, member: ZipMember) -> Iterator[bytes]:
    """Stream the lines of a stored or deflated member, reading in chunks. ``.gz`` members are also gunzipped."""
    if member.method not in (STORED, DEFLATED):
        raise ValueError(
            f"the member {member.name} uses compression method {member.method}"
        )
    start = read_data_offset(file, member)
    end = start + member.stored_size
    chunks = (
        file.read_at(min(_BYTES_PER_READ, end - pos), pos)
        for pos in range(start, end, _BYTES_PER_READ)
    )
    if member.method == DEFLATED:
        chunks = _inflate(chunks, -zlib.MAX_WBITS)
    if member.name.endswith(".gz"):
        chunks = _inflate(chunks, zlib.MAX_WBITS | 16)
    partial_line = b""
    for chunk in chunks:
        *lines, partial_line = (partial_line + chunk).split(b"\n")
        yield from lines
    yield partial_line


def _inflate(chunks: Iterable[bytes], window_bits: int) -> Iterator[bytes]:
    """Decompress one or more concatenated streams."""
    decompressor = zlib.decompressobj(window_bits)
    for chunk in chunks:
        while chunk:
            yield decompressor.decompress(chunk)
            chunk = decompressor.unused_data
            if decompressor.eof:
                decompressor = zlib.decompressobj(window_bits)


def _locate_directory(file: pa.NativeFile) -> tuple[int, int]:
    """Return the central directory's size and offset. An end record is valid only if its comment ends at EOF."""
    tail_len = min(
        file.size(),
        _record_size(_ZIP64_LOCATOR) + _record_size(_END_RECORD) + _MAX_COMMENT_BYTES,
    )
    tail = file.read_at(tail_len, file.size() - tail_len)
    pos = tail_len - _record_size(_END_RECORD) + 1
    while (
        pos > 0
        and (pos := tail.rfind(_END_RECORD[0], 0, pos + len(_END_RECORD[0]) - 1)) >= 0
    ):
        size, offset, comment_len = _unpack_record(_END_RECORD, tail, pos)
        if pos + _record_size(_END_RECORD) + comment_len != tail_len:
            continue
        locator_pos = pos - _record_size(_ZIP64_LOCATOR)
        if locator_pos >= 0 and tail.startswith(_ZIP64_LOCATOR[0], locator_pos):
            (zip64_end_offset,) = _unpack_record(_ZIP64_LOCATOR, tail, locator_pos)
            return _unpack_record(
                _ZIP64_END_RECORD,
                file.read_at(_record_size(_ZIP64_END_RECORD), zip64_end_offset),
            )
        return size, offset
    raise ValueError("not a ZIP file, or one that was cut off")


def _parse_zip64_extra(extra: bytes) -> Iterator[int]:
    """Yield the 64-bit values of whichever of size, stored size and header offset overflowed, in that order."""
    while len(extra) >= 4:
        header_id, length = struct.unpack_from("<HH", extra)
        if header_id == _ZIP64_EXTRA_ID:
            yield from struct.unpack_from(f"<{length // 8}Q", extra, 4)
        extra = extra[4 + length :]


def _record_size(record_spec: tuple[bytes, str]) -> int:
    return struct.calcsize(record_spec[1])


def _unpack_record(
    record_spec: tuple[bytes, str], data: bytes, offset: int = 0
) -> tuple[int, ...]:
    if len(data) < offset + _record_size(record_spec) or not data.startswith(
        record_spec[0], offset
    ):
        raise ValueError("the ZIP file's directory is damaged")
    return struct.unpack_from(record_spec[1], data, offset)[1:]
