"""Serialization and parsing of Zstandard-compressed WARC 1.1 files, with one record per frame.

The layout follows the IIPC's "Zstandard Compression for WARC Files" and RFC 8878. An optional
skippable frame at the start of the file holds the compression dictionary shared by all records.
"""

import base64
import hashlib
import re
import struct
from collections.abc import Iterator
from dataclasses import dataclass, field
from typing import BinaryIO

import zstandard

# Four-byte magic numbers for a compressed frame, the dictionary frame, and any skippable frame.
_FRAME_MAGIC = b"\x28\xb5\x2f\xfd"
_DICTIONARY_MAGIC = b"\x5d\x2a\x4d\x18"
_SKIPPABLE_MAGIC = re.compile(rb"[\x50-\x5f]\x2a\x4d\x18")

_BLANK_LINE = b"\r\n\r\n"
_VERSIONS = ("WARC/1.0", "WARC/1.1")
_FIELD_PATTERN = re.compile(r"([!#-'*+.0-9A-Z^-z|~-]+):([^\r\n]*)")
_DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")

# Fields required in every record, with the patterns their values must match.
_MANDATORY_FIELDS = {
    "warc-type": re.compile(r"\S+"),
    "warc-record-id": re.compile(r"<\S+:\S+>"),
    "warc-date": re.compile(r"\d{4}(-\d\d(-\d\d(T\d\d:\d\d(:\d\d(\.\d{1,9})?)?Z)?)?)?"),
    "content-length": re.compile(r"[0-9]{1,18}"),
}
# Additional required fields by record type.
_FIELDS_BY_TYPE = {
    "request": ("warc-target-uri",),
    "resource": ("warc-target-uri",),
    "response": ("warc-target-uri",),
    "revisit": ("warc-target-uri", "warc-profile"),
}


class WarcFormatError(ValueError):
    """Raised when the input does not conform to the archive format."""


@dataclass(frozen=True)
class ArchiveEntry:
    """A byte range of an archive, with either one valid record or an error message in `problem`."""

    offset: int
    length: int
    fields: dict[str, str] = field(default_factory=dict)
    payload: bytes | None = None
    problem: str | None = None


def compute_labelled_digest(content: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def format_record(fields: dict[str, str], block: bytes) -> bytes:
    """Serialize a record, adding the block digest and content length to its header fields."""
    fields = {
        **fields,
        "WARC-Block-Digest": compute_labelled_digest(block),
        "Content-Length": len(block),
    }
    header = "\r\n".join(
        [_VERSIONS[-1], *(f"{name}: {value}" for name, value in fields.items())]
    )
    return b"".join([header.encode(), _BLANK_LINE, block, _BLANK_LINE])


def build_dictionary_frame(dictionary: zstandard.ZstdCompressionDict) -> bytes:
    content = zstandard.ZstdCompressor(write_checksum=True).compress(
        dictionary.as_bytes()
    )
    return _DICTIONARY_MAGIC + struct.pack("<I", len(content)) + content


def parse_record(record: bytes) -> tuple[dict[str, str], bytes]:
    """Validate exactly one record and return its fields, keyed by lowercase name, and its payload."""
    header, blank_line, rest = record.partition(_BLANK_LINE)
    if not blank_line:
        raise WarcFormatError("the header has no end")
    fields = _parse_header(header.decode(errors="replace"))
    length = int(fields["content-length"])
    if len(rest) != length + len(_BLANK_LINE) or not rest.endswith(_BLANK_LINE):
        raise WarcFormatError("content-length does not match the block")
    block = payload = rest[:length]
    _verify_digest(fields, "warc-block-digest", block)
    if fields.get("content-type", "").lower().startswith("application/http"):
        http_header_end = re.search(rb"\r?\n\r?\n", block)
        payload = block[http_header_end.end() :] if http_header_end else b""
    is_partial = fields.keys() & {"warc-truncated", "warc-segment-number"}
    if fields["warc-type"] != "revisit" and not is_partial:
        _verify_digest(fields, "warc-payload-digest", payload)
    return fields, payload


def _parse_header(header: str) -> dict[str, str]:
    version, *lines = re.sub(r"\r\n[ \t]+", " ", header).split("\r\n")
    if version not in _VERSIONS:
        raise WarcFormatError("the version is unknown")
    fields: dict[str, str] = {}
    for line in lines:
        if not (match := _FIELD_PATTERN.fullmatch(line)):
            raise WarcFormatError("a header line is no field")
        name = match[1].lower()
        value = match[2].strip(" \t")
        fields[name] = f"{fields[name]}, {value}" if name in fields else value
    for name, pattern in _MANDATORY_FIELDS.items():
        if not pattern.fullmatch(fields.get(name, "")):
            raise WarcFormatError(f"{name} is missing or invalid")
    for name in _FIELDS_BY_TYPE.get(fields["warc-type"], ()):
        if not fields.get(name):
            raise WarcFormatError(f"{name} is missing or invalid")
    return fields


def _verify_digest(fields: dict[str, str], name: str, content: bytes) -> None:
    algorithm, _, declared_digest = fields.get(name, "").lower().partition(":")
    if algorithm in _DIGEST_ALGORITHMS:
        digest = hashlib.new(algorithm, content).digest()
        encoded_digests = (
            base64.b32encode(digest).decode().lower().rstrip("="),
            digest.hex(),
        )
        if declared_digest.rstrip("=") not in encoded_digests:
            raise WarcFormatError(f"{name} does not match")


def read_entries(stream: BinaryIO, max_record_bytes: int) -> Iterator[ArchiveEntry]:
    """Read a seekable archive frame by frame, resuming at the next frame after corrupt data."""
    decompressor = zstandard.ZstdDecompressor()
    while True:
        offset = stream.tell()
        if not (magic := stream.read(4)):
            return
        try:
            if magic == _DICTIONARY_MAGIC:
                decompressor = _load_dictionary(stream, max_record_bytes)
            elif _SKIPPABLE_MAGIC.fullmatch(magic):
                _read_skippable_frame(stream, max_record_bytes)
            elif magic == _FRAME_MAGIC:
                record = _decompress_frame(stream, decompressor, max_record_bytes)
                yield _parse_entry(offset, stream.tell() - offset, record)
            else:
                raise WarcFormatError("no frame begins here")
        except (WarcFormatError, zstandard.ZstdError) as error:
            _seek_frame(stream, offset + 1)
            yield ArchiveEntry(offset, stream.tell() - offset, problem=str(error))


def _parse_entry(offset: int, length: int, record: bytes) -> ArchiveEntry:
    try:
        return ArchiveEntry(offset, length, *parse_record(record))
    except WarcFormatError as error:
        return ArchiveEntry(offset, length, problem=str(error))


def _load_dictionary(stream: BinaryIO, max_bytes: int) -> zstandard.ZstdDecompressor:
    content = _read_skippable_frame(stream, max_bytes)
    if content.startswith(_FRAME_MAGIC):
        if zstandard.frame_content_size(content) > max_bytes:
            raise WarcFormatError("the dictionary is too large")
        content = zstandard.ZstdDecompressor().decompress(
            content, max_output_size=max_bytes
        )
    return zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(content))


def _read_skippable_frame(stream: BinaryIO, max_bytes: int) -> bytes:
    (length,) = struct.unpack("<I", _read_exactly(stream, 4))
    if length > max_bytes:
        raise WarcFormatError("the skippable frame is too large")
    return _read_exactly(stream, length)


def _decompress_frame(
    stream: BinaryIO, decompressor: zstandard.ZstdDecompressor, max_bytes: int
) -> bytes:
    """Decompress the frame whose magic number was just read, leaving the stream at the frame's end."""
    decoder = decompressor.decompressobj()
    record = bytearray(decoder.decompress(_FRAME_MAGIC))
    while not decoder.eof:
        # Four bytes can expand to 128 KiB, so read small chunks to bound memory use.
        if not (chunk := stream.read(2048)):
            raise WarcFormatError("the file ends inside a frame")
        record += decoder.decompress(chunk)
        if len(record) > max_bytes:
            raise WarcFormatError("the record is too large")
    stream.seek(stream.tell() - len(decoder.unused_data))
    return bytes(record)


def _read_exactly(stream: BinaryIO, length: int) -> bytes:
    if len(content := stream.read(length)) < length:
        raise WarcFormatError("the file ends inside a frame")
    return content


def _seek_frame(stream: BinaryIO, offset: int) -> None:
    """Seek to the first frame magic number at or after `offset`, or to EOF if there is none."""
    stream.seek(offset)
    buffer = b""
    while chunk := stream.read(1 << 16):
        buffer = buffer[-3:] + chunk
        if (magic_index := buffer.find(_FRAME_MAGIC)) >= 0:
            stream.seek(stream.tell() - len(buffer) + magic_index)
            return
