"""Serialize and parse WARC 1.1 records and Zstandard WARC archives (``.warc.zst``).

An archive may start with a skippable frame containing an optionally compressed dictionary.
Each subsequent record is one Zstandard frame, so records can be decoded independently.
"""

from __future__ import annotations

import hashlib
from base64 import b32encode
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple

import zstandard

_CRLF = b"\r\n"
_BLANK_LINE = _CRLF * 2
_VERSIONS = (b"WARC/1.0", b"WARC/1.1")
_REQUIRED_FIELDS = ("warc-record-id", "content-length", "warc-date", "warc-type")
_TYPES_WITH_TARGET = (
    "response",
    "resource",
    "request",
    "revisit",
    "conversion",
    "continuation",
)
_DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")

# RFC 8878: frame magic numbers, and the RLE block type, which stores a single repeated byte.
_FRAME_MAGIC = 0xFD2FB528
_SKIPPABLE_MAGICS = range(0x184D2A50, 0x184D2A60)
_DICTIONARY_MAGIC = 0x184D2A5D
_RLE_BLOCK_TYPE = 1


class WarcError(ValueError):
    """An archive or a record is corrupt."""


class WarcRecord(NamedTuple):
    """A record's header ``fields``, keyed by lowercase name, and its block minus HTTP headers."""

    fields: Mapping[str, str]
    payload: bytes


def format_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a record, omitting None fields and adding the block's digest and length."""
    computed_fields = {
        "WARC-Block-Digest": labelled_digest(block),
        "Content-Length": len(block),
    }
    lines = (
        f"{name}: {value}"
        for name, value in (fields | computed_fields).items()
        if value is not None
    )
    return (
        _CRLF.join([_VERSIONS[-1], *map(str.encode, lines), b"", block]) + _BLANK_LINE
    )


def labelled_digest(data: bytes) -> str:
    return f"sha256:{hashlib.sha256(data).hexdigest()}"


def build_dictionary_frame(dictionary: bytes) -> bytes:
    """Build an archive's leading skippable frame, which holds the compressed dictionary."""
    compressed = zstandard.compress(dictionary)
    return (
        _DICTIONARY_MAGIC.to_bytes(4, "little")
        + len(compressed).to_bytes(4, "little")
        + compressed
    )


def read_archive(
    stream: BinaryIO, max_bytes: int
) -> Iterator[tuple[int, WarcRecord | WarcError]]:
    """Yield each frame's offset with its parsed record, or with an error if it is corrupt.

    Only one record of at most ``max_bytes`` is held in memory at a time. Reading continues after a
    corrupt record unless the end of its frame can't be determined.
    """
    decompressor = zstandard.ZstdDecompressor()
    offset = 0
    try:
        while magic_bytes := stream.read(4):
            magic = int.from_bytes(magic_bytes, "little")
            if magic == _FRAME_MAGIC:
                yield offset, _decode_record(
                    _read_frame_parts(magic_bytes, stream), decompressor, max_bytes
                )
            elif magic not in _SKIPPABLE_MAGICS:
                raise WarcError("not a Zstandard frame")
            elif (size := int.from_bytes(_read_exact(stream, 4), "little")) > max_bytes:
                raise WarcError(f"a skippable frame exceeds {max_bytes} bytes")
            elif magic == _DICTIONARY_MAGIC and offset == 0:
                decompressor = _load_dictionary(_read_exact(stream, size))
            else:
                _read_exact(stream, size)
            offset = stream.tell()
    except (WarcError, zstandard.ZstdError) as error:
        yield offset, WarcError(str(error))


def parse_record(data: bytes) -> WarcRecord:
    """Parse exactly one record, validating its version, required fields, length and digests."""
    header, separator, body = data.partition(_BLANK_LINE)
    version, *lines = (
        header.replace(_CRLF + b" ", b" ").replace(_CRLF + b"\t", b" ").split(_CRLF)
    )
    if (
        version not in _VERSIONS
        or not separator
        or not all(b":" in line for line in lines)
    ):
        raise WarcError("malformed record header")
    pairs = (line.decode(errors="replace").split(":", 1) for line in lines)
    fields = {name.lower(): value.strip(" \t") for name, value in pairs}

    target_fields = (
        ["warc-target-uri"] if fields.get("warc-type") in _TYPES_WITH_TARGET else []
    )
    if missing := [
        name for name in (*_REQUIRED_FIELDS, *target_fields) if not fields.get(name)
    ]:
        raise WarcError(f"missing header fields {missing}")
    block = body[: -len(_BLANK_LINE)]
    trailer = body[-len(_BLANK_LINE) :]
    if trailer != _BLANK_LINE or (fields["content-length"].lstrip("0") or "0") != str(
        len(block)
    ):
        raise WarcError("Content-Length differs from the length of the block")

    is_http = fields.get("content-type", "").startswith("application/http")
    payload = block.partition(_BLANK_LINE)[2] if is_http else block
    _check_digest(fields, "warc-block-digest", block)
    if fields["warc-type"] != "revisit" and "warc-truncated" not in fields:
        _check_digest(fields, "warc-payload-digest", payload)
    return WarcRecord(fields, payload)


def _check_digest(fields: Mapping[str, str], field_name: str, data: bytes) -> None:
    algorithm, _, expected = (
        fields.get(field_name, "").lower().rstrip("=").partition(":")
    )
    if algorithm in _DIGEST_ALGORITHMS:
        digest = hashlib.new(algorithm, data).digest()
        if expected != digest.hex() and expected != b32encode(
            digest
        ).decode().lower().rstrip("="):
            raise WarcError(f"{field_name} differs from the digest of the content")


def _load_dictionary(content: bytes) -> zstandard.ZstdDecompressor:
    if int.from_bytes(content[:4], "little") == _FRAME_MAGIC:
        content = zstandard.ZstdDecompressor().decompressobj().decompress(content)
    return zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(content))


def _read_frame_parts(magic_bytes: bytes, stream: BinaryIO) -> Iterator[bytes]:
    """Yield one frame's header, blocks and checksum, using their lengths without decompressing."""
    header = magic_bytes + _read_exact(stream, 1)
    has_checksum = header[-1] & 0b100
    yield header + _read_exact(
        stream, zstandard.frame_header_size(header) - len(header)
    )
    is_last = False
    while not is_last:
        block_header = _read_exact(stream, 3)
        bits = int.from_bytes(block_header, "little")
        is_last = bits & 1
        block_type = bits >> 1 & 3
        size = bits >> 3
        yield block_header + _read_exact(
            stream, 1 if block_type == _RLE_BLOCK_TYPE else size
        )
    if has_checksum:
        yield _read_exact(stream, 4)


def _decode_record(
    parts: Iterator[bytes], decompressor: zstandard.ZstdDecompressor, max_bytes: int
) -> WarcRecord | WarcError:
    decoder = decompressor.decompressobj()
    data = bytearray()
    decode_error = None
    for part in parts:
        try:
            data += b"" if decode_error else decoder.decompress(part)
        except zstandard.ZstdError as error:
            decode_error = WarcError(str(error))
        if len(data) > max_bytes:
            decode_error = WarcError(f"a record exceeds {max_bytes} bytes")
    try:
        return decode_error or parse_record(bytes(data))
    except WarcError as error:
        return error


def _read_exact(stream: BinaryIO, size: int) -> bytes:
    data = stream.read(size)
    if len(data) < size:
        raise WarcError("the archive ends inside a frame")
    return data
