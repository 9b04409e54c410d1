"""Detect private keys in decoded bytes by validating their structure.

All length fields must be consistent, which rules out random bytes, digests and truncated keys.
Public keys and certificates are also well-formed, but have different structures and are not secret.
"""

from __future__ import annotations

import json
import re

# The ASN.1 tags inside each key's outer SEQUENCE: 02 INTEGER, 04 OCTET STRING, 30 SEQUENCE, and
# A0, A1, 81 for optional fields. From RFC 8017, RFC 5958, RFC 5915 and RFC 7292.
_DER_TAG_PATTERNS = {
    "rsa_private_key": re.compile(rb"\x02{9}\x30?"),
    "dsa_private_key": re.compile(rb"\x02{6}"),
    "pkcs8_private_key": re.compile(rb"\x02\x30\x04\xa0?[\x81\xa1]?"),
    "ec_private_key": re.compile(rb"\x02\x04\xa0?\xa1?"),
    "pkcs12_key_store": re.compile(rb"\x02\x30\x30?"),
}
_DER_VERSIONS = {"pkcs12_key_store": (b"\x03",), "ec_private_key": (b"\x01",)}
# Password-based encryption (PBE) OIDs start with 1.2.840.113549.1.5 or .12.
_PBE_OID_PREFIXES = (
    bytes.fromhex("2a864886f70d0105"),
    bytes.fromhex("2a864886f70d010c"),
)
_SEQUENCE, _CONSTRUCTED = 0x30, 0x20

_OPENSSH_MAGIC = b"openssh-key-v1\0"

# RFC 9580 algorithm IDs for RSA, Elgamal, DSA and the elliptic-curve algorithms.
_PGP_ALGORITHMS = frozenset({1, 2, 3, 16, 17, 18, 19, 22, 25, 26, 27, 28})
_PGP_SECRET_KEY_TAG = 5


def detect_private_key_format(data: bytes) -> str | None:
    """Return the key format if ``data`` as a whole is a private key, otherwise None."""
    for detector in (
        _detect_der_key,
        _detect_openssh_key,
        _detect_pgp_key,
        _detect_json_web_key,
    ):
        try:
            if key_format := detector(data):
                return key_format
        except ValueError:
            continue
    return None


def parse_json_object(data: bytes) -> dict:
    """Parse ``data`` as a JSON object, returning an empty dict if it is not one."""
    try:
        value = json.loads(data)
    except (ValueError, RecursionError):
        return {}
    return value if isinstance(value, dict) else {}


class _ByteReader:
    """Sequential byte reader that raises ``ValueError`` on a read past the end of the buffer."""

    def __init__(self, data: bytes | memoryview) -> None:
        self.rest = memoryview(data)

    def take(self, size: int) -> memoryview:
        if size > len(self.rest):
            raise ValueError("a length runs past the end")
        chunk, self.rest = self.rest[:size], self.rest[size:]
        return chunk

    def number(self, size: int = 1) -> int:
        return int.from_bytes(self.take(size))


def _parse_der_elements(data: bytes | memoryview) -> list[tuple[int, memoryview]]:
    reader, elements = _ByteReader(data), []
    while reader.rest:
        tag, size = reader.number(), reader.number()
        elements.append(
            (tag, reader.take(reader.number(size - 0x80) if size > 0x7F else size))
        )
    return elements


def _detect_der_key(data: bytes) -> str | None:
    if _ByteReader(data).number() != _SEQUENCE:
        return None
    [(_, body)] = _parse_der_elements(data)
    (_, first_field), *_ = fields = _parse_der_elements(body)
    pending = list(fields)
    while pending:
        tag, content = pending.pop()
        if tag & _CONSTRUCTED:
            pending += _parse_der_elements(content)

    tags = bytes(tag for tag, _ in fields)
    if tags == b"\x30\x04":
        (_, scheme_oid), *_ = _parse_der_elements(first_field)
        return (
            "encrypted_private_key"
            if bytes(scheme_oid).startswith(_PBE_OID_PREFIXES)
            else None
        )
    for key_format, pattern in _DER_TAG_PATTERNS.items():
        if pattern.fullmatch(tags) and bytes(first_field) in _DER_VERSIONS.get(
            key_format, (b"\x00", b"\x01")
        ):
            return key_format
    return None


def _detect_openssh_key(data: bytes) -> str | None:
    if not data.startswith(_OPENSSH_MAGIC):
        return None
    reader = _ByteReader(data.removeprefix(_OPENSSH_MAGIC))
    cipher, _kdf_name, _kdf_options = (reader.take(reader.number(4)) for _ in range(3))
    public_keys = [reader.take(reader.number(4)) for _ in range(reader.number(4))]
    private_section = _ByteReader(reader.take(reader.number(4)))
    # An unencrypted private section starts with two identical check integers.
    is_valid = (
        cipher != b"none"
        or private_section.number(4) == private_section.number(4)
        and not reader.rest
    )
    return (
        "openssh_private_key"
        if public_keys and private_section.rest and is_valid
        else None
    )


def _read_pgp_packet(reader: _ByteReader) -> tuple[int, memoryview]:
    header = reader.number()
    if header < 0x80:
        raise ValueError("not a packet header")
    if header < 0xC0:
        return header >> 2 & 0x0F, reader.take(reader.number(1 << (header & 3)))
    size = reader.number()
    if size == 255:
        size = reader.number(4)
    elif size >= 192:
        size = ((size - 192) << 8) + reader.number() + 192
    return header & 0x3F, reader.take(size)


def _detect_pgp_key(data: bytes) -> str | None:
    reader = _ByteReader(data)
    tag, body = _read_pgp_packet(reader)
    version, *_created, algorithm = _ByteReader(body).take(6)
    if (
        tag != _PGP_SECRET_KEY_TAG
        or version not in (4, 5, 6)
        or algorithm not in _PGP_ALGORITHMS
    ):
        return None
    while reader.rest:
        _read_pgp_packet(reader)
    return "pgp_private_key"


def _detect_json_web_key(data: bytes) -> str | None:
    key = parse_json_object(data)
    private_member = "k" if key.get("kty") == "oct" else "d"
    is_known_type = key.get("kty") in ("RSA", "EC", "OKP", "oct")
    return "json_web_key" if is_known_type and key.get(private_member) else None
