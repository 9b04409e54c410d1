"""Secret detection using regex patterns and structural validation.

Three regexes match assignments, access key ids and long hex strings. Beyond those, base64 and hex
runs are only candidates: each is decoded and reported if it parses as a private key or a JWT, or
is text that contains one. This avoids false positives on images, digests and certificates.
"""

from __future__ import annotations

import re
from base64 import b64decode
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forumlake.llm.columns import map_texts, with_struct_fields
from forumlake.llm.key_formats import parse_json_object, detect_private_key_format
from forumlake.llm.spans import span_list_type

_SECRET_KEYWORDS = "password|passwd|secret|token|api_?key"
_ASSIGNMENT = r"""["']?\x20*[:=]"""

# Maps each kind to its regex and the minimum length of its capture group.
PATTERNS = {
    "assign": (
        re.compile(
            rf"""(?ai:{_SECRET_KEYWORDS}){_ASSIGNMENT}\x20*["']?([A-Za-z0-9+/_.=-]+)"""
        ),
        8,
    ),
    "access": (re.compile(r"(AKIA[A-Z0-9]+)"), 16),
    "hex": (re.compile(r"([0-9a-f]{32,})"), 32),
}

_BASE64 = "[A-Za-z0-9+/_-]"
_URL_SAFE = "[A-Za-z0-9_-]"
# Keys are line-wrapped, and JSON strings and source code escape the line breaks as a literal \n.
_LINE_BREAK = r"(?:\s|\\[rn])++"
# A line ends before the five dashes of a PEM boundary, and never starts inside them or a \n escape.
_LINE_CHARACTER = f"(?:(?!-----){_BASE64})"
_LONG_LINE = re.compile(
    rf"(?:(?<!\\)|(?![rn]))[A-Za-z0-9+/_]{_LINE_CHARACTER}{{31,}}+={{0,2}}"
)
_NEXT_LINE = re.compile(rf"{_LINE_BREAK}({_LINE_CHARACTER}++={{0,2}})")
_JWT_CANDIDATE = re.compile(
    rf"(?<!{_URL_SAFE})(?=(e[wy]{_URL_SAFE}{{14,}}+(?:\.{_URL_SAFE}*+){{2,4}}))"
)
_HEX = re.compile("(?:0[xX])?((?:[0-9a-fA-F]{2})++)")
_PREFILTER_PATTERN = (
    rf"(?i:{_SECRET_KEYWORDS}){_ASSIGNMENT}|AKIA|{_BASE64}{{32}}|e[wy]{_URL_SAFE}{{14}}"
)

# Signature lengths in bytes, per RFC 7518 and RFC 8037. An RSA signature is as long as its key.
_SIGNATURE_BYTES = {
    "HS256": (32,),
    "HS384": (48,),
    "HS512": (64,),
    "ES256": (64,),
    "ES256K": (64,),
    "ES384": (96,),
    "ES512": (132,),
    "EdDSA": (64, 114),
} | {
    f"{scheme}{bits}": range(128, 2049)
    for scheme in ("RS", "PS")
    for bits in (256, 384, 512)
}


def scan_secrets(documents: DataFrame, text: str = "text") -> DataFrame:
    """Add a ``secrets`` column: an array of (``kind``, ``start``, ``end``, ``confirmed``) spans.

    ``PATTERNS`` matches are leftmost, non-overlapping within a kind, and never ``confirmed``.
    Confirmed spans use the detected format as their kind and cover the encoded characters. Spans
    are sorted by start offset; on ties, regex matches come first, in ``PATTERNS`` order.

    Null or empty texts have no spans, and runtime is linear in text length. Rows are processed
    independently, so duplicate rows get identical spans and empty input gives empty output. An
    existing ``secrets`` column is overwritten; all other columns are preserved.
    """
    spans = map_texts(
        text, find_secrets, span_list_type("confirmed"), _PREFILTER_PATTERN
    )
    return with_struct_fields(documents, F.struct(spans.alias("secrets")))


def find_secrets(text: str) -> list[tuple[str, int, int, bool]]:
    """Return the secret spans in a single text. See ``scan_secrets`` for the matching rules."""
    spans = [
        (kind, *match.span(), False)
        for kind, (pattern, min_length) in PATTERNS.items()
        for match in pattern.finditer(text)
        if len(match[1]) >= min_length
    ]
    spans += [(*span, True) for span in _find_validated_spans(text)]
    return sorted(spans, key=lambda span: span[1])


def _find_validated_spans(text: str) -> Iterator[tuple[str, int, int]]:
    for match in _JWT_CANDIDATE.finditer(text):
        if token := _validate_jwt(match[1].split(".")):
            kind, segments = token
            yield kind, match.start(), match.start() + len(".".join(segments))
    for line_spans in _find_encoded_blocks(text):
        yield from _validate_block(text, line_spans)


def _validate_jwt(segments: list[str]) -> tuple[str, list[str]] | None:
    """Return the leading JWT's kind and segments, or None if they don't match its header."""
    header = parse_json_object(_decode_base64(segments[0]))
    algorithm = header.get("alg")
    if not isinstance(algorithm, str):
        return None
    if "enc" in header:
        is_encrypted = len(segments) == 5 and all(map(_decode_base64, segments[2:]))
        return ("encrypted_token", segments) if is_encrypted else None
    is_signed = len(_decode_base64(segments[2])) in _SIGNATURE_BYTES.get(algorithm, ())
    return ("signed_token", segments[:3]) if is_signed else None


def _find_encoded_blocks(text: str) -> Iterator[list[tuple[int, int]]]:
    """Yield each candidate block's line spans. Lines have equal width; the last may be shorter."""
    position = 0
    while first_line := _LONG_LINE.search(text, position):
        line_spans = [first_line.span()]
        width = len(first_line[0])
        position = first_line.end()
        while text[position - 1] != "=" and position - line_spans[-1][0] == width:
            next_line = _NEXT_LINE.match(text, position)
            if not next_line or len(next_line[1]) > width:
                break
            line_spans.append(next_line.span(1))
            position = next_line.end()
        yield line_spans


def _validate_block(
    text: str, line_spans: list[tuple[int, int]]
) -> list[tuple[str, int, int]]:
    """Validate the block as one secret, with or without a trailing word, or else line by line."""
    has_trailing_word = len(line_spans) > 1 and text[line_spans[-2][1]] == " "
    for candidate in filter(
        None,
        (
            (line_spans[:-1], line_spans)
            if has_trailing_word
            else (line_spans, line_spans[:-1])
        ),
    ):
        if kind := _detect_encoded_secret(
            "".join(text[start:end] for start, end in candidate)
        ):
            return [
                (kind, candidate[0][0], candidate[-1][1]),
                *_validate_block(text, line_spans[len(candidate) :]),
            ]
    return [
        span
        for line_span in line_spans
        if len(line_spans) > 1
        for span in _validate_block(text, [line_span])
    ]


def _detect_encoded_secret(encoded: str) -> str | None:
    """Recursively decode hex or base64 and return the kind of secret found, if any.

    The recursion terminates because each decoding step shrinks the input.
    """
    hex_match = _HEX.fullmatch(encoded)
    decoded = bytes.fromhex(hex_match[1]) if hex_match else _decode_base64(encoded)
    nested_kinds = (
        kind for kind, _, _ in _find_validated_spans(decoded.decode("latin-1"))
    )
    return detect_private_key_format(decoded) or next(nested_kinds, None)


def _decode_base64(encoded: str) -> bytes:
    """Decode standard or URL-safe base64, padded or not. An invalid length gives empty bytes."""
    try:
        return b64decode(encoded + "==", altchars=b"-_")
    except ValueError:
        return b""
