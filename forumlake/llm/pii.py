"""Detection and redaction of PII, including obfuscated PII.

Email addresses, IPv4 addresses, card numbers and phone numbers are matched in two passes: on the
original text, and after the transducers have normalised homoglyphs, spelled-out digits and at/dot
obfuscation. Spans from the second pass are mapped back to offsets in the original text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forumlake.llm.columns import (
    INPUT_ROW,
    map_texts,
    pack_rows,
    unpack_rows,
    with_struct_fields,
)
from forumlake.llm.spans import redact, span_list_type
from forumlake.llm.transducers import DEOBFUSCATION_TRANSDUCERS, RewrittenText

PII_KINDS = ("email", "ip", "card", "phone")

_LOCAL_PART = re.compile(r"[A-Za-z0-9._%+-]+")
_AT_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_OCTET = re.compile(r"0*+(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[0-9]{0,2})")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_PREFILTER_PATTERN = "|".join(
    ["[0-9@]", *(transducer.trigger for transducer in DEOBFUSCATION_TRANSDUCERS)]
)

_SPAN_LIST_TYPE = span_list_type("disguised")


def scan_pii(documents: DataFrame, text: str = "text") -> DataFrame:
    """Add a ``pii`` column: an array of (``kind``, ``start``, ``end``, ``disguised``) spans.

    Matches in the original text are leftmost and non-overlapping within a kind. IP octets must be
    at most 255, cards need 13 to 19 digits that pass the Luhn check, and phone numbers need a +
    and 9 to 15 digits; invalid matches are discarded entirely. ``disguised`` marks spans found
    only after deobfuscation. Spans are sorted by kind, in ``PII_KINDS`` order, then by offset.

    Null or empty texts have no spans, and runtime is linear in text length. Rows are processed
    independently, so duplicate rows get identical spans and empty input gives empty output. An
    existing ``pii`` column is overwritten; all other columns are preserved.
    """
    spans = map_texts(text, find_pii, _SPAN_LIST_TYPE, _PREFILTER_PATTERN)
    return with_struct_fields(documents, F.struct(spans.alias("pii")))


def redact_pii(documents: DataFrame, text: str = "text") -> DataFrame:
    """Add ``pii`` as in ``scan_pii``, and ``redacted``: the text with spans masked as ``[KIND]``.

    Texts without PII, including nulls, are copied to ``redacted`` unchanged.
    """
    result_type = pa.struct([("pii", _SPAN_LIST_TYPE), ("redacted", pa.string())])
    scan_result = map_texts(text, _find_and_redact, result_type, _PREFILTER_PATTERN)
    scanned_df = pack_rows(documents, found=scan_result).select(
        INPUT_ROW, F.inline(F.array("found"))
    )
    original_text = F.col(INPUT_ROW)[text]
    return unpack_rows(
        scanned_df.withColumn("redacted", F.coalesce("redacted", original_text)),
        "pii",
        "redacted",
    )


def find_pii(text: str) -> list[tuple[str, int, int, bool]]:
    """Return the PII spans in a single text. See ``scan_pii`` for the matching rules."""
    obfuscated_by_span = dict.fromkeys(_find_identifiers(text), False)
    deobfuscated = RewrittenText(text, DEOBFUSCATION_TRANSDUCERS)
    if deobfuscated.text != text:
        for kind, start, end in _find_identifiers(deobfuscated.text):
            # Obfuscated emails must end in letters, to avoid matching prices like "4 @ 2.50".
            if kind != "email" or deobfuscated.text[end - 2 : end].isalpha():
                obfuscated_by_span.setdefault(
                    (kind, *deobfuscated.source_span(start, end)), True
                )
    spans = [
        (*span, is_obfuscated) for span, is_obfuscated in obfuscated_by_span.items()
    ]
    return sorted(spans, key=lambda span: (PII_KINDS.index(span[0]), span))


def _find_and_redact(text: str) -> tuple[list, str | None]:
    spans = find_pii(text)
    return spans, redact(text, spans) if spans else None


def _find_identifiers(text: str) -> Iterator[tuple[str, int, int]]:
    yield from (("email", *span) for span in _find_emails(text))
    for match in _IP.finditer(text):
        if all(map(_OCTET.fullmatch, match[0].split("."))):
            yield "ip", *match.span()
    for match in _CARD.finditer(text):
        if 13 <= len(digits := _extract_digits(match[0])) <= 19 and _passes_luhn(
            digits
        ):
            yield "card", *match.span()
    for match in _PHONE.finditer(text):
        if 9 <= len(_extract_digits(match[0])) <= 15:
            yield "phone", *match.span()


def _find_emails(text: str) -> Iterator[tuple[int, int]]:
    """Yield email spans, matching backwards from the @ to avoid quadratic time on long words."""
    search_start = 0
    for domain_match in _AT_DOMAIN.finditer(text):
        local_match = _LOCAL_PART.match(text[search_start : domain_match.start()][::-1])
        if local_match:
            yield domain_match.start() - local_match.end(), domain_match.end()
        search_start = domain_match.end() if local_match else domain_match.start()


def _extract_digits(number: str) -> list[int]:
    return [int(character) for character in number if character.isdigit()]


def _passes_luhn(digits: list[int]) -> bool:
    doubled = (sum(divmod(2 * digit, 10)) for digit in digits[-2::-2])
    return (sum(digits[::-2]) + sum(doubled)) % 10 == 0
