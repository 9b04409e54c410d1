"""Deobfuscate text while tracking each character's offset in the source."""

from __future__ import annotations

import re
import unicodedata
from bisect import bisect_right
from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import NamedTuple

# (start, exclusive end, replacement text)
Edit = tuple[int, int, str]

# Cyrillic and Greek homoglyphs of Latin letters, plus variants of the dot, dash and plus sign.
_HOMOGLYPHS = {
    **dict(zip("асԁеһіјорԛѕԝху", "acdehijopqswxy", strict=True)),
    **dict(zip("АВСЕНІЈКМОРЅТХУ", "ABCEHIJKMOPSTXY", strict=True)),
    **dict(zip("αικορυν", "aikopuv", strict=True)),
    **dict(zip("ΑΒΕΗΙΚΜΝΟΡΤΧΥΖ", "ABEHIKMNOPTXYZ", strict=True)),
    **dict.fromkeys("。｡", "."),
    **dict.fromkeys("‐‑‒–−", "-"),
    "➕": "+",
}

# The digits from 0 to 9 in English, German, French and Spanish.
_DIGIT_NAMES = (
    "zero one two three four five six seven eight nine",
    "null eins zwei drei vier fünf sechs sieben acht neun",
    "zéro un deux trois quatre cinq six sept huit neuf",
    "cero uno dos tres cuatro cinco seis siete ocho nueve",
)
_DIGITS = {
    name: str(digit)
    for names in _DIGIT_NAMES
    for digit, name in enumerate(names.split())
}
_DIGIT_WORDS = "|".join(_DIGITS)
# Words for "@" and ".". Of the latter, only "dot" is rare enough in prose to match unbracketed.
_AT_WORDS = "at|arobase|arroba"
_DOT_WORDS = "dot|punkt|point|punto"
_BARE_DOT = "dot"

_NON_LATIN = "[^\x00-\x7f\xc0-\xff]"
_NON_LATIN_CHARACTER = re.compile(_NON_LATIN)

_NUMERAL = rf"(?:[0-9]++|(?:{_DIGIT_WORDS})\b)"
_NUMERAL_SEPARATOR = rf"(?: +{_BARE_DOT} +|[ ,.()-]{{1,3}})"
_NUMBER = re.compile(
    rf"\b(?:plus +)?{_NUMERAL}(?:{_NUMERAL_SEPARATOR}{_NUMERAL})++", re.I
)
_NUMBER_PART = re.compile(
    rf"\b({_DIGIT_WORDS})\b|(plus +)| +{_BARE_DOT} +|([ ,-]+)", re.I
)

_OPEN, _CLOSE = r"[\[({<] *", r" *[\])}>]"
_BRACKETED = rf"{_OPEN}(?:({_AT_WORDS}|@)|{_DOT_WORDS}|\.){_CLOSE}"
_BRACKETED_SYMBOL = re.compile(rf" {{0,3}}{_BRACKETED} {{0,3}}", re.I)
# "at" is common in prose, so it is treated as @ only before a domain with a spelled-out dot.
_SPELLED_DOMAIN = rf"(?:[a-z0-9-]++\.)*+[a-z0-9-]++[ _]++{_BARE_DOT}[ _]++[a-z]{{2}}"
_SPELLED_SYMBOL = re.compile(
    rf"(?<=[a-z0-9])[ _]++(?:((?:{_AT_WORDS})(?=[ _]++{_SPELLED_DOMAIN})|@)|{_BARE_DOT})"
    r"[ _]++(?=[a-z0-9])",
    re.I,
)


class Transducer(NamedTuple):
    """A text rewrite step whose ``edits`` function yields its replacements in offset order.

    Text without digits or @ is left unchanged unless it matches the RE2 pattern ``trigger``.
    """

    edits: Callable[[str], Iterable[Edit]]
    trigger: str


class RewrittenText:
    """The ``text`` produced by applying transducers to a source string in sequence."""

    def __init__(self, source: str, transducers: Sequence[Transducer]) -> None:
        self.text = source
        # One offset map per step, with (output start, output end, input start, input end) per edit.
        self._steps: list[list[tuple[int, int, int, int]]] = []
        for transducer in transducers:
            self._apply(transducer.edits(self.text))

    def source_span(self, start: int, end: int) -> tuple[int, int]:
        """Return the shortest source span that produced ``text[start:end]``."""
        for offset_map in reversed(self._steps):
            start = _get_source_span(offset_map, start)[0]
            end = _get_source_span(offset_map, end - 1)[1]
        return start, end

    def _apply(self, edits: Iterable[Edit]) -> None:
        parts, offset_map = [], [(0, 0, 0, 0)]
        for start, end, replacement in edits:
            _, write_pos, _, read_pos = offset_map[-1]
            parts += [self.text[read_pos:start], replacement]
            output_start = write_pos + start - read_pos
            offset_map.append(
                (output_start, output_start + len(replacement), start, end)
            )
        if parts:
            self.text = "".join(parts) + self.text[offset_map[-1][3] :]
            self._steps.append(offset_map)


def _get_source_span(
    offset_map: list[tuple[int, int, int, int]], index: int
) -> tuple[int, int]:
    """Map an output index to its input span: a whole edit, or a single unchanged character."""
    _, output_end, start, end = offset_map[
        bisect_right(offset_map, index, key=lambda entry: entry[0]) - 1
    ]
    source_index = end + index - output_end
    return (start, end) if index < output_end else (source_index, source_index + 1)


def _homoglyph_edits(text: str) -> Iterator[Edit]:
    """Convert homoglyphs, wide or styled forms and digits to ASCII; drop invisible characters."""
    for match in _NON_LATIN_CHARACTER.finditer(text):
        character = match[0]
        if (
            unicodedata.category(character) in ("Cf", "Me")
            or "\ufe00" <= character <= "\ufe0f"
        ):
            yield *match.span(), ""
        elif character.isdecimal():
            yield *match.span(), str(int(character))
        elif (
            normalized := _HOMOGLYPHS.get(character) or _normalize_character(character)
        ).isascii():
            yield *match.span(), normalized


def _normalize_character(character: str) -> str:
    """Apply NFKC, except to symbols such as ™ and … that expand to multiple characters."""
    normalized = unicodedata.normalize("NFKC", character)
    return normalized if len(normalized) == 1 or character.isalpha() else character


def _spelled_digit_edits(text: str) -> Iterator[Edit]:
    """Convert digit words to contiguous digits in numeral runs with at least two such words."""
    for number in _NUMBER.finditer(text):
        parts = list(_NUMBER_PART.finditer(text, *number.span()))
        if sum(part[1] is not None for part in parts) < 2:
            continue
        for part in parts:
            word, plus, separator = part.groups()
            if word:
                yield *part.span(), _DIGITS.get(word.casefold(), word)
            elif plus or separator:
                yield *part.span(), "+" if plus else ""


def _symbol_edits(pattern: re.Pattern) -> Callable[[str], Iterator[Edit]]:
    """Build an edit function that replaces each match with "@" if group 1 matched, else "."."""
    return lambda text: (
        (*m.span(), "@" if m[1] else ".") for m in pattern.finditer(text)
    )


DEOBFUSCATION_TRANSDUCERS = (
    Transducer(_homoglyph_edits, r"[^\x00-\x7f\x{c0}-\x{ff}]"),
    Transducer(_symbol_edits(_BRACKETED_SYMBOL), f"(?i:{_BRACKETED})"),
    Transducer(
        _spelled_digit_edits, rf"(?i:\b(?:{_DIGIT_WORDS})[ ,.()-]+(?:{_DIGIT_WORDS})\b)"
    ),
    Transducer(_symbol_edits(_SPELLED_SYMBOL), f"(?i:[ _]{_BARE_DOT}[ _])"),
)
