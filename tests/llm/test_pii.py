"""Tests for PII detection and redaction. All addresses, numbers and obfuscations are synthetic."""

import re
from hashlib import sha256
from random import Random

import pytest

from forumlake.llm import jobs
from forumlake.llm.pii import PII_KINDS, find_pii, redact_pii, scan_pii
from forumlake.llm.transducers import DEOBFUSCATION_TRANSDUCERS, RewrittenText
from tests.llm.corpus import EDGE_CASE_TEXTS
from tests.support import make_df


def reference_pii_spans(text):
    def extract_digits(match):
        return [int(c) for c in re.findall("[0-9]", match[0])]

    def is_valid_card(match):
        luhn_terms = (
            d * (1 + position % 2)
            for position, d in enumerate(reversed(extract_digits(match)))
        )
        return (
            13 <= len(extract_digits(match)) <= 19
            and sum(term // 10 + term % 10 for term in luhn_terms) % 10 == 0
        )

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (r"[0-9]+(\.[0-9]+){3}", lambda m: max(map(int, m[0].split("."))) <= 255),
        "card": (r"[0-9]([\x20-]?[0-9])+", is_valid_card),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda m: 9 <= len(extract_digits(m)) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in filter(is_valid, re.finditer(pattern, text))
    ]


@pytest.mark.parametrize(
    ("kind", "disguise"),
    [
        ("email", "jo.doe [at] example [dot] org"),
        ("email", "jo(AT)mail{punkt}example<.>org"),
        ("email", "jo dot doe at mail.example DOT org"),
        ("email", "jo_at_example_dot_org"),
        ("email", "jo@example dot org"),
        ("email", "jо＠ехаmple．org"),
        ("email", "ﬁ\u200bona@exam\u00adple。org"),
        ("ip", "192[.]0[.]2[.]17"),
        ("ip", "one nine two dot zero dot two dot 17"),
        ("ip", "١٩٢.٠.٢.١٧"),
        ("card", "４１１１\u00a0１１１１‑１１１１ 𝟏𝟏𝟏𝟏"),
        ("card", "Four one one one 1111 1111 one-one-one-one"),
        ("card", "four 111 1111 1111 111 one"),
        ("phone", "plus one five five five, zero one zero, zero one nine nine"),
        ("phone", "+49 drei null fünf 550 199"),
    ],
)
def test_detects_obfuscated_pii_at_exact_source_offsets(kind, disguise):
    prefix = "😀 ﬃ\u200b two three [at] ok: "
    expected_span = (kind, len(prefix), len(prefix) + len(disguise), True)
    assert find_pii(f"{prefix}{disguise}; the end") == [expected_span]


@pytest.mark.parametrize(
    "text",
    [
        "Look at example.org at noon. We meet at the dot.",
        "One two three four, then five at six point seven.",
        "Buy 4 [at] 2.50 each; version 1.2.3 of 2024-01-02.",
        "The number 4111 1111 1111 1112 un fails, as does 1.2.3.256",
        "Привет, мир. Καλημέρα κόσμε™…",
    ],
)
def test_clean_text_has_no_false_positives(text):
    assert find_pii(text) == []


def test_reports_plain_span_within_longer_obfuscated_span():
    assert find_pii("jо.doe@example.org") == [
        ("email", 0, 18, True),
        ("email", 2, 18, False),
    ]


def test_rewritten_characters_map_to_source_spans_in_order():
    source = "a\u200bｂ ﬃ (dot) one, two x"
    rewritten = RewrittenText(source, DEOBFUSCATION_TRANSDUCERS)
    source_fragments = [
        source[slice(*rewritten.source_span(i, i + 1))]
        for i in range(len(rewritten.text))
    ]
    assert rewritten.text == "ab ffi.12 x"
    assert source_fragments == [
        "a",
        "ｂ",
        " ",
        "ﬃ",
        "ﬃ",
        "ﬃ",
        " (dot) ",
        "one",
        "two",
        " ",
        "x",
    ]


def test_scan_matches_find_pii_and_reference_patterns(spark):
    rng = Random(0)
    plain_fragments = [
        *"@@...  -+()_aé",
        "b.c",
        "0",
        "17.",
        "255.",
        "256",
        "007",
        "4111",
        "1111 ",
        "+1 555",
    ]
    obfuscated_fragments = [
        *"ab.+ ",
        " at ",
        " dot ",
        "org",
        "[at]",
        "one.",
        "zéro dot ",
        "fünf ",
        "＠",
        "１.",
    ]
    texts = [
        "".join(rng.choices(fragments, k=rng.randint(1, 25)))
        for fragments in [plain_fragments, obfuscated_fragments] * 4_000
    ]
    df = make_df(spark, "text string", [(text,) for text in texts + EDGE_CASE_TEXTS])
    seen_kinds = set()
    for text, spans in scan_pii(df).collect():
        assert list(map(tuple, spans)) == find_pii(text or "")
        assert [
            span[:3] for span in spans if not span.disguised
        ] == reference_pii_spans(text or "")
        seen_kinds |= {span.kind for span in spans}
    assert seen_kinds == set(PII_KINDS)


@pytest.mark.parametrize(
    "filler", ["a", "1", "1.", " ", "(", "a@", "one ", "a at ", "а", "+1 "]
)
def test_detects_email_at_end_of_long_text(filler):
    text = f"{filler * (200_000 // len(filler))}; jo [at] example.org"
    assert ("email", len(text) - 19, len(text), True) in find_pii(text)


def test_redaction_covers_overlapping_spans_and_preserves_other_text(spark):
    expected_redactions = {
        "😀 jo (at) example.org, +1 555 010 0199.": "😀 [EMAIL], [PHONE].",
        "root@192.0.2.1 ok": "[EMAIL] ok",
    }
    df = make_df(
        spark,
        "text string",
        [(text,) for text in [*expected_redactions, *EDGE_CASE_TEXTS]],
    )
    redacted = dict(redact_pii(df)["text", "redacted"].collect())
    assert redacted == {text: text for text in EDGE_CASE_TEXTS} | expected_redactions


def test_pii_report_counts_and_hashes_plain_spans_without_extra_matches(
    spark, sample_dir
):
    texts = dict(
        spark.read.parquet(f"{sample_dir}/documents.parquet")[
            "doc_id", "text"
        ].collect()
    )
    results = jobs.pii_report(spark, sample_dir).collect()
    assert len(results) == len(texts) and any(row.n_card for row in results)
    for doc_id, *counts, digest, serialized_spans in results:
        spans = reference_pii_spans(texts[doc_id])
        assert counts == [sum(span[0] == kind for span in spans) for kind in PII_KINDS]
        assert serialized_spans == ",".join("%s:%d:%d" % span for span in spans)
        assert digest == sha256(serialized_spans.encode()).hexdigest()
