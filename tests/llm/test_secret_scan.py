"""Tests for secret scanning. All keys, tokens and passwords are synthetic, built from random bytes."""

import json
import re
from base64 import b64encode, urlsafe_b64encode
from hashlib import sha256
from random import Random
from textwrap import wrap

import pytest

from forumlake.llm import jobs
from forumlake.llm.secret_scan import find_secrets, scan_secrets
from tests.llm.corpus import EDGE_CASE_TEXTS
from tests.support import make_df

random_bytes = Random(0).randbytes


def encode_der(tag, *contents):
    body = b"".join(contents)
    length_bytes = (
        bytes([len(body)]) if len(body) < 128 else b"\x82" + len(body).to_bytes(2)
    )
    return bytes([tag]) + length_bytes + body


def encode_length_prefixed(*parts):
    return b"".join(len(part).to_bytes(4) + part for part in parts)


def make_jwt(header, *parts):
    encoded = map(urlsafe_b64encode, [json.dumps(header).encode(), *parts])
    return ".".join(part.decode().rstrip("=") for part in encoded)


def encode_base64(data):
    return b64encode(data).decode()


def encode_pem(data, line_break="\n", width=64):
    lines = [
        "-----BEGIN KEY-----",
        *wrap(encode_base64(data), width),
        "-----END KEY-----",
    ]
    return line_break.join(lines)


def confirmed(text):
    return [
        (kind, text[start:end])
        for kind, start, end, is_confirmed in find_secrets(text)
        if is_confirmed
    ]


def reference_secret_spans(text):
    keywords = "password|passwd|secret|token|api_?key"
    assignment_pattern = (
        rf"""({keywords})["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    )
    matches = [
        ("assign", m)
        for m in re.finditer(assignment_pattern, text, re.I | re.A)
        if len(m[2]) >= 8
    ]
    matches += [
        ("access", m) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16
    ]
    matches += [("hex", m) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32]
    return sorted(
        ((kind, *match.span()) for kind, match in matches), key=lambda span: span[1]
    )


ZERO = encode_der(2, b"\0")
ALGORITHM = encode_der(0x30, encode_der(6, b"\x2b\x65\x70"))
RSA_KEY_DER = encode_der(
    0x30, ZERO, *(encode_der(2, random_bytes(64)) for _ in range(8))
)
OPENSSH_KEY_HEADER = (
    b"openssh-key-v1\0"
    + encode_length_prefixed(b"none", b"none", b"")
    + (1).to_bytes(4)
    + encode_length_prefixed(random_bytes(51))
)
PRIVATE_KEYS = {
    "rsa_private_key": RSA_KEY_DER,
    "dsa_private_key": encode_der(
        0x30, ZERO, *(encode_der(2, random_bytes(40)) for _ in range(5))
    ),
    "pkcs8_private_key": encode_der(
        0x30, ZERO, ALGORITHM, encode_der(4, encode_der(4, random_bytes(32)))
    ),
    "ec_private_key": encode_der(
        0x30,
        encode_der(2, b"\1"),
        encode_der(4, random_bytes(32)),
        encode_der(0xA0, encode_der(6, random_bytes(8))),
    ),
    "encrypted_private_key": encode_der(
        0x30,
        encode_der(0x30, encode_der(6, bytes.fromhex("2a864886f70d01050d"))),
        encode_der(4, random_bytes(96)),
    ),
    "pkcs12_key_store": encode_der(
        0x30, encode_der(2, b"\3"), encode_der(0x30, encode_der(4, random_bytes(90)))
    ),
    "openssh_private_key": OPENSSH_KEY_HEADER
    + encode_length_prefixed(b"samesame" + random_bytes(128)),
    "pgp_private_key": b"\x94\x58\x04"
    + random_bytes(4)
    + b"\x16"
    + random_bytes(82)
    + b"\xcd\x03abc",
    "json_web_key": json.dumps(
        {"kty": "OKP", "x": encode_base64(random_bytes(32)), "d": "AAAA"}
    ).encode(),
}
SIGNED_JWT = make_jwt(
    {"alg": "HS256", "typ": "JWT"}, b'{"sub": "nobody"}', random_bytes(32)
)


@pytest.mark.parametrize("kind", PRIVATE_KEYS)
def test_confirms_private_key_in_every_encoding(kind):
    key = PRIVATE_KEYS[kind]
    double_encoded = encode_base64(encode_pem(key).encode())
    for encoded in (
        encode_base64(key),
        urlsafe_b64encode(key).decode(),
        key.hex().upper(),
        double_encoded,
    ):
        assert confirmed(f"😀 see {encoded} and more") == [(kind, encoded)]
    for line_break, width in [("\n", 64), ("\r\n    ", 70), ("\\n", 64), (" ", 76)]:
        body = line_break.join(wrap(encode_base64(key), width))
        assert confirmed(encode_pem(key, line_break, width)) == [(kind, body)]


def test_confirms_each_key_on_adjacent_lines():
    key = encode_base64(PRIVATE_KEYS["pkcs8_private_key"])
    assert confirmed(f"{key}\n{key}\n{key}") == [("pkcs8_private_key", key)] * 3


@pytest.mark.parametrize(
    "data",
    [
        RSA_KEY_DER[:-1],
        RSA_KEY_DER + b"\0",
        encode_der(
            0x30,
            ZERO,
            encode_der(0x30, b"\x06\x09abc"),
            encode_der(4, random_bytes(34)),
        ),
        encode_der(0x30, ALGORITHM, encode_der(3, random_bytes(33))),
        encode_der(
            0x30,
            encode_der(0x30, encode_der(2, random_bytes(40))),
            ALGORITHM,
            encode_der(3, random_bytes(64)),
        ),
        encode_der(0x30, ALGORITHM, encode_der(4, random_bytes(32))),
        OPENSSH_KEY_HEADER + encode_length_prefixed(b"not same" + random_bytes(128)),
        json.dumps({"kty": "OKP", "x": encode_base64(random_bytes(32))}).encode(),
    ],
    ids="cut padded inner_length public certificate digest ssh_check public_jwk".split(),
)
def test_malformed_and_public_structures_are_not_confirmed(data):
    assert confirmed(encode_pem(data)) == []


def test_random_bytes_are_never_confirmed():
    rng = Random(1)
    blobs = (encode_base64(rng.randbytes(rng.randint(24, 300))) for _ in range(5_000))
    assert confirmed(" , ".join(blobs)) == []


def test_jwt_requires_header_consistent_with_signature():
    encrypted_jwt = make_jwt(
        {"alg": "dir", "enc": "A256GCM"},
        b"",
        random_bytes(12),
        random_bytes(20),
        random_bytes(16),
    )
    assert confirmed(f"Bearer {SIGNED_JWT}.Next") == [("signed_token", SIGNED_JWT)]
    assert confirmed(f"({encrypted_jwt})") == [("encrypted_token", encrypted_jwt)]
    assert confirmed(SIGNED_JWT.encode().hex()) == [
        ("signed_token", SIGNED_JWT.encode().hex())
    ]
    for header, signature_size in [
        ({"alg": "HS256"}, 31),
        ({"alg": "none"}, 0),
        ({"alg": [1], "x": 1}, 32),
    ]:
        assert confirmed(make_jwt(header, b"{}", random_bytes(signature_size))) == []


def test_scan_matches_find_secrets_and_reference_patterns(spark):
    rng = Random(2)
    fragments = [
        "token",
        "TOKEN",
        "to\u212aen",
        "paſſwd",
        "api_key",
        "apikey",
        "AKIA",
        "A1B2C3",
    ]
    fragments += "=:'\"  é😀"
    fragments += [
        "0123456789abcdef",
        "short",
        "long.value",
        SIGNED_JWT,
        encode_pem(RSA_KEY_DER),
    ]
    texts = [
        "".join(rng.choices(fragments, k=rng.randint(1, 12))) for _ in range(3_000)
    ]
    df = make_df(spark, "text string", [(text,) for text in texts + EDGE_CASE_TEXTS])
    for text, spans in scan_secrets(df).collect():
        assert list(map(tuple, spans)) == find_secrets(text or "")
        assert [
            span[:3] for span in spans if not span.confirmed
        ] == reference_secret_spans(text or "")


@pytest.mark.parametrize("filler", ["a", "ey", "A" * 40 + "\n", "token ", "-", " "])
def test_detects_secret_at_end_of_long_text(filler):
    text = f"{filler * (1_000_000 // len(filler))} ; {SIGNED_JWT}"
    assert confirmed(text) == [("signed_token", SIGNED_JWT)]


def test_secret_report_counts_and_hashes_pattern_spans(spark, sample_dir):
    texts = dict(
        spark.read.parquet(f"{sample_dir}/documents.parquet")[
            "doc_id", "text"
        ].collect()
    )
    results = jobs.secret_report(spark, sample_dir).collect()
    assert len(results) == len(texts) and any(row.n_assign for row in results)
    for doc_id, *counts, digest, _ in results:
        spans = reference_secret_spans(texts[doc_id])
        assert counts == [
            sum(s[0] == kind for s in spans) for kind in ("assign", "access", "hex")
        ]
        assert (
            digest
            == sha256(
                ",".join("%s:%d:%d" % span for span in spans).encode()
            ).hexdigest()
        )
