"""Test byte-level BPE against tiktoken and a naive merge loop, and check round trips."""

import os
import sys
import unicodedata
from base64 import b64decode
from hashlib import sha256
from itertools import pairwise
from random import Random
from struct import pack

import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from forumlake.llm import bpe, jobs
from forumlake.llm.bpe import SPLIT_PATTERN, Tokenizer
from forumlake.llm.rank_queue import RankQueue, merge_bytes
from tests.llm.corpus import EDGE_CASE_TEXTS, SYLLABLES, generate_text
from tests.support import make_df

SINGLE_BYTE_VOCAB = {bytes([byte]): byte for byte in range(256)}


@pytest.fixture(scope="module")
def expected():
    with open(
        os.path.join(os.environ["TOKENIZER_DIR"], jobs.DEFAULT_VOCABULARY_FILE), "rb"
    ) as vocab_file:
        ranks = {
            b64decode(token): int(rank) for token, rank in map(bytes.split, vocab_file)
        }
    encoding = tiktoken.Encoding(
        "own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return encoding.encode_ordinary


@pytest.fixture(scope="module")
def tokenizer(spark):
    return jobs.load_tokenizer(spark)


@settings(database=None, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 9_000), st.integers(0, 50))))
def test_queue_pops_by_rank_then_position(entries):
    queue = RankQueue(9_001)
    for entry in entries:
        queue.push(*entry)
    assert [queue.pop() for _ in entries] == sorted(entries)
    assert not any([queue.root, *queue.branches, *queue.leaves])


@settings(database=None, deadline=None, max_examples=400)
@given(
    st.lists(st.text("ab", min_size=2, max_size=5), unique=True),
    st.text("ab", min_size=1),
)
def test_merge_bytes_matches_naive_loop_with_non_monotonic_ranks(tokens, word):
    ranks = SINGLE_BYTE_VOCAB | {
        token.encode(): rank for rank, token in enumerate(tokens, 256)
    }
    parts = [letter.encode() for letter in word]
    while pairs := [
        (r, i) for i, (a, b) in enumerate(pairwise(parts)) if (r := ranks.get(a + b))
    ]:
        _, index = min(pairs)
        parts[index : index + 2] = [parts[index] + parts[index + 1]]
    assert merge_bytes(word.encode(), ranks, RankQueue(len(ranks))) == [
        ranks[p] for p in parts
    ]


def test_edge_case_and_long_texts_match_tiktoken_and_round_trip(
    spark, tokenizer, expected
):
    rng = Random(0)
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *(generate_text(rng, 200, language) for language in SYLLABLES),
        "it's  we'LL \x1c\x85\xa0\u3000 12½ <|endoftext|>\r\n\r\n  x",
        "a" * 30_001,
        generate_text(rng, 4_000, "cc").replace(" ", ""),
        generate_text(rng, 60_000, "ff"),
    ]
    df = make_df(spark, "text string", [(text,) for text in texts])
    encoded_df = df.withColumn("ids", tokenizer.encode("text"))
    results = encoded_df.withColumn("back", tokenizer.decode("ids")).collect()
    assert len(results) == len(texts)
    for text, ids, decoded in results:
        assert (ids, decoded) == (expected(text or ""), (text or "").encode())


def test_newly_assigned_code_points_match_tiktoken(spark, tokenizer, expected):
    all_chars = "".join(map(chr, range(sys.maxunicode + 1)))
    alphanumerics = regex.findall(r"[\p{L}\p{N}]", all_chars)
    # An apostrophe starts a new pre-token after a letter or digit, but attaches to a symbol.
    text = "".join(
        f"{char}'s " for char in alphanumerics if unicodedata.category(char) == "Cn"
    )
    ids_df = make_df(spark, "text string", [(text,)]).select(
        tokenizer.encode("text", verify=True)
    )
    assert ids_df.first()[0] == expected(text)


def test_cache_eviction_does_not_change_encoding(spark, expected, monkeypatch):
    monkeypatch.setattr(bpe, "REMEMBERED_PIECES", 3)
    text = generate_text(Random(1), 500)
    ids_col = jobs.load_tokenizer(spark).encode("text")
    assert make_df(spark, "text string", [(text,)]).select(ids_col).first()[
        0
    ] == expected(text)


def test_unknown_and_null_ids_decode_to_null(spark, tokenizer):
    id_lists = [None, [None], [-1], [64, 10**6], [], [64]]
    df = make_df(spark, "ids array<int>", [(ids,) for ids in id_lists])
    results = df.select(
        tokenizer.decode("ids"), tokenizer.digests("ids")["n_tokens"]
    ).collect()
    assert list(map(tuple, results)) == [(None, None)] * 4 + [(b"", 0), (b"a", 1)]


def test_invalid_utf8_encodes_as_replacement_character(spark, tokenizer, expected):
    invalid_df = spark.range(1).select(
        F.unhex(F.lit("61ff62")).cast("string").alias("text")
    )
    assert invalid_df.select(tokenizer.encode("text")).first()[0] == expected(
        "a\ufffdb"
    )


def test_verification_fails_when_pattern_skips_characters(spark):
    words_only = Tokenizer(spark, SINGLE_BYTE_VOCAB, pattern=r"\w+").encode(
        "text", verify=True
    )
    assert make_df(spark, "text string", [("ab",)]).select(words_only).first()[0] == [
        97,
        98,
    ]
    with pytest.raises(Exception, match="decode to another text"):
        make_df(spark, "text string", [("a b",)]).select(words_only).collect()


def test_rejects_vocabulary_with_missing_single_bytes(spark):
    with pytest.raises(ValueError, match="lacks the single bytes"):
        Tokenizer(spark, {b"a": 0})


def test_token_digests_job_matches_tiktoken(spark, sample_dir, expected):
    texts = dict(
        spark.read.parquet(f"{sample_dir}/documents.parquet")[
            "doc_id", "text"
        ].collect()
    )
    results = jobs.token_digests(spark, sample_dir).collect()
    assert len(results) == len(texts)
    for doc_id, *digests in results:
        ids, text = expected(texts[doc_id]), texts[doc_id].encode()
        hashes = [
            sha256(data).hexdigest() for data in (pack(f"<{len(ids)}I", *ids), text)
        ]
        assert digests == [len(ids), *hashes]
