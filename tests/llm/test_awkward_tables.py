"""Test every operator on empty tables, null rows, duplicate rows and conflicting column names."""

import pytest
from pyspark.sql import functions as F

from forumlake.llm import jobs
from forumlake.llm.columns import with_struct_fields
from forumlake.llm.embedding_duplicates import find_embedding_duplicates
from forumlake.llm.language import fit_language_model, identify_languages
from forumlake.llm.mixing import Mixture, mix_sources
from forumlake.llm.near_duplicates import drop_near_duplicates
from forumlake.llm.pii import redact_pii
from forumlake.llm.secret_scan import scan_secrets
from forumlake.llm.top_k import top_k
from forumlake.llm.urls import filter_urls
from forumlake.llm.warc import read_warc, resolve_revisits, write_warc
from forumlake.sources.scratch import new_scratch_path
from tests.support import make_df

INPUT_SCHEMA = "doc_id bigint, text string, lang string, source string, url string, embedding array<float>"
EDGE_CASE_ROWS = [
    (None,) * 6,
    *[(1, "kaki kuta tina", "aa", "s", "http://a.example/", [1.0, 0.0])] * 2,
    (2, "ungber eiach", "bb", "s", "http://b.example/", [0.0, 1.0]),
]
# Names of output and intermediate columns, plus names that need quoting.
CONFLICTING_COLUMN_NAMES = (
    "input_row id root kept count size set sketch vector label draw host PATH rule verdict fit "
    "secrets pii found redacted lang_pred Score ambiguous domain epoch n_tokens identity cut "
    "payload digest fingerprint rank _salt _row_id a.b `"
).split()


def archived(rows):
    warc_dir = new_scratch_path(rows.sparkSession)
    write_warc(rows, warc_dir, page_id="doc_id", html="text")
    return resolve_revisits(read_warc(rows.sparkSession, warc_dir))


def with_token_digests(rows):
    tokenizer = jobs.load_tokenizer(rows.sparkSession)
    return with_struct_fields(rows, tokenizer.digests(tokenizer.encode("text")))


def judged(rows):
    return filter_urls(rows, rows.withColumn("bad", F.col("doc_id") > 1))


# Each entry is (operator, output column, expected column values for ``EDGE_CASE_ROWS``).
OPERATORS = {
    "secrets": (scan_secrets, "secrets", [[]] * 4),
    "language": (
        lambda rows: identify_languages(rows, fit_language_model(rows)),
        "lang_pred",
        ["aa", "aa", "bb", "und"],
    ),
    "urls": (judged, "host", ["", "a.example", "a.example", "b.example"]),
    "warc": (archived, "payload_bytes", [0, 12, 14, 14]),
    "mixing": (lambda rows: mix_sources(rows, Mixture()), "n_tokens", [2, 3, 3]),
    "pii": (redact_pii, "pii", [[]] * 4),
    "top_k": (lambda rows: top_k(rows, rows, vec_id="doc_id"), "rank", [1, 1, 1, 2]),
    "documents": (drop_near_duplicates, "doc_id", [1, 2, None]),
    "embeddings": (
        lambda rows: find_embedding_duplicates(rows, vec_id="doc_id"),
        "n_links",
        [0, 0, 1, 1],
    ),
    "bpe": (
        lambda rows: with_token_digests(rows).where("n_tokens > 0"),
        "doc_id",
        [1, 1, 2],
    ),
}
PROJECTING_OPERATORS = ("warc", "top_k", "embeddings")


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_input_returns_empty_result(spark, name):
    operator, column, _ = OPERATORS[name]
    assert operator(make_df(spark, INPUT_SCHEMA, [])).select(column).collect() == []


@pytest.mark.parametrize("name", OPERATORS)
def test_handles_nulls_duplicates_and_column_name_conflicts(spark, name):
    operator, column, expected = OPERATORS[name]
    df = make_df(spark, INPUT_SCHEMA, EDGE_CASE_ROWS).withColumns(
        dict.fromkeys(CONFLICTING_COLUMN_NAMES, F.lit("mine"))
    )
    result_df = operator(df)
    results = result_df.collect()
    assert sorted((row[column] for row in results), key=str) == expected
    assert len({col_name.lower() for col_name in result_df.columns}) == len(
        result_df.columns
    )
    if name not in PROJECTING_OPERATORS:
        assert {
            row[input_col]
            for row in results
            for input_col in ("input_row", "id", "a.b", "`")
        } == {"mine"}
