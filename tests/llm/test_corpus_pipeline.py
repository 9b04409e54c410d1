"""Test the pipeline stages individually and end to end. All PII in these tests is synthetic."""

from random import Random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from forumlake.llm.jobs import load_tokenizer
from forumlake.sources.scratch import stage
from tests.llm.corpus import replace_random_words, generate_text
from tests.support import collect_multiset, make_df, collect_sorted_ids

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
CLEAN_DOC_IDS = range(60)
NO_TEXT, EMPTY, DIGITS, COPY, NEAR_COPY, PRIVATE, UNLABELLED, LONG = range(100, 108)


@pytest.fixture(scope="module")
def documents(spark):
    rng = Random(0)
    doc_languages = zip(CLEAN_DOC_IDS, ["aa", "bb"] * 30, strict=True)
    rows = [
        (n, generate_text(rng, 120, lang), lang, f"src{n % 9}")
        for n, lang in doc_languages
    ]
    rows += [
        rows[5],
        (None, None, None, None),
        (NO_TEXT, None, "aa", "src0"),
        (EMPTY, "", "aa", "src0"),
        (DIGITS, "12 34", "bb", "src0"),
        (COPY, *rows[0][1:]),
        (NEAR_COPY, replace_random_words(rng, rows[2][1], 1), "aa", "src1"),
        (PRIVATE, f"{generate_text(rng, 50)}: jo [at] example.org", "aa", "src1"),
        (UNLABELLED, generate_text(rng, 50, "bb"), None, None),
        (LONG, generate_text(rng, 50_000), "aa", "src2"),
    ]
    return make_df(
        spark, DOCUMENT_SCHEMA, [(*row, row[1] and len(row[1]) or None) for row in rows]
    )


@pytest.fixture(scope="module")
def outputs(spark, documents):
    """Return each stage's output, with conflicting column names added to its input."""
    conflicting_cols = dict.fromkeys(
        "ambiguous kept pii redacted epoch token_ids".split(), F.lit("mine")
    )
    results, df = {}, documents
    for name, stage_fn in corpus_pipeline.STAGES:
        results[name] = df = stage(
            stage_fn(spark, df.withColumns(conflicting_cols), "unused")
        )
    return results


def test_all_stages_except_last_preserve_document_schema(documents, outputs):
    assert [df.dtypes for df in outputs.values()][:-1] == [documents.dtypes] * 4


def test_language_id_drops_only_undetermined_texts(outputs):
    filtered_df = outputs["language_id"]
    assert collect_sorted_ids(filtered_df, "doc_id") == sorted(
        [*CLEAN_DOC_IDS, 5, COPY, NEAR_COPY, PRIVATE, UNLABELLED, LONG]
    )
    assert dict(filtered_df["doc_id", "lang"].collect())[UNLABELLED] == "bb"


def test_near_dedup_keeps_one_document_per_cluster(outputs):
    assert collect_sorted_ids(outputs["near_dedup"], "doc_id") == [
        *CLEAN_DOC_IDS,
        PRIVATE,
        UNLABELLED,
        LONG,
    ]


def test_redaction_modifies_only_pii(outputs):
    [(doc_id, text, _, _, n_chars)] = collect_multiset(
        outputs["pii"]
    ) - collect_multiset(outputs["near_dedup"])
    assert (doc_id, text[-9:], n_chars) == (PRIVATE, ": [EMAIL]", len(text))
    assert outputs["pii"].count() == outputs["near_dedup"].count()


def test_mixing_emits_whole_documents_at_most_twice(outputs):
    row_counts = collect_multiset(outputs["mixing"])
    assert (
        set(row_counts) <= set(collect_multiset(outputs["pii"]))
        and max(row_counts.values()) == 2
    )


def test_end_to_end_output_decodes_to_mixed_texts(spark, documents, outputs, tmp_path):
    documents.write.parquet(str(tmp_path / "documents.parquet"))
    text_col = load_tokenizer(spark).decode("token_ids").cast("string").alias("text")
    decoded_df = corpus_pipeline.run(spark, str(tmp_path)).select("doc_id", text_col)
    assert collect_multiset(decoded_df) == collect_multiset(
        outputs["mixing"], "doc_id", "text"
    )


@pytest.mark.parametrize(("place", "survivors"), list(enumerate([0, 2, 2, 0, 2])))
def test_stage_handles_null_rows_and_empty_input(spark, place, survivors):
    _, stage_fn = corpus_pipeline.STAGES[place]
    assert (
        len(
            stage_fn(
                spark, make_df(spark, DOCUMENT_SCHEMA, [(None,) * 5] * 2), ""
            ).collect()
        )
        == survivors
    )
    assert stage_fn(spark, make_df(spark, DOCUMENT_SCHEMA, []), "").collect() == []
