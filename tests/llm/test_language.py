"""Test language identification: codeword distances, held-out accuracy and ambiguous texts."""

from itertools import combinations
from random import Random
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F

from forumlake.llm import jobs
from forumlake.llm.language import codewords, fit_language_model, identify_languages
from tests.llm.corpus import SYLLABLES, generate_text
from tests.support import collect_multiset, make_df

DOCUMENT_SCHEMA = "text string, lang string"


def labelled(rng, texts_per_language, num_words):
    return [
        (generate_text(rng, num_words, lang), lang)
        for lang in SYLLABLES
        for _ in range(texts_per_language)
    ]


@pytest.fixture(scope="module")
def training(spark):
    invalid_rows = [(None, "aa"), ("123", "zz"), ("kakiku", None)]
    return make_df(spark, DOCUMENT_SCHEMA, labelled(Random(0), 80, 40) + invalid_rows)


@pytest.fixture(scope="module")
def model(training):
    return fit_language_model(training)


@pytest.mark.parametrize("languages", [2, 3, 4, 5, 6, 8, 9, 40])
def test_codeword_hamming_distance_exceeds_half_length_and_no_bit_is_constant(
    languages,
):
    codebook = codewords(languages)
    assert (
        min((a != b).sum() for a, b in combinations(codebook, 2))
        > codebook.shape[1] / 2
    )
    assert (np.abs(codebook.sum(axis=0)) < languages).all()


def test_decode_corrects_single_bit_errors(model):
    for language, codeword in enumerate(model.codewords):
        for error_mask in np.eye(len(codeword)):
            assert (
                model.decode(2 * codeword * (1 - 2 * error_mask)).argmax() == language
            )


def test_classifies_unseen_texts_in_seven_languages(spark, model):
    df = make_df(spark, DOCUMENT_SCHEMA, labelled(Random(1), 30, 12))
    results = identify_languages(df, model).collect()
    assert model.languages == sorted(SYLLABLES)
    assert all(
        r.lang_pred == r.lang and not r.ambiguous and 0 < r.score <= 1 for r in results
    )


def test_flags_mixed_language_text_as_ambiguous(model):
    rng = Random(2)
    aa_words, dd_words = (
        generate_text(rng, 400, lang).split() for lang in ("aa", "dd")
    )
    results = [
        model.predict(" ".join(aa_words[:n] + dd_words[n:]), 0.05)
        for n in range(0, 401, 2)
    ]
    flagged = [{best, second} for best, _, second, ambiguous in results if ambiguous]
    assert 0 < len(flagged) < 40 and all(pair == {"aa", "dd"} for pair in flagged)


def test_long_text_is_not_truncated(model):
    rng = Random(3)
    text = generate_text(rng, 1_000, "aa") * 160 + generate_text(rng, 1_000, "ff") * 500
    assert model.predict(text, 0.05)[0] == "ff"


def test_texts_without_letters_are_undetermined(spark, model):
    df = make_df(spark, "text string", [(None,), ("",), ("12 ² _ !?",), ("😀",)])
    results = collect_multiset(
        identify_languages(df, model), "lang_pred", "score", "ambiguous"
    )
    assert results == {("und", 0.0, True): 4}


def test_model_is_invariant_to_duplicates_and_partitioning(training):
    baseline = fit_language_model(training, texts_per_language=40)
    refitted = fit_language_model(
        training.union(training).repartition(5), texts_per_language=40
    )
    assert np.array_equal(baseline.weights, refitted.weights)


@pytest.mark.parametrize(("rows", "expected"), [([], "und"), ([("kaki", "aa")], "aa")])
def test_prediction_is_constant_with_fewer_than_two_languages(spark, rows, expected):
    model = fit_language_model(make_df(spark, DOCUMENT_SCHEMA, rows))
    result_df = identify_languages(
        make_df(spark, DOCUMENT_SCHEMA, [("ungber", "bb")]), model
    )
    assert result_df.first().lang_pred == expected


def test_held_out_accuracy_without_label_leakage(spark, sample_dir, tmp_path):
    documents_df = spark.read.parquet(f"{sample_dir}/documents.parquet")
    labels = dict(documents_df["doc_id", "lang"].collect())
    held_out_ids = {doc_id for doc_id in labels if crc32(b"%d" % doc_id) % 4 == 2}
    masked_lang = F.when(F.col("doc_id").isin(held_out_ids), "xx").otherwise(
        F.col("lang")
    )
    documents_df.withColumn("lang", masked_lang).write.parquet(
        str(tmp_path / "documents.parquet")
    )

    results = [
        row
        for row in jobs.language_report(spark, str(tmp_path)).collect()
        if row.held_out
    ]
    assert {row.doc_id for row in results} == held_out_ids
    assert np.mean([row.lang_pred == labels[row.doc_id] for row in results]) > 0.97
