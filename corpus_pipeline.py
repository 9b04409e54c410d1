"""Five-stage pipeline that turns raw documents into token ids.

Each stage takes (spark, docs, sf_dir) and processes the full output of the previous stage. All but
the last return the ``documents`` schema. Every stage handles texts of any length without
truncation, ignores extra columns regardless of name, and returns an empty table for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forumlake.llm.jobs import DEFAULT_MIXTURE, load_tokenizer
from forumlake.llm.language import fit_language_model, identify_languages
from forumlake.llm.mixing import mix_sources
from forumlake.llm.near_duplicates import drop_near_duplicates
from forumlake.llm.pii import redact_pii
from forumlake.sources.scratch import compute_and_stage
from forumlake.sources.tables import read_table

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language classifier on the labelled documents and set ``lang`` to its prediction.

    Documents are dropped if their text is null, has no letters, or is ambiguous between two
    languages. If no document is labelled, the model has no languages and all rows are dropped.
    """
    identified_df = identify_languages(docs, fit_language_model(docs)).where(
        ~F.col("ambiguous")
    )
    return identified_df.withColumn("lang", F.col("lang_pred")).select(
        *DOCUMENT_COLUMNS
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near-duplicate documents, keeping the smallest id in each cluster.

    Documents are linked if they share 80% of their five-word shingles. Exact duplicate rows are
    kept once. Texts without words and rows with a null id pass through unchanged.
    """
    return drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS))


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders and update ``n_chars``. Rows without PII are unchanged."""
    n_chars = F.when(F.size("pii") > 0, F.length("redacted")).otherwise(
        F.col("n_chars")
    )
    redacted_df = redact_pii(docs).withColumns(
        {"text": F.col("redacted"), "n_chars": n_chars}
    )
    return redacted_df.select(*DOCUMENT_COLUMNS)


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Apply the default mixture, emitting each document in full once per epoch that samples it.

    Texts without words are dropped. A null language or source is treated as a separate group.
    """
    return mix_sources(docs, DEFAULT_MIXTURE).select(*DOCUMENT_COLUMNS)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each row's text with ``token_ids`` and ``n_tokens``. A null text has no tokens.

    The ids are verified with a round-trip decode before the text is dropped.
    """
    token_ids = load_tokenizer(spark).encode("text", verify=True).alias("token_ids")
    encoded_df = docs.select("doc_id", "lang", "source", token_ids)
    return encoded_df.withColumn("n_tokens", F.size("token_ids").cast("long"))


STAGES = [
    ("language_id", keep_identified_languages),
    ("near_dedup", keep_one_of_each_group),
    ("pii", redact_personal_data),
    ("mixing", mix_to_target_weights),
    ("bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table.

    Each intermediate result is staged as Parquet and deleted once the next stage has finished.
    """

    def run_stages(num_stages: int) -> DataFrame:
        if num_stages == 0:
            return read_table(spark, sf_dir, "documents")
        _, stage_fn = STAGES[num_stages - 1]
        return compute_and_stage(
            lambda: stage_fn(spark, run_stages(num_stages - 1), sf_dir)
        )

    return run_stages(len(STAGES))
