"""Jobs that run each operator over the full tables in a data directory.

The tables are ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality,
toxic), ``pages`` (page_id, url, html) and ``embeddings`` (vec_id, embedding).
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forumlake.llm import pii, secret_scan, spans
from forumlake.llm.bpe import Tokenizer
from forumlake.llm.columns import with_struct_fields
from forumlake.llm.embedding_duplicates import CosineIndex, find_embedding_duplicates
from forumlake.llm.language import fit_language_model, identify_languages
from forumlake.llm.mixing import Mixture, mix_sources
from forumlake.llm.near_duplicates import SimilarityConfig, find_near_duplicates
from forumlake.llm.top_k import top_k
from forumlake.llm.urls import UrlRule, filter_urls, extract_url_path
from forumlake.llm.warc import read_warc, resolve_revisits, write_warc
from forumlake.operators.joins import join_hot_keys
from forumlake.sources.scratch import new_scratch_path
from forumlake.sources.tables import read_table

DEFAULT_VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"

URL_RULES = (
    UrlRule("block", "net", "/"),
    UrlRule("allow", "example.net", "/en/"),
    UrlRule("block", "example.com", "/de/"),
    UrlRule("allow", "org", "/fr/"),
)

# Downsample the large crawl, upweight curated sources, and double English's weight in each domain.
DEFAULT_MIXTURE = Mixture(
    domains={"src0": "crawl"} | {f"src{number}": "curated" for number in range(1, 7)},
    weights={
        ("crawl",): 2,
        ("curated",): 4,
        ("other",): 4,
        **{(domain, "en"): 2 for domain in ("crawl", "curated", "other")},
    },
    share=0.8,
    max_epochs=2,
)


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and list the secrets in each document."""
    scanned_df = secret_scan.scan_secrets(read_table(spark, data_dir, "documents"))
    pattern_matches = F.filter("secrets", lambda span: ~span.confirmed)
    summary_cols = spans.summary(pattern_matches, list(secret_scan.PATTERNS))
    return scanned_df.select(
        "doc_id", *summary_cols, spans.format_spans("secrets").alias("spans")
    )


def language_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, excluding the 25% ``held_out`` split from training."""
    held_out = F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False)
    )
    documents = read_table(spark, data_dir, "documents")
    predictions_df = identify_languages(
        documents, fit_language_model(documents.where(~held_out))
    )
    return predictions_df.select(
        "doc_id",
        held_out.alias("held_out"),
        "lang_pred",
        "score",
        "runner_up",
        "ambiguous",
    )


def url_verdicts(
    spark: SparkSession, data_dir: str, max_bad_share: float = 0.3
) -> DataFrame:
    """Allow or block each page using the URL rules, falling back to host reputation.

    The last number in a page's URL path is the ``doc_id`` of its document. The page is bad if that
    document is labelled toxic or low quality, and unlabelled if the document has no label.
    """
    pages = read_table(spark, data_dir, "pages")
    is_bad = F.greatest(F.col("quality") == 0, F.col("toxic") == 1)
    labels = (
        read_table(spark, data_dir, "labels")
        .groupBy("doc_id")
        .agg(F.max(is_bad).alias("bad"))
    )
    page_docs_df = pages.select(
        "page_id", "url", _extract_last_number(extract_url_path("url")).alias("doc_id")
    )
    labelled_pages_df = join_hot_keys(
        page_docs_df, labels, ["doc_id"], "inner", unique_by=["page_id"]
    )
    verdicts_df = filter_urls(
        pages.select("page_id", "url"),
        labelled_pages_df,
        URL_RULES,
        "url",
        max_bad_share,
    )
    return verdicts_df.drop("url")


def warc_round_trip(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write all pages to ``.warc.zst`` archives, then read them back and report on each page.

    Without ``out_dir``, the archives are scratch files that are deleted when the application ends.
    """
    archive_dir = out_dir or new_scratch_path(spark)
    pages = read_table(spark, data_dir, "pages")
    write_warc(pages, archive_dir)
    id_type = pages.schema["page_id"].dataType
    id_casts = {name: F.col(name).cast(id_type) for name in ("page_id", "refers_to")}
    return (
        resolve_revisits(read_warc(spark, archive_dir))
        .withColumns(id_casts)
        .drop("url")
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample documents with the default mixture, returning one row per document and epoch."""
    mixed_df = mix_sources(read_table(spark, data_dir, "documents"), DEFAULT_MIXTURE)
    return mixed_df.select(
        "doc_id", "domain", "lang", "source", "epoch", "n_tokens", "used_tokens"
    )


def pii_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and list the PII in each document."""
    scanned_df = pii.scan_pii(read_table(spark, data_dir, "documents"))
    summary_cols = spans.summary(
        F.filter("pii", lambda span: ~span.disguised), pii.PII_KINDS
    )
    return scanned_df.select(
        "doc_id", *summary_cols, spans.format_spans("pii").alias("spans")
    )


def nearest_embeddings(
    spark: SparkSession, data_dir: str, k: int = 10, query_every: int = 100
) -> DataFrame:
    """Find the top ``k`` neighbours of each embedding whose id is divisible by ``query_every``."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return top_k(embeddings.where(F.col("vec_id") % query_every == 0), embeddings, k)


def duplicate_documents(
    spark: SparkSession, data_dir: str, shingle_words: int = 4, threshold: float = 0.8
) -> DataFrame:
    """Cluster exact and near-duplicate documents."""
    documents = read_table(spark, data_dir, "documents")
    return find_near_duplicates(documents, SimilarityConfig(shingle_words, threshold))


def duplicate_embeddings(
    spark: SparkSession, data_dir: str, threshold: float = 0.95
) -> DataFrame:
    """Cluster near-duplicate embeddings by cosine similarity."""
    return find_embedding_duplicates(
        read_table(spark, data_dir, "embeddings"), CosineIndex(threshold)
    )


def token_digests(
    spark: SparkSession, data_dir: str, vocabulary: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of both forms."""
    tokenizer = load_tokenizer(spark, vocabulary)
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return with_struct_fields(
        documents, tokenizer.digests(tokenizer.encode("text"))
    ).drop("text")


def load_tokenizer(spark: SparkSession, vocabulary: str | None = None) -> Tokenizer:
    """Load a tokenizer from a file, by default ``DEFAULT_VOCABULARY_FILE`` in ``$TOKENIZER_DIR``."""
    path = vocabulary or os.path.join(
        os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY_FILE
    )
    return Tokenizer.from_file(spark, path)


def _extract_last_number(text: Column) -> Column:
    return F.regexp_extract(text, r"(?<![0-9])([0-9]++)[^0-9]*+\z", 1).try_cast("long")
