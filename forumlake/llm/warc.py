"""Read and write web pages as Zstandard-compressed WARC archives.

Executors stream the files directly, one record at a time, so archives can be of any size. The
folder must be accessible to every executor through Arrow: a shared mount, HDFS, S3, GCS or Azure.
"""

from __future__ import annotations

import io
import re
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import chain
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid4, uuid5

import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from forumlake.llm.columns import sanitize_text
from forumlake.llm.warc_format import (
    WarcRecord,
    WarcError,
    build_dictionary_frame,
    format_record,
    read_archive,
)
from forumlake.operators.joins import join_few_matches, join_hot_keys
from forumlake.sources.files import RootedFileSystem
from forumlake.sources.scratch import short_lived_scratch, stage

WARC_SUFFIX = ".warc.zst"
MAX_RECORD_BYTES = 1 << 30

# The dictionary only affects compression. It is trained on prefixes of about this many pages.
DICTIONARY_SAMPLE_PAGES = 1_000
DICTIONARY_SAMPLE_BYTES = 8_192
DICTIONARY_BYTES = 65_536

_BATCH_BYTES = 4 << 20
_BUFFER_BYTES = 1 << 20
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"
_UNSAFE_IN_HEADER = re.compile(r"[\x00-\x20\x7f]")

# Maps string columns of ``read_warc`` to WARC headers. The page id header is a custom extension.
_WARC_HEADER_BY_COLUMN = {
    "record_type": "warc-type",
    "record_id": "warc-record-id",
    "date": "warc-date",
    "url": "warc-target-uri",
    "stated_digest": "warc-payload-digest",
    "refers_to_record": "warc-refers-to",
    "page_id": "warc-page-id",
}
_RECORD_SCHEMA = pa.schema(
    [
        ("archive", pa.string()),
        ("offset", pa.int64()),
        *((name, pa.string()) for name in _WARC_HEADER_BY_COLUMN),
        ("payload", pa.binary()),
        ("error", pa.string()),
    ]
)


def write_warc(
    pages: DataFrame,
    folder: str,
    page_id: str = "page_id",
    url: str = "url",
    html: str = "html",
    min_revisit_bytes: int = 100,
    captured_at: datetime | None = None,
) -> int:
    """Write one record per row to a folder with no existing archives, and return the record count.

    The payload is the UTF-8 encoded HTML, or empty if the HTML is null. Identical payloads of at
    least ``min_revisit_bytes`` are deduplicated: rows with the smallest id are stored as
    ``response`` and the others as a ``revisit`` that refers to it; a null id is never the smallest.
    Duplicate rows each get a record. A null or empty URL becomes ``about:blank``, and control
    characters in URLs are percent-encoded. Other columns are ignored, and empty input produces an
    empty folder.

    Each task writes one archive to a hidden temporary file and then renames it, so a retried task
    overwrites its own archive and readers never see a partial file.
    """
    target_fs = RootedFileSystem(pages.sparkSession, folder)
    if target_fs.matching(f"*{WARC_SUFFIX}"):
        raise FileExistsError(f"{folder} already holds archives")
    payloads_df = pages.select(
        F.col(page_id).alias("id"),
        sanitize_text(url).alias("url"),
        F.coalesce(html, F.lit("")).cast("binary").alias("payload"),
    ).withColumn("digest", F.sha2("payload", 256))

    with short_lived_scratch():
        originals_df = stage(
            payloads_df.where(F.length("payload") >= min_revisit_bytes)
            .groupBy("digest")
            .agg(F.min("id").alias("original"), F.count("*").alias("copies"))
            .where(F.col("copies") > 1)
            .drop("copies")
        )
        row_key = ["id", F.spark_partition_id()]
        joined_df = join_few_matches(
            payloads_df, originals_df, ["digest"], "left", unique_by=row_key
        )
        date = (captured_at or datetime.now(UTC)).strftime("%Y-%m-%dT%H:%M:%SZ")
        writer = _ArchiveWriter(
            target_fs.make_root(), _train_dictionary(payloads_df), date
        )
        counts_df = joined_df.mapInArrow(writer.write, "records long")
        return counts_df.agg(F.zeroifnull(F.sum("records"))).first()[0]


def read_warc(
    spark: SparkSession,
    path: str,
    strict: bool = True,
    max_record_bytes: int = MAX_RECORD_BYTES,
) -> DataFrame:
    """Read the ``.warc.zst`` files in a folder or matching a glob pattern, one row per record.

    The columns are ``archive``, the frame's ``offset``, ``record_type``, ``record_id``, ``date``,
    ``url``, ``stated_digest``, ``refers_to_record``, ``page_id`` (as a string) and ``payload``,
    which is empty for a revisit. Checksums, required headers, lengths and digests are validated. A
    corrupt record fails the job if ``strict``; otherwise it becomes a row with only ``archive``,
    ``offset`` and ``error`` set. Empty files and folders produce no rows.
    """
    files_df = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", f"*{WARC_SUFFIX}")
        .load(path)
    )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        archive_uris = chain.from_iterable(batch[0].to_pylist() for batch in batches)
        rows = (
            row
            for uri in archive_uris
            for row in _read_archive_rows(uri, strict, max_record_bytes)
        )
        return _to_record_batches(rows)

    return files_df.select("_metadata.file_path").mapInArrow(
        read_partition, from_arrow_schema(_RECORD_SCHEMA)
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Return the full payload's size and SHA-256 for each response and revisit from ``read_warc``.

    The columns are ``page_id``, ``payload_bytes``, ``payload_digest``, ``record_type``,
    ``refers_to`` (the page id that a revisit references) and ``url``. Size and digest are computed
    from the decoded bytes. A revisit takes them from its response, or gets nulls if that response
    is not in ``records``.
    """
    metadata_df = stage(
        records.where(F.col("record_type").isin("response", "revisit")).select(
            "page_id",
            F.length("payload").cast("long").alias("payload_bytes"),
            F.sha2("payload", 256).alias("payload_digest"),
            *(
                "record_type",
                "record_id",
                "refers_to_record",
                "url",
                "archive",
                "offset",
            ),
        )
    )
    is_revisit = F.col("record_type") == "revisit"
    payload_columns = ["payload_bytes", "payload_digest"]
    responses_df = metadata_df.where(~is_revisit)
    revisits_df = metadata_df.where(is_revisit).drop(*payload_columns)
    originals_df = responses_df.select(
        F.col("record_id").alias("refers_to_record"),
        F.col("page_id").alias("refers_to"),
        *payload_columns,
    ).distinct()
    resolved_df = join_hot_keys(
        revisits_df,
        originals_df,
        ["refers_to_record"],
        "left",
        unique_by=["archive", "offset"],
    )
    combined_df = responses_df.unionByName(resolved_df, allowMissingColumns=True)
    return combined_df.select(
        "page_id", *payload_columns, "record_type", "refers_to", "url"
    )


class _ArchiveWriter:
    def __init__(self, folder_uri: str, dictionary: bytes, date: str) -> None:
        self.folder_uri = folder_uri
        self.dictionary = dictionary
        self.date = date

    def write(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is None:
            return
        fs, folder = FileSystem.from_uri(self.folder_uri)
        temp_path = f"{folder}/.{uuid4().hex}.draft"
        count = 0
        compression_dict = (
            zstandard.ZstdCompressionDict(self.dictionary) if self.dictionary else None
        )
        compressor = zstandard.ZstdCompressor(
            dict_data=compression_dict, write_checksum=True
        )
        with fs.open_output_stream(temp_path, None, _BUFFER_BYTES) as archive:
            archive.write(
                build_dictionary_frame(self.dictionary) if self.dictionary else b""
            )
            for batch in chain([first_batch], batches):
                for row in zip(*batch.columns, strict=True):
                    archive.write(
                        compressor.compress(self.record(*(v.as_py() for v in row)))
                    )
                count += len(batch)
        fs.move(
            temp_path,
            f"{folder}/part-{TaskContext.get().partitionId():05d}{WARC_SUFFIX}",
        )
        yield pa.record_batch({"records": [count]})

    def record(
        self,
        page_id: object,
        url: str,
        payload: bytes,
        digest: str,
        original_id: object,
    ) -> bytes:
        is_revisit = original_id not in (None, page_id)
        fields = {
            "WARC-Type": "revisit" if is_revisit else "response",
            "WARC-Record-ID": self.record_id(page_id, digest),
            "WARC-Date": self.date,
            "WARC-Target-URI": _UNSAFE_IN_HEADER.sub(lambda m: quote(m[0]), url)
            or "about:blank",
            "WARC-Page-ID": page_id,
            "WARC-Payload-Digest": f"sha256:{digest}",
            "WARC-Profile": _REVISIT_PROFILE if is_revisit else None,
            "WARC-Refers-To": (
                self.record_id(original_id, digest) if is_revisit else None
            ),
            "Content-Type": "application/http; msgtype=response",
        }
        http_header = _HTTP_HEADER_TEMPLATE.format(len(payload)).encode()
        return format_record(
            fields, http_header if is_revisit else http_header + payload
        )

    def record_id(self, page_id: object, digest: str) -> str:
        """Return a deterministic id, so a revisit can refer to a record written by another task."""
        return f"<{uuid5(NAMESPACE_URL, f'{self.date}/{page_id}/{digest}').urn}>"


def _train_dictionary(payloads_df: DataFrame) -> bytes:
    """Train a compression dictionary on a bounded sample, or return empty bytes if too small."""
    fraction = min(1.0, DICTIONARY_SAMPLE_PAGES / max(payloads_df.count(), 1))
    prefixes_df = payloads_df.sample(fraction, seed=0).select(
        F.substring("payload", 1, DICTIONARY_SAMPLE_BYTES)
    )
    samples = [bytes(prefix) for (prefix,) in prefixes_df.collect() if prefix]
    try:
        return zstandard.train_dictionary(
            DICTIONARY_BYTES, samples, k=1024, d=8
        ).as_bytes()
    except zstandard.ZstdError:
        return b""


def _read_archive_rows(uri: str, strict: bool, max_record_bytes: int) -> Iterator[dict]:
    fs, path = FileSystem.from_uri(uri)
    with io.BufferedReader(fs.open_input_file(path), _BUFFER_BYTES) as stream:
        for offset, result in read_archive(stream, max_record_bytes):
            location = {"archive": uri, "offset": offset}
            if isinstance(result, WarcRecord):
                columns = {
                    column: result.fields.get(header)
                    for column, header in _WARC_HEADER_BY_COLUMN.items()
                }
                yield location | columns | {"payload": result.payload}
            elif strict:
                raise WarcError(f"{uri} at byte {offset}: {result}")
            else:
                yield location | {"error": str(result)}


def _to_record_batches(rows: Iterable[dict]) -> Iterator[pa.RecordBatch]:
    batch, batch_bytes = [], 0
    for row in rows:
        batch.append(row)
        batch_bytes += len(row.get("payload", b"")) + len(row["archive"])
        if batch_bytes >= _BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(batch, _RECORD_SCHEMA)
            batch, batch_bytes = [], 0
    yield pa.RecordBatch.from_pylist(batch, _RECORD_SCHEMA)
