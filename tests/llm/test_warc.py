"""Tests for WARC I/O: lossless round trips, third-party archives and simulated corruption."""

from base64 import b32encode
from collections import Counter
from hashlib import sha1, sha256
from io import BytesIO
from random import Random
from struct import pack

import pytest
import zstandard

from forumlake.llm.warc import read_warc, resolve_revisits, write_warc
from forumlake.llm.warc_format import WarcRecord, format_record, read_archive
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text
from tests.support import collect_multiset, make_df

PAGE_SCHEMA = "page_id bigint, url string, html string"
WARC_HEADERS = {
    "WARC-Type": "resource",
    "WARC-Record-ID": "<urn:test:1>",
    "WARC-Date": "2020-01-01T00:00:00Z",
    "WARC-Target-URI": "http://example.org/",
}
VALID_RECORD = format_record(WARC_HEADERS, b"some content")
compress = zstandard.ZstdCompressor(
    write_checksum=True, write_content_size=False
).compress


def make_skippable_frame(content, magic_nibble=0xD):
    return pack("<II", 0x184D2A50 + magic_nibble, len(content)) + content


def outcomes(archive, max_bytes=1 << 20):
    results = (result for _, result in read_archive(BytesIO(archive), max_bytes))
    return [
        result.payload if isinstance(result, WarcRecord) else str(result)
        for result in results
    ]


def test_round_trip_is_lossless_and_uses_dictionary_compression(spark, tmp_path):
    rng = Random(0)
    bodies = [f"<html><body>{generate_text(rng, 80)}</body></html>" for _ in range(400)]
    bodies += [
        *EDGE_CASE_TEXTS,
        "\r\n\r\nWARC/1.1\r\n\r\n",
        "a" * 500_000,
        generate_text(rng, 200_000),
    ]
    pages_df = make_df(
        spark,
        PAGE_SCHEMA,
        [(n, f"http://é.example/{n}", b) for n, b in enumerate(bodies)],
    )
    output_dir = tmp_path / "my archives"
    assert write_warc(pages_df.repartition(3), str(output_dir)) == len(bodies)

    records_df = read_warc(spark, str(output_dir))
    expected = [
        (str(n), url, (html or "").encode()) for n, url, html in pages_df.collect()
    ]
    assert collect_multiset(records_df, "page_id", "url", "payload") == Counter(
        expected
    )

    [first_file, *_] = files = sorted(output_dir.iterdir())
    data = first_file.read_bytes()
    offset, _ = next(read_archive(BytesIO(data), 1 << 30))
    assert len(files) == 3 and data[:offset] == make_skippable_frame(data[8:offset])
    dictionary = zstandard.ZstdCompressionDict(zstandard.decompress(data[8:offset]))
    decompressor = zstandard.ZstdDecompressor(dict_data=dictionary).decompressobj()
    first_record = decompressor.decompress(data[offset:])
    assert (
        first_record.startswith(b"WARC/1.1\r\n")
        and first_record.count(b"WARC-Record-ID") == 1
    )
    assert "Dictionary mismatch" in outcomes(data[offset:])[0]


def test_large_duplicate_payloads_become_revisits_of_smallest_id(
    spark, tmp_path, as_if_large
):
    large_html, small_html = "é" * 50, "x" * 99
    rows = [(n, "u", large_html) for n in (None, 3, 3, *range(4, 200))]
    rows += [(1, None, small_html), (2, "a\r\nb", small_html)]
    write_warc(make_df(spark, PAGE_SCHEMA, rows), str(tmp_path))
    records_df = read_warc(spark, str(tmp_path))
    assert collect_multiset(records_df.where("record_type = 'revisit'"), "payload") == {
        (b"",): 197
    }

    large_metadata, small_metadata = (
        (len(h.encode()), sha256(h.encode()).hexdigest())
        for h in (large_html, small_html)
    )
    expected = [
        (n and str(n), *large_metadata, "revisit", "3", "u")
        for n in (None, *range(4, 200))
    ]
    expected += [("3", *large_metadata, "response", None, "u")] * 2
    expected += [("1", *small_metadata, "response", None, "about:blank")]
    expected += [("2", *small_metadata, "response", None, "a%0D%0Ab")]
    assert collect_multiset(resolve_revisits(records_df)) == Counter(expected)


def test_archives_are_never_overwritten(spark, tmp_path):
    pages_df = make_df(spark, PAGE_SCHEMA, [(1, "u", "x")])
    write_warc(pages_df, str(tmp_path))
    with pytest.raises(FileExistsError):
        write_warc(pages_df, str(tmp_path))


def test_reads_raw_dictionaries_extension_frames_and_legacy_records():
    digest = b32encode(sha1(b"body").digest())
    legacy_record = (
        b"WARC/1.0\r\nwarc-type: metadata\r\nWARC-Record-ID:\r\n <urn:2>\r\nWARC-Date: 2020\r\n"
        b"WARC-Block-Digest: sha1:"
        + digest
        + b"\r\nContent-Length: 004\r\n\r\nbody\r\n\r\n"
    )
    dict_compressor = zstandard.ZstdCompressor(
        dict_data=zstandard.ZstdCompressionDict(VALID_RECORD)
    )
    frames = [
        make_skippable_frame(VALID_RECORD),
        dict_compressor.compress(VALID_RECORD),
        make_skippable_frame(b"?", 0),
        compress(legacy_record),
    ]
    assert outcomes(b"".join(frames)) == [b"some content", b"body"]
    assert outcomes(b"") == []


@pytest.mark.parametrize(
    ("damaged", "message"),
    [
        (compress(VALID_RECORD.replace(b"WARC/1.1", b"WARC/9.9")), "malformed"),
        (compress(VALID_RECORD.replace(b"WARC-Date", b"WARC-Time")), "warc-date"),
        (compress(VALID_RECORD.replace(b"Target-URI", b"Other")), "warc-target-uri"),
        (
            compress(VALID_RECORD.replace(b"Length: 12", b"Length: 11")),
            "Content-Length",
        ),
        (compress(VALID_RECORD + VALID_RECORD), "Content-Length"),
        (compress(VALID_RECORD[:-2]), "Content-Length"),
        (compress(VALID_RECORD.replace(b"some", b"same")), "digest"),
        (compress(VALID_RECORD)[:-4] + b"\0\0\0\0", "checksum"),
        (compress(format_record(WARC_HEADERS, bytes(3 << 20))), "exceeds"),
    ],
    ids="version date target length two_records trailer digest checksum bomb".split(),
)
def test_reader_continues_after_corrupt_record(damaged, message):
    before, error, after = outcomes(
        compress(VALID_RECORD) + damaged + compress(VALID_RECORD)
    )
    assert before == after == b"some content" and message in error


def test_reports_truncation_at_any_offset():
    frame_bytes = compress(VALID_RECORD)
    for truncated_length in range(1, len(frame_bytes)):
        payload, error = outcomes(frame_bytes + frame_bytes[:truncated_length])
        assert payload == b"some content" and isinstance(error, str)


def test_corruption_raises_when_strict_and_yields_error_row_otherwise(spark, tmp_path):
    (tmp_path / "cut.warc.zst").write_bytes(compress(VALID_RECORD) + b"junk")
    with pytest.raises(Exception, match="not a Zstandard frame"):
        read_warc(spark, str(tmp_path)).collect()
    permissive_rows = collect_multiset(
        read_warc(spark, str(tmp_path), strict=False), "offset", "error"
    )
    assert permissive_rows == {
        (0, None): 1,
        (len(compress(VALID_RECORD)), "not a Zstandard frame"): 1,
    }
