"""Check that WARC archives round-trip exactly and are readable with a plain Zstandard decoder."""

import random
from datetime import UTC, datetime

import pytest
import zstandard
from pyspark.errors import PythonException

from tests.compare import assert_matches_sql, assert_rows
from tests.llm.corpora import make_df, random_text, with_conflicting_columns
from tillhouse.llm import queries
from tillhouse.llm.warc import read_warc, restore_pages, write_warc

PAGES_SCHEMA = "page_id long, url string, html string"


def make_site_pages(count):
    """Generate synthetic pages that share one HTML template."""
    rng = random.Random(1)
    menu = "".join(
        f'<li><a href="/{word}">{word}</a></li>'
        for word in random_text(rng, 60).split()
    )
    return [
        (
            n,
            f"http://example.com/{n}",
            f"<html><ul>{menu}</ul><p>{random_text(rng, 30)}</p></html>",
        )
        for n in range(count)
    ]


def test_edge_case_pages_round_trip_and_duplicates_become_revisits(
    spark, tmp_path, as_if_large
):
    long_html, short_html = "é" * 50, "x" * 99
    # This synthetic payload mimics a WARC record to check that the reader does not parse it as one.
    fake_record = "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\0"
    pages = [
        *(
            (page_id, "http://example.com/é", long_html)
            for page_id in (5, -3, -3, 0, None)
        ),
        *((page_id, None, short_html) for page_id in (10, 11)),
        (12, "http://example.com/", None),
        (13, "http://example.com/", fake_record),
        (14, "http://example.com/", random_text(random.Random(2), 500_000)),
    ]
    archive_dir = str(tmp_path / "an archive é")
    write_warc(
        with_conflicting_columns(make_df(spark, pages, PAGES_SCHEMA)), archive_dir
    )
    records = read_warc(spark, archive_dir)
    revisits = records.filter("record_type = 'revisit'")
    actual = revisits.select("page_id", "refers_to", "payload_bytes", "payload")
    assert_rows(actual, [(page_id, -3, 100, None) for page_id in (5, 0, None)])
    assert_rows(restore_pages(records), [(*page[:2], page[2] or "") for page in pages])


def test_url_encoding_prevents_header_injection(spark, tmp_path):
    pages = [(1, "http://a b/\r\nWARC-Type: revisit", "x"), (2, "", "")]
    write_warc(make_df(spark, pages, PAGES_SCHEMA), str(tmp_path))
    actual = read_warc(spark, str(tmp_path)).select("url", "record_type")
    encoded_url = "http://a%20b/%0D%0AWARC-Type:%20revisit"
    assert_rows(actual, [(encoded_url, "response"), (None, "response")])


def test_each_record_is_a_frame_decodable_with_embedded_dictionary(spark, tmp_path):
    pages = make_site_pages(400)
    warc_date = datetime(2024, 5, 6, tzinfo=UTC)
    (archive,) = write_warc(
        make_df(spark, pages, PAGES_SCHEMA).coalesce(1), str(tmp_path), warc_date
    ).collect()
    content = (tmp_path / archive.file).read_bytes()
    assert (archive.records, archive.bytes) == (400, len(content))
    assert content[:4] == bytes.fromhex("5d2a4d18")
    dictionary = zstandard.decompress(
        content[8 : 8 + int.from_bytes(content[4:8], "little")]
    )
    decoder = zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(dictionary))

    size_without_dictionary = 0
    for page_id, offset in (
        read_warc(spark, str(tmp_path)).select("page_id", "offset").collect()
    ):
        record = decoder.decompress(content[offset:])
        assert (
            record.startswith(b"WARC/1.1\r\n")
            and b"WARC-Date: 2024-05-06T00:00:00Z" in record
        )
        assert record.endswith(pages[page_id][2].encode() + b"\r\n\r\n")
        size_without_dictionary += len(zstandard.compress(record))
    assert len(content) < size_without_dictionary / 2
    with pytest.raises(zstandard.ZstdError):
        zstandard.decompress(content[offset:])


def test_files_roll_over_and_orphan_files_are_ignored(spark, tmp_path):
    pages = make_site_pages(200)
    manifest = write_warc(
        make_df(spark, pages, PAGES_SCHEMA).coalesce(1),
        str(tmp_path),
        file_bytes=15_000,
    )
    assert manifest.count() > 2
    first_file = tmp_path / manifest.first().file
    (tmp_path / "pages-of-a-lost-attempt.warc.zst").write_bytes(first_file.read_bytes())
    assert_rows(restore_pages(read_warc(spark, str(tmp_path))), pages)
    # Deliberately truncate the file mid-record.
    first_file.write_bytes(first_file.read_bytes()[:-5])
    with pytest.raises(PythonException, match="ends inside a record"):
        read_warc(spark, str(tmp_path)).collect()


def test_handles_empty_input(spark, tmp_path):
    assert write_warc(make_df(spark, [], PAGES_SCHEMA), str(tmp_path)).collect() == []
    assert read_warc(spark, str(tmp_path)).collect() == []


def test_warc_round_trip_matches_reference_sql(spark, sample_dir, tmp_path):
    pages = queries.read_table(spark, sample_dir, "pages")
    page_copies = pages.selectExpr(
        "-1 - page_id", "url", "left(html, page_id * page_id)"
    )
    pages.union(page_copies).write.parquet(f"{tmp_path}/pages.parquet")
    for data_dir in (sample_dir, str(tmp_path)):
        assert_matches_sql(
            queries.warc_round_trip(spark, data_dir), queries.WARC_RECORDS_SQL, data_dir
        )
