"""Test WARC archives with round trips and byte-level format checks."""

import random
import struct
from hashlib import sha1
from pathlib import Path

import pytest
import zstandard

from sitebook.llm import queries, warc
from tests.comparison import sort_rows, collect_sorted
from tests.faults import stopped_at
from tests.llm.corpus import make_df, random_text, sample_rows, with_conflicting_columns

PAGES_SCHEMA = "page_id long, url string, html string"
SUMMARY_COLUMNS = (
    "page_id",
    "payload_bytes",
    "payload_digest",
    "record_type",
    "refers_to",
)


def expected_records(rows: list[tuple]) -> list[tuple]:
    records = []
    for page_id, _, html in rows:
        payload = (html or "").encode()
        same_payload_ids = [
            row[0] for row in rows if row[2] == html and row[0] is not None
        ]
        canonical_id = (
            max(same_payload_ids, default=page_id) if len(payload) >= 1000 else page_id
        )
        type_and_ref = (
            ("response", None) if canonical_id == page_id else ("revisit", canonical_id)
        )
        records.append(
            (page_id, len(payload), sha1(payload).hexdigest(), *type_and_ref)
        )
    return sort_rows(records)


def test_sample_is_archived_as_zstd_frames_with_shared_dictionary(
    spark, sample_dir, out
):
    rows = sample_rows(sample_dir, "pages", "page_id", "url", "html")
    assert collect_sorted(
        queries.archived_pages(spark, sample_dir, out)
    ) == expected_records(rows)
    html_by_id = {row[0]: row[2] for row in rows}
    bytes_saved = 0
    for page_id, file_name, offset, length in collect_sorted(
        warc.read_index(spark, out)
    ):
        archive_bytes = Path(out, file_name).read_bytes()
        magic, dict_size = struct.unpack_from("<II", archive_bytes)
        dictionary = zstandard.ZstdCompressionDict(archive_bytes[8 : 8 + dict_size])
        compressed = archive_bytes[offset : offset + length]
        record = zstandard.ZstdDecompressor(dictionary).decompress(compressed)
        assert magic == 0x184D2A5D
        assert (
            zstandard.get_frame_parameters(compressed).dict_id
            == dictionary.dict_id()
            != 0
        )
        assert record.startswith(b"WARC/1.1\r\n")
        assert record.endswith(html_by_id[page_id].encode() + b"\r\n\r\n")
        bytes_saved += len(zstandard.compress(record)) - length
    assert bytes_saved > 300 * len(rows)


def test_edge_cases_round_trip(spark, tmp_path):
    # The last two rows embed a fake WARC header, which the reader must not parse as a new record.
    large_html = "é" * 500
    fake_header = "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"
    rows = [(n, f"http://a.example/{n}", large_html) for n in (-3, 1, 7, 7, None)]
    rows += [(n, "", "x" * 999) for n in (10, 11)] + [
        (12, None, None),
        (13, "http://ü/", ""),
    ]
    rows += [
        (14, "u", random_text(random.Random(0), 400_000)),
        (15, "u", fake_header),
        (16, fake_header, "\0"),
    ]
    pages_df = with_conflicting_columns(
        make_df(spark, rows, PAGES_SCHEMA), "body", "content", "original", "payload"
    )
    output_dir = str(tmp_path / "with a space")
    index_df = warc.write_archives(pages_df, output_dir, file_bytes=1)
    records_df = warc.read_archives(spark, output_dir)
    assert index_df.select("file").distinct().count() == len(rows)
    assert collect_sorted(records_df.select(*SUMMARY_COLUMNS)) == expected_records(rows)
    records_by_id = {row.page_id: row for row in records_df.collect()}
    assert all(
        records_by_id[n].payload == (html or "").encode() for n, _, html in rows[5:]
    )
    assert (records_by_id[12].url, records_by_id[13].url) == (
        "about:blank",
        "http://%C3%BC/",
    )
    assert (records_by_id[1].payload, records_by_id[1].refers_to_url) == (
        None,
        "http://a.example/7",
    )


def test_ignores_orphan_files_and_detects_corruption(spark, out):
    pages_df = make_df(spark, [(n, "u", f"page {n}") for n in range(9)], PAGES_SCHEMA)
    warc.write_archives(pages_df, out)
    archive_path = next(Path(out).glob("*.warc.zst"))
    # Inject faults: an orphan file from a failed task, then a truncated archive.
    Path(out, "lost.warc.zst").write_bytes(archive_path.read_bytes())
    assert warc.read_archives(spark, out).count() == 9
    archive_path.write_bytes(archive_path.read_bytes()[:-20])
    with pytest.raises(Exception, match="DamagedArchive"):
        warc.read_archives(spark, out).count()
    with pytest.raises(FileExistsError):
        warc.write_archives(pages_df, out)


def test_fetch_reads_only_requested_records(spark, out):
    rows = [(n, f"http://a.example/{n}", f"{n % 20} " * 600) for n in range(30)]
    index_df = warc.write_archives(
        make_df(spark, [*rows, rows[5], (None, "u", "")], PAGES_SCHEMA), out
    )
    expected = collect_sorted(
        warc.read_archives(spark, out).where("page_id IN (0, 5, 12, 29)")
    )
    _, file_name, offset, length = index_df.where("page_id = 11").first()
    # Inject a fault: zero out the frame of a page that is not requested.
    with Path(out, file_name).open("r+b") as archive_file:
        archive_file.seek(offset)
        archive_file.write(bytes(length))
    requested_ids_df = make_df(
        spark, [(n,) for n in (0, 5, 12, 12, 29, 99, None)], "page_id long"
    )
    fetched = collect_sorted(
        warc.fetch_records(
            with_conflicting_columns(requested_ids_df, "file", "offset"), out
        )
    )
    assert fetched == expected and len(fetched) == 5
    assert warc.fetch_records(requested_ids_df.limit(0), out).count() == 0
    with pytest.raises(Exception, match="DamagedArchive"):
        warc.fetch_records(make_df(spark, [(11,)], "page_id long"), out).count()


def test_empty_table_produces_no_records(spark, out):
    assert warc.write_archives(make_df(spark, [], PAGES_SCHEMA), out).count() == 0
    assert warc.read_archives(spark, out).count() == 0


def test_interrupted_write_can_be_retried_in_same_directory(spark, tmp_path, out):
    pages_df = make_df(spark, [(n, "u", f"page {n}") for n in range(5)], PAGES_SCHEMA)
    with stopped_at("/index"):
        warc.write_archives(pages_df, out)
    with pytest.raises(FileNotFoundError, match="no finished archives"):
        warc.read_archives(spark, out)
    warc.write_archives(pages_df, out)
    assert collect_sorted(warc.read_archives(spark, out).select("page_id")) == [
        (n,) for n in range(5)
    ]
    with pytest.raises(FileExistsError, match="other files"):
        warc.write_archives(pages_df, str(tmp_path))
