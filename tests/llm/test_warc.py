"""Test that WARC archives round-trip their source pages and conform to the format."""

from __future__ import annotations

import re
import struct
from pathlib import Path

import pytest
import zstandard
from pyspark.errors import PythonException

from quayside.llm.warc import read_archives, write_archives
from quayside.operators import skew
from tests.compare import assert_same_rows
from tests.llm.corpus import make_df_with_extra_columns, random_text

PAGE_SCHEMA = "page_id long, url string, html string"
HTML_TEMPLATE = (
    "<html><head><title>{}</title></head><body><nav>"
    + random_text(0, 80)
    + "</nav>{}</body></html>"
)
PAGES = [
    (n, f"https://example.org/{n}", HTML_TEMPLATE.format(n, random_text(n, 40)))
    for n in range(200)
]


def round_trip_pages(
    spark, folder: Path, pages: list[tuple], *columns: str, **options
) -> list[tuple]:
    write_archives(
        make_df_with_extra_columns(spark, pages, PAGE_SCHEMA), str(folder), **options
    )
    return read_archives(spark, str(folder)).select(*columns).collect()


def read_frames(path: Path) -> list[tuple[int, bytes]]:
    """Return the compressed size and decompressed content of each frame after the dictionary."""
    data = path.read_bytes()
    magic, dict_size = struct.unpack_from("<II", data)
    assert magic == 0x184D2A5D
    dictionary = zstandard.ZstdCompressionDict(
        data[8 : 8 + dict_size], zstandard.DICT_TYPE_FULLDICT
    )
    remaining, frames = data[8 + dict_size :], []
    while remaining:
        assert (
            zstandard.get_frame_parameters(remaining).dict_id
            == dictionary.dict_id()
            != 0
        )
        decompressor = zstandard.ZstdDecompressor(dictionary).decompressobj()
        content = decompressor.decompress(remaining)
        frames.append((len(remaining) - len(decompressor.unused_data), content))
        remaining = decompressor.unused_data
    return frames


def test_edge_case_pages_round_trip(spark, tmp_path):
    # Synthetic injection attempts: a URL that mimics a header and a page that mimics a record.
    forged = "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"
    long_text = random_text(1, 900_000)
    pages = [(1, None, "é\0😀"), (2, "http://a/ü b\r\nX: y", forged)]
    pages += [(None, "", long_text), (4, "x", None)]
    expected = [
        (1, "about:blank", "é\0😀".encode(), 7),
        (2, "http://a/%C3%BC%20b%0D%0AX:%20y", forged.encode(), len(forged)),
        (None, "about:blank", long_text.encode(), len(long_text.encode())),
        (4, "x", b"", 0),
    ]
    columns = "page_id", "url", "payload", "payload_bytes"
    assert_same_rows(round_trip_pages(spark, tmp_path, pages, *columns), expected)


@pytest.mark.parametrize("broadcasts", [True, False])
def test_duplicates_become_revisits_of_max_id_unless_below_min_size(
    spark, tmp_path, monkeypatch, broadcasts
):
    monkeypatch.setattr(skew, "fits_broadcast", lambda *_: broadcasts)
    ids_by_html = {"abc": [1, 5, 5, None], "ab": [6, 7], "abcd": [None, None]}
    pages = [
        (page_id, "http://a/", html)
        for html, page_ids in ids_by_html.items()
        for page_id in page_ids
    ]
    columns = "page_id", "payload_bytes", "record_type", "refers_to"
    responses = [(5, 3), (5, 3), (6, 2), (7, 2), (None, 4), (None, 4)]
    assert_same_rows(
        round_trip_pages(spark, tmp_path, pages, *columns, min_revisit_bytes=3),
        [(n, 3, "revisit", 5) for n in (1, None)]
        + [(*r, "response", None) for r in responses],
    )


def test_each_record_is_one_frame_and_dictionary_improves_compression(spark, tmp_path):
    pages = [*PAGES, (-1, "https://example.org/copy", PAGES[0][2])]
    assert len(round_trip_pages(spark, tmp_path, pages, "page_id")) == len(pages)
    sizes, records = zip(
        *(frame for path in tmp_path.glob("*.zst") for frame in read_frames(path))
    )

    assert len(records) == len(pages)
    for record in records:
        header, _, block = record.partition(b"\r\n\r\n")
        assert header.startswith(b"WARC/1.1\r\n") and block.endswith(b"\r\n\r\n")
        assert int(re.search(rb"Content-Length: (\d+)", header)[1]) == len(block) - 4
    (target_id,) = re.findall(rb"WARC-Refers-To: (\S+)", b"".join(records))
    assert [
        PAGES[0][2].encode() in r for r in records if b"Record-ID: " + target_id in r
    ] == [True]
    assert sum(sizes) < 0.6 * sum(len(zstandard.compress(record)) for record in records)


def test_rolls_over_to_new_file_at_max_size(spark, tmp_path):
    assert (
        len(round_trip_pages(spark, tmp_path, PAGES[:5], "page_id", max_file_bytes=1))
        == 5
    )
    assert len(list(tmp_path.glob("*.warc.zst"))) == 5


def test_corrupt_archive_raises_error(spark, tmp_path):
    round_trip_pages(spark, tmp_path, PAGES[:1], "page_id")
    (path,) = tmp_path.glob("*.warc.zst")
    # Simulate corruption by overwriting the end of the only record.
    path.write_bytes(path.read_bytes()[:-8] + bytes(8))
    with pytest.raises(PythonException):
        read_archives(spark, str(tmp_path)).collect()


def test_empty_input_returns_no_records(spark, tmp_path):
    assert round_trip_pages(spark, tmp_path, [], "page_id") == []
