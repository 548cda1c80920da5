import hashlib
import struct
from datetime import datetime, timezone

import pytest
import zstandard

from shiftledger.llm import queries
from shiftledger.llm.warc import (
    compress_archive,
    read_warc,
    resolve_revisits,
    split_archive,
    write_warc,
)
from tests.llm.support import generate_text, with_conflicting_columns
from tests.support.frames import make_df, sort_rows, collect_sorted

NOON = datetime(2024, 3, 11, 12, tzinfo=timezone.utc)


def make_pages_df(spark, rows):
    return make_df(spark, rows, page_id="BIGINT", url="STRING", html="STRING")


def make_html_page(seed):
    return f"<html><body><nav>{generate_text(0, 80)}</nav><p>{generate_text(seed, 10)} é</p></body></html>"


def build_expected_records(html_by_id):
    first_id_by_payload, records = {}, []
    for page_id, html in sorted(html_by_id.items()):
        payload = (html or "").encode()
        original_id = (
            first_id_by_payload.setdefault(payload, page_id)
            if len(payload) >= 100
            else page_id
        )
        type_and_reference = (
            ("response", None) if original_id == page_id else ("revisit", original_id)
        )
        records.append(
            (
                page_id,
                len(payload),
                hashlib.sha256(payload).hexdigest(),
                *type_and_reference,
            )
        )
    return sort_rows(records)


def test_pages_round_trip_and_duplicates_refer_to_lowest_id_across_archives(
    spark, tmp_path
):
    html_pages = (
        [make_html_page(seed % 70) for seed in range(100)]
        + [make_html_page(1)] * 50
        + ["é" * 50, "x" * 99, None, ""] * 2
    )
    html_pages += [
        "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\0",
        generate_text(2, 500) * 1000,
    ]
    rows = [
        (1000 - i, f"https://example.com/{i}", html)
        for i, html in enumerate(html_pages)
    ]
    write_warc(make_pages_df(spark, rows), str(tmp_path), archive_bytes=700_000)
    records_df = read_warc(spark, str(tmp_path))
    assert len(list(tmp_path.glob("*.warc.zst"))) > 3
    assert collect_sorted(
        resolve_revisits(records_df).drop("url")
    ) == build_expected_records({i: html for i, _, html in rows})
    responses = collect_sorted(
        records_df.filter("record_type = 'response'"),
        "page_id",
        "url",
        "string(payload)",
    )
    assert set(responses) <= {(i, url, html or "") for i, url, html in rows}


def test_record_decompresses_independently_with_dictionary_from_first_frame(
    spark, tmp_path
):
    rows = [(i, f"https://example.com/{i}", make_html_page(i)) for i in range(200)]
    write_warc(make_pages_df(spark, rows), str(tmp_path / "a"), captured_at=NOON)
    [content] = [path.read_bytes() for path in (tmp_path / "a").iterdir()]
    magic, size = struct.unpack_from("<II", content)
    dictionary = zstandard.ZstdCompressionDict(
        zstandard.decompress(content[8 : 8 + size])
    )
    [(offset,)] = collect_sorted(
        read_warc(spark, str(tmp_path / "a")).filter("page_id = 57"), "offset"
    )

    frame_params = zstandard.get_frame_parameters(content[offset:])
    assert (
        magic == 0x184D2A5D
        and frame_params.has_checksum
        and frame_params.dict_id == dictionary.dict_id() > 0
    )
    record = zstandard.ZstdDecompressor(dictionary).decompress(content[offset:])
    assert (
        record.startswith(b"WARC/1.1\r\nWARC-Type: response\r\n")
        and b"WARC-Date: 2024-03-11T12:00:00Z" in record
    )
    assert record.endswith(f"\r\n\r\n{make_html_page(57)}\r\n\r\n".encode())
    assert len(content) < 0.5 * sum(
        len(zstandard.compress(record)) for _, record in split_archive(content)
    )

    write_warc(
        make_pages_df(spark, rows[::-1]).repartition(4),
        str(tmp_path / "b"),
        captured_at=NOON,
    )
    assert [path.read_bytes() for path in (tmp_path / "b").iterdir()] == [content]
    with pytest.raises(FileExistsError):
        write_warc(make_pages_df(spark, rows), str(tmp_path / "a"))


def test_rejects_truncated_or_corrupt_archive():
    # The archive is deliberately truncated and corrupted.
    content = compress_archive(
        [make_html_page(seed).encode() for seed in range(3)], 4096, 3
    )
    with pytest.raises(ValueError, match="ends inside"):
        list(split_archive(content[:-5]))
    with pytest.raises(zstandard.ZstdError):
        list(split_archive(content[:-1] + bytes([content[-1] ^ 1])))


def test_writes_expected_records_for_edge_case_rows(spark, tmp_path):
    rows = [(1, "http://a/x y\r\nEvil: é", make_html_page(1))] * 2 + [
        (None, None, make_html_page(1)),
        (2, None, None),
    ]
    pages_df = with_conflicting_columns(
        make_pages_df(spark, rows), "payload", "archive", "digest"
    )
    write_warc(pages_df, str(tmp_path / "odd"))
    encoded_url = "http://a/x%20y%0D%0AEvil:%20%C3%A9"
    expected = [(1, encoded_url, "response", None), (None, "about:blank", "revisit", 1)]
    resolved_df = resolve_revisits(read_warc(spark, str(tmp_path / "odd")))
    assert collect_sorted(
        resolved_df, "page_id", "url", "record_type", "refers_to"
    ) == sort_rows([*expected, (2, "about:blank", "response", None)])
    write_warc(pages_df.limit(0), str(tmp_path / "none"))
    assert (
        collect_sorted(resolve_revisits(read_warc(spark, str(tmp_path / "none")))) == []
    )


def test_query_returns_every_sample_page(spark, tables_root):
    html_by_id = dict(
        collect_sorted(
            queries.read_corpus_table(spark, f"{tables_root}/sf0.01", "pages"),
            "page_id",
            "html",
        )
    )
    assert collect_sorted(
        queries.warc_round_trip(spark, f"{tables_root}/sf0.01").drop("url")
    ) == build_expected_records(html_by_id)
