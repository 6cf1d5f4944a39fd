"""The archives in this module are synthetic test data; some are intentionally corrupted."""

import base64
import gzip
import hashlib
import json
import random
import uuid

import pyarrow as pa
import pytest

from tests.helpers import physical_plan
from tests.llm.corpus import with_conflicting_columns
from tillroll.llm.markup import ParsedPage
from tillroll.llm.warc import messages
from tillroll.llm.warc.derivatives import build_derivatives, derive_archive
from tillroll.llm.warc.files import read_warc, write_warc
from tillroll.llm.warc.messages import (
    ARROW_HEADERS_TYPE,
    Response,
    ContentDecodingError,
)

PAGE = """<!DOCTYPE html><html lang=fr><title>Caf&eacute;</title><script>var p = "</p>";</script><!-- <p>no -->
<P>One   <b>bold</b>
line<br>a &lt; b <a title="x>y" href="/n?a=1&amp;copy=2">next</a><img src='i.png' alt=pic>""".encode()


def sha1(data):
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def make_http_response(payload, *headers):
    return "\r\n".join(["HTTP/1.1 200 OK", *headers, "", ""]).encode() + payload


def make_response_record(name, block, **extra_headers):
    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": f"<urn:test:{name}>",
        "WARC-Date": "2024-01-02T03:04:05Z",
    }
    fields |= {
        "WARC-Target-URI": f"http://example.org/{name}",
        "WARC-Block-Digest": sha1(block),
    }
    return (
        list((fields | {"Content-Length": str(len(block))} | extra_headers).items()),
        block,
    )


def serialize_test_record(headers, block):
    header_text = "\r\n".join(
        ["WARC/1.1", *(f"{name}: {value}" for name, value in headers), "", ""]
    )
    return header_text.encode() + block + b"\r\n\r\n"


def make_records_df(spark, records):
    schema = pa.schema({"headers": ARROW_HEADERS_TYPE, "block": pa.binary()})
    return spark.createDataFrame(
        pa.Table.from_pylist([{"headers": h, "block": b} for h, b in records], schema)
    )


def collect_records(df):
    return sorted(
        ([tuple(field) for field in row.headers], bytes(row.block))
        for row in df.collect()
    )


@pytest.mark.parametrize("compression", ["gzip", "none"])
def test_write_read_round_trip_preserves_arbitrary_bytes(spark, tmp_path, compression):
    nested = serialize_test_record(*make_response_record("inner", b"x")) * 2
    blocks = [
        b"",
        b"\r\n",
        b"\r\n\r\n\r",
        bytes(range(256)),
        nested,
        random.Random(0).randbytes(5_000_000),
    ]
    records = [
        make_response_record(str(index), block) for index, block in enumerate(blocks)
    ] * 2
    write_warc(
        make_records_df(spark, records).coalesce(1), f"{tmp_path}/out", compression
    )
    [file] = (tmp_path / "out").glob("part-*")
    written_bytes = (
        gzip.decompress(file.read_bytes())
        if compression == "gzip"
        else file.read_bytes()
    )
    assert written_bytes == b"".join(
        serialize_test_record(*record) for record in records
    )
    assert collect_records(
        read_warc(spark, f"{tmp_path}/out").filter("damage IS NULL")
    ) == sorted(records)


def test_reader_reports_corrupt_records_and_continues(spark, tmp_path):
    parts = [
        b"stray\r\nbytes\r\n",
        serialize_test_record(*make_response_record("a", b"fine")),
        serialize_test_record(
            *make_response_record("b", b"lost", **{"Content-Length": "many"})
        ),
        serialize_test_record(
            *make_response_record("c", b"longer than said", **{"Content-Length": "3"})
        ),
        serialize_test_record(*make_response_record("d", b"fine")),
        serialize_test_record(*make_response_record("e", b"cut off here"))[:-9],
    ]
    (tmp_path / "members.warc.gz").write_bytes(b"".join(map(gzip.compress, parts)))
    (tmp_path / "empty.warc").write_bytes(b"")
    errors = [row.damage for row in read_warc(spark, str(tmp_path)).collect()]
    assert errors == [
        "not_a_record",
        None,
        "no_length",
        "wrong_length",
        None,
        "truncated",
    ]
    intact_flags = [
        row.source_intact
        for row in build_derivatives(read_warc(spark, str(tmp_path))).collect()
    ]
    assert intact_flags == [True, False, False, True, False]


def test_derivatives_reference_source_response_and_preserve_headers_and_digests(
    spark, tmp_path
):
    headers, block = make_response_record(
        "a",
        make_http_response(
            PAGE, "Content-Type: text/html", "Set-Cookie: a", "Set-Cookie: b,", " c"
        ),
    )
    request = make_response_record("r", b"GET /", **{"WARC-Type": "request"})
    (tmp_path / "in.warc").write_bytes(
        serialize_test_record(*request) + serialize_test_record(headers, block)
    )
    derive_archive(spark, f"{tmp_path}/in.warc", f"{tmp_path}/out")
    derived = collect_records(read_warc(spark, f"{tmp_path}/out"))
    (conversion_headers, text), (metadata_headers, metadata) = (
        (dict(fields), derived_block) for fields, derived_block in derived
    )

    assert text.decode() == "Café\nOne bold line\na < b next"
    for fields, derived_block in (
        (conversion_headers, text),
        (metadata_headers, metadata),
    ):
        assert uuid.UUID(fields["WARC-Record-ID"].strip("<>")).version == 5
        assert (fields["WARC-Refers-To"], fields["WARC-Date"]) == (
            "<urn:test:a>",
            "2024-01-02T03:04:05Z",
        )
        assert fields["WARC-Target-URI"] == "http://example.org/a"
        assert fields["WARC-Block-Digest"] == sha1(derived_block)
        assert (fields["Source-Block-Digest"], fields["Source-Payload-Digest"]) == (
            sha1(block),
            sha1(PAGE),
        )
    assert (
        metadata_headers["WARC-Concurrent-To"]
        == conversion_headers["WARC-Record-ID"]
        != metadata_headers["WARC-Record-ID"]
    )

    metadata = json.loads(metadata)
    assert [tuple(field.values()) for field in metadata["warc"]["headers"]] == headers
    assert [field["value"] for field in metadata["http"]["headers"]] == [
        "text/html",
        "a",
        "b, c",
    ]
    links = [
        {"tag": "a", "url": "/n?a=1&copy=2", "text": "next"},
        {"tag": "img", "url": "i.png", "text": "pic"},
    ]
    assert metadata["page"] == {"title": "Café", "language": "fr", "links": links}


def test_handles_edge_case_responses_duplicates_conflicting_columns_and_empty_input(
    spark,
):
    text_record = make_response_record(
        "text", make_http_response(b"word " * 500_000, "Content-Type: text/plain")
    )
    records = [
        text_record,
        text_record,
        make_response_record(
            "image", make_http_response(b"\x89PNG", "Content-Type: image/png")
        ),
        make_response_record(
            "packed",
            make_http_response(b"?", "Content-Type: text/html", "Content-Encoding: br"),
        ),
        make_response_record("altered", b"", **{"WARC-Payload-Digest": sha1(b"other")}),
        ([("warc-type", "Response"), (None, None)], None),
        (None, b"no headers"),
    ]
    derived = build_derivatives(
        with_conflicting_columns(make_records_df(spark, records))
    )
    rows = derived.collect()
    assert [row.warc_type for row in rows] == ["metadata", "conversion"] * 2 + [
        "metadata"
    ] * 4
    assert rows[:2] == rows[2:4] and len(rows[1].block) == 2_500_000
    assert json.loads(rows[5].block)["http"]["problem"] == "unknown content encoding br"
    assert [row.refers_to for row in rows if not row.source_intact] == [
        "<urn:test:altered>"
    ]
    assert rows[7].refers_to.startswith("<urn:uuid:") and rows[7].target_uri is None
    assert build_derivatives(make_records_df(spark, [])).isEmpty()
    assert "Exchange" not in physical_plan(derived)


@pytest.mark.parametrize(
    "block",
    [
        make_http_response(
            "é".encode("latin-1"), "content-type: text/plain; Charset='ISO-8859-1'"
        ),
        make_http_response(
            "é".encode("utf-16"), "Content-Type: text/plain; charset=utf-8"
        ),
        make_http_response("é".encode(), "Content-Type: text/plain; charset=no-such"),
        make_http_response(
            b"1\r\n\xc3\r\n1;x=y\r\n\xa9\r\n0\r\n\r\n", "Transfer-Encoding: chunked"
        ),
        make_http_response(gzip.compress("é".encode()), "Content-Encoding: gzip"),
        "HTTP/1.0 200 OK\n\né".encode(),
    ],
    ids=[
        "charset",
        "byte order mark",
        "unknown charset",
        "chunks",
        "gzip",
        "bare line feeds",
    ],
)
def test_payloads_are_decoded(block):
    assert Response.parse(block).text() == "é"


def test_decompression_bomb_raises_decoding_error(monkeypatch):
    monkeypatch.setattr(messages, "MAX_INFLATED_BYTES", 100)
    with pytest.raises(ContentDecodingError):
        Response.parse(
            make_http_response(gzip.compress(bytes(101)), "Content-Encoding: gzip")
        ).text()


@pytest.mark.parametrize(
    ("source", "text"),
    [
        ("a < b <3", "a < b <3"),
        ("a<script>b", "a"),
        ("a<p class='b", "a"),
        ("<a " * 100_000, ""),
        ("&#" + "9" * 9000 + ";", "\N{REPLACEMENT CHARACTER}"),
    ],
    ids=["bare brackets", "open script", "open quote", "open tags", "huge reference"],
)
def test_extracts_text_from_malformed_html(source, text):
    assert ParsedPage(source).text() == text
