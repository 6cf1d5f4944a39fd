"""The responses and URLs in this module are synthetic test data; some are intentionally malformed."""

from tests.helpers import physical_plan
from tests.llm.corpus import by_id, with_conflicting_columns
from tests.llm.test_url_filter import BLOCKED_URL, make_pages_df
from tests.llm.test_warc import (
    make_records_df,
    make_response_record,
    serialize_test_record,
)
from tillroll.llm import queries
from tillroll.llm.warc.redirects import extract_http_redirects


def answer(url, status, *headers, body=b"", kind="response"):
    block = "\r\n".join([f"HTTP/1.1 {status} Any", *headers, "", ""]).encode() + body
    return make_response_record(
        "any", block, **{"WARC-Target-URI": url, "WARC-Type": kind}
    )


def test_redirects_and_canonical_headers_yield_edges_with_absolute_urls(spark):
    link_header = 'Link: </s.css>; rel=preload, </one>; type="a/b"; rel="alternate canonical", </x>; rel=canonical-ish'
    records = [
        *[answer("http://a.net/x/y", 301, "location: ../Z?q=1")] * 2,
        answer("<https://b.net/>", 308, "Location: //c.net/", body=b"\xff" * 3_000_000),
        answer("http://d.net/two", 200, link_header),
    ]
    edges = extract_http_redirects(
        with_conflicting_columns(make_records_df(spark, records))
    )
    assert "Exchange" not in physical_plan(edges)
    assert sorted(edges.collect()) == [
        *[("http://a.net/x/y", "http://a.net/Z?q=1")] * 2,
        ("http://d.net/two", "http://d.net/one"),
        ("https://b.net/", "https://c.net/"),
    ]


def test_ignores_non_redirect_and_malformed_records(spark):
    url = "http://a.net/"
    records = [
        answer(url, 201, "Location: /created"),
        answer(url, 302, "Location:"),
        answer(url, 302, "Location: http://[broken/"),
        answer(url, 302, body=b"Location: /in-the-body\r\n"),
        answer(url, 302, "Location: /other", kind="request"),
        answer(None, 302, "Location: /nowhere"),
        (answer(url, 302)[0], None),
        (answer(url, 302)[0], b""),
        (None, None),
    ]
    assert (
        extract_http_redirects(make_records_df(spark, records)).isEmpty()
        and extract_http_redirects(make_records_df(spark, [])).isEmpty()
    )


def test_block_propagates_to_redirect_sources_in_crawl(spark, tmp_path):
    start_url = "http://short.net/1"
    allowed_url = "http://example.org/fr/1"
    redirects = {
        start_url: "/2",
        "http://short.net/2": BLOCKED_URL,
        allowed_url: start_url,
    }
    archive = b"".join(
        serialize_test_record(*answer(url, 302, f"Location: {target}"))
        for url, target in redirects.items()
    )
    (tmp_path / "crawl.warc").write_bytes(archive)
    pages = make_pages_df(
        spark, [(url, "") for url in (start_url, allowed_url, "http://short.net/3")]
    )
    pages.write.parquet(f"{tmp_path}/pages.parquet")
    rows = by_id(
        queries.url_verdicts(spark, str(tmp_path), crawl=f"{tmp_path}/crawl.warc")
    )
    assert [(row.verdict, row.blocked_alias) for row in rows] == [
        ("block", BLOCKED_URL),
        ("allow", None),
        ("allow", None),
    ]
