"""All URLs and pages in this module are synthetic test data."""

import re

import pyarrow as pa
import pytest

from tests.llm.corpus import by_id, read_sample_rows, with_conflicting_columns
from tillroll.llm import queries
from tillroll.llm.url_filter import classify_urls
from tillroll.llm.url_rules import parse_rules
from tillroll.operators import components

BLOCKED_URL = "http://example.org/es/1"


def make_pages_df(spark, rows, ids=None):
    schema = pa.schema({"page_id": pa.int64(), "url": pa.string(), "html": pa.string()})
    columns = [
        ids or list(range(len(rows))),
        [url for url, _ in rows],
        [html for _, html in rows],
    ]
    return spark.createDataFrame(pa.table(columns, schema))


def canonical_link_html(href):
    return f'<head><link rel="canonical" href="{href}"></head>'


def plain_rule(url):
    host, path = re.match(
        r"([^/?#]*)([^?#]*)", (url or "").partition("://")[2]
    ).groups()
    host = host.encode().lower().decode()
    matching_rules = [
        (rule, action)
        for action, rule in map(str.split, queries.URL_RULES)
        if f".{host}".endswith("." + rule.split("/")[0])
        and path.startswith(rule[rule.index("/") :])
    ]
    return (
        host,
        path,
        *max(matching_rules, key=lambda match: len(match[0]), default=(None, None)),
    )


def assert_matches_reference_rules(rows, urls):
    for row, (host, path, rule, action) in zip(
        rows, map(plain_rule, urls), strict=True
    ):
        assert (row.host, row.path, row.rule) == (host, path, rule)
        assert row.verdict == (action or ("block" if row.blocked_alias else "allow"))


@pytest.fixture
def rules(spark):
    return parse_rules(spark, queries.URL_RULES)


def test_selects_longest_matching_rule_for_edge_case_urls(spark, rules):
    urls = [
        None,
        "",
        "example.org/es/1",
        "://",
        "HTTP://WWW.Example.ORG/es/x?q#f",
        "http://example.org/ES/",
        "http://example.org",
        "http://example.org?/es/",
        "http://notexample.org/es/",
        "http://example.org/en/19",
        "http://org/",
        "http://İ.com/de/\n😀",
        "http://a.com/fr/?next=http://b.com/de/",
        "http://" + "a." * 50_000 + "com/de/" + "x" * 100_000,
    ]
    assert_matches_reference_rules(
        by_id(
            classify_urls(make_pages_df(spark, [(url, None) for url in urls]), rules)
        ),
        urls,
    )


def test_blocks_propagate_to_aliases_unless_explicitly_allowed(
    spark, rules, no_broadcast
):
    cases = [
        ("http://a.net/1", canonical_link_html(BLOCKED_URL), "block"),
        ("https://www.a.net/1/?utm_source=x#top", "", "block"),
        ("http://a.net/1?page=2", "", "allow"),
        (
            "http://a.net/d/2",
            "<META content='0; URL=../1' HTTP-EQUIV=Refresh>",
            "block",
        ),
        (
            "http://b.net/3",
            '<base href="//a.net/d/"><p>'
            + "w " * 10**5
            + "<link href=2 rel='x Canonical'>",
            "block",
        ),
        ("http://a.com/fr/4", canonical_link_html(BLOCKED_URL), "allow"),
        (
            "http://c.net/5",
            f"<!-- {canonical_link_html(BLOCKED_URL)} --><script>'{canonical_link_html(BLOCKED_URL)}'</script>",
            "allow",
        ),
        (
            "http://c.net/6",
            canonical_link_html("http://[broken")
            + "<meta http-equiv=refresh content=5>",
            "allow",
        ),
        ("http://c.com/de/7", canonical_link_html("http://mirror.net/7"), "block"),
        ("http://mirror.net/7", canonical_link_html("/7"), "block"),
        ("http://user@example.org.:80/es/8", None, "block"),
        (None, canonical_link_html(BLOCKED_URL), "allow"),
    ]
    pages = make_pages_df(spark, [case[:2] for case in cases])
    rows = by_id(classify_urls(pages, rules))
    assert [row.verdict for row in rows] == [case[2] for case in cases]
    assert rows[4].blocked_alias == BLOCKED_URL
    lenient_rows = by_id(classify_urls(pages, rules, allow_covers_aliases=True))
    assert [row.page_id for row in lenient_rows if row.verdict == "block"] == [8, 9, 10]


def test_handles_long_redirect_chains_cycles_and_hubs(spark, rules, monkeypatch):
    monkeypatch.setattr(components, "LAST_EDGES", 20)
    edges = [(f"http://a.net/{n}", f"http://a.net/{(n + 1) % 200}") for n in range(200)]
    edges += [(f"http://b.net/{n}", "http://hub.net/") for n in range(200)]
    edges += [
        ("http://a.net/150", BLOCKED_URL),
        (None, BLOCKED_URL),
        ("http://hub.net/", None),
    ]
    redirects = spark.createDataFrame(pa.table(list(zip(*edges)), ["url", "target"]))
    rows = by_id(
        classify_urls(
            make_pages_df(
                spark, [("http://a.net/20", None), ("http://b.net/20", None)]
            ),
            rules,
            redirects,
        )
    )
    assert [row.verdict for row in rows] == ["block", "allow"]


def test_handles_tied_rules_duplicates_null_ids_and_conflicting_columns(spark):
    pages = with_conflicting_columns(
        make_pages_df(spark, [("http://a.net/x", "")] * 3, ids=[1, 1, None])
    )
    result = classify_urls(
        pages, parse_rules(spark, ["block a.net/", "allow A.net/", "block net"])
    )
    assert [(row.rule, row.verdict) for row in result.collect()] == [
        ("a.net/", "allow")
    ] * 3


def test_handles_empty_input_and_rejects_unknown_action(spark):
    assert classify_urls(make_pages_df(spark, []), parse_rules(spark, [])).isEmpty()
    with pytest.raises(ValueError, match="deny"):
        parse_rules(spark, ["deny a.net/"])


def test_query_matches_reference_on_sample_data(spark, data_root):
    urls = [
        row["url"]
        for row in sorted(
            read_sample_rows(data_root, "pages"), key=lambda row: row["page_id"]
        )
    ]
    assert_matches_reference_rules(
        by_id(queries.url_verdicts(spark, f"{data_root}/sf0.01")), urls
    )
