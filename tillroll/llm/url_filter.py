"""Alias-aware URL filtering, so that blocked content cannot bypass the filter under a different URL.

Two URLs are aliases if one redirects to the other, declares it as canonical, or has the same normalized form. Blocking
any URL in a connected component blocks all the others, except those that a rule explicitly allows.
"""

import re
from contextlib import suppress
from urllib.parse import urljoin

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    arrow_udf,
    bool_or,
    coalesce,
    col,
    concat,
    explode,
    lit,
    make_valid_utf8,
    regexp_extract,
    regexp_replace,
    when,
)

from tillroll.llm.markup import ParsedPage
from tillroll.llm.url_rules import ALLOW, BLOCK, match_rules, url_host, url_path
from tillroll.operators.components import connected_components
from tillroll.operators.lookups import join_lookup
from tillroll.sources.scratch import materialize

# Query parameters that only track the traffic source.
_TRACKING_PARAMS = r"&(?:utm_[^&=]*|gclid|fbclid|msclkid)(?:=[^&]*)?(?=&|\z)"
# Userinfo, a trailing dot and a default port, none of which changes the server.
_HOST_STRIP_PATTERN = r"(?s)^.*@|\.?(?::80|:443)?\z"
_REFRESH_TARGET = re.compile(
    r"""\s*+[\d.]*+\s*+[;,]\s*+(?:url\s*+=\s*+)?["']?([^"']+)""", re.I
)


def _normalize_host(url: Column) -> Column:
    return regexp_replace(url_host(url), _HOST_STRIP_PATTERN, "")


def normalize_url(url: Column) -> Column:
    """Strip a URL's scheme, 'www.', trailing slash, tracking parameters and fragment. Null if it has no host."""
    host = regexp_replace(_normalize_host(url), r"^www\.", "")
    parameters = regexp_replace(
        concat(lit("&"), regexp_extract(url, r"^[^?#]*\?([^#]*)", 1)),
        _TRACKING_PARAMS,
        "",
    )
    query = regexp_replace(regexp_replace(parameters, r"^&\z", ""), "^&", "?")
    return when(
        host != "", concat(host, regexp_replace(url_path(url), r"/\z", ""), query)
    )


def _parse_aliases(url: str, html: str) -> list[str]:
    base_urls, targets, aliases = [], [], []
    for tag, attributes, _ in ParsedPage(html).tags("base", "link", "meta"):
        if tag == "base" and "href" in attributes:
            base_urls.append(attributes["href"].strip())
        elif tag == "link" and "canonical" in attributes.get("rel", "").lower().split():
            targets.append(attributes.get("href", ""))
        elif tag == "meta" and attributes.get("http-equiv", "").lower() == "refresh":
            targets.append(
                match[1]
                if (match := _REFRESH_TARGET.match(attributes.get("content", "")))
                else ""
            )
    for target in filter(None, map(str.strip, targets)):
        with suppress(ValueError):
            aliases.append(
                urljoin(urljoin(url, base_urls[0]) if base_urls else url, target)
            )
    return aliases


def extract_aliases(url: Column, html: Column) -> Column:
    """Extract absolute URLs from a page's canonical links and meta refresh tags, skipping malformed ones."""

    @arrow_udf("array<string>")
    def parse_aliases_udf(urls: pa.Array, html_docs: pa.Array) -> pa.Array:
        pairs = zip(urls.to_pylist(), html_docs.to_pylist())
        return pa.array(
            [_parse_aliases(*pair) if all(pair) else [] for pair in pairs],
            pa.list_(pa.string()),
        )

    return parse_aliases_udf(
        make_valid_utf8(url),
        when(html.rlike("(?i)canonical|http-equiv"), make_valid_utf8(html)),
    )


def _with_alias_groups(urls: DataFrame, edges: DataFrame) -> DataFrame:
    """Add `alias_group`, the normalized URL that represents each `url`'s connected component."""
    normalized_edges = edges.select(
        normalize_url(col("url")).alias("node_a"),
        normalize_url(col("target")).alias("node_b"),
    )
    components = connected_components(
        materialize(
            normalized_edges.filter("node_a != node_b").distinct(), "alias-edges"
        )
    )
    grouped = join_lookup(
        urls.withColumn("node", normalize_url(col("url"))), components, "node"
    )
    return grouped.select(
        *urls.columns, coalesce("component", "node").alias("alias_group")
    )


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    redirects: DataFrame | None = None,
    allow_covers_aliases: bool = False,
) -> DataFrame:
    """Classify each row of `page_id`, `url` and `html`, returning `page_id`, `url`, `host`, `path`, `rule`, `verdict`,
    `alias_group` and `blocked_alias`.

    `redirects` holds the `url` and `target` of HTTP redirects; other edges come from the pages. Rules are applied to
    every URL, including those never fetched. A page's own matching rule takes precedence. Otherwise it is blocked if
    any alias is, and `blocked_alias` is the first such alias in sort order. With `allow_covers_aliases`, an allowed
    alias overrides this inherited block.

    A page whose URL is null or has no host has no aliases and is allowed. Null or empty HTML declares no aliases.
    Cycles and chains of any length are resolved. Duplicate rows and null ids are preserved; other columns are ignored.
    """
    url = col("url")
    # Rules use normalized hosts, so link a URL with a non-normalized host to its normalized form.
    host_alias = when(
        _normalize_host(url) != url_host(url),
        concat(lit("http://"), _normalize_host(url), url_path(url)),
    )
    targets = array_compact(array_append(extract_aliases(url, col("html")), host_alias))
    page_links = materialize(
        pages.select("page_id", "url", targets.alias("targets")), "page-links"
    )
    edges = page_links.select("url", explode("targets").alias("target"))
    if redirects is not None:
        edges = edges.union(materialize(redirects.select("url", "target"), "redirects"))

    edge_urls = edges.select(explode(array("url", "target")).alias("url")).distinct()
    urls = page_links.select("page_id", "url", lit(True).alias("is_page"))
    urls = materialize(
        _with_alias_groups(
            urls.unionByName(edge_urls, allowMissingColumns=True), edges
        ),
        "aliases",
    )
    urls = materialize(match_rules(urls, rules), "ruled-addresses")

    action = col("action")
    matches_by_group = urls.filter("action IS NOT NULL").groupBy("alias_group")
    first_blocked = F.min(when(action == BLOCK, url))
    groups = matches_by_group.agg(
        first_blocked.alias("blocked"), bool_or(action == ALLOW).alias("allowed")
    )
    blocked_groups = groups.filter(
        col("blocked").isNotNull() & ~(col("allowed") & lit(allow_covers_aliases))
    )
    annotated_pages = join_lookup(
        urls.filter("is_page"),
        materialize(blocked_groups.drop("allowed"), "blocks"),
        "alias_group",
    )

    verdict = coalesce(
        action, when(col("blocked").isNull(), ALLOW).otherwise(BLOCK)
    ).alias("verdict")
    blocked_alias = when(action.isNull(), col("blocked")).alias("blocked_alias")
    return annotated_pages.select(
        "page_id", "url", "host", "path", "rule", verdict, "alias_group", blocked_alias
    )
