"""Extract redirects and canonical links from archived responses as edges for the URL filter."""

import re
from collections.abc import Iterator
from contextlib import suppress
from urllib.parse import urljoin

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    explode_outer,
    lower,
    regexp_replace,
    substring_index,
)

from tillroll.llm.warc.messages import Response
from tillroll.llm.warc.records import get_header

# HTTP status codes whose Location header is an alias of the requested URL.
_REDIRECT_STATUSES = (301, 302, 303, 307, 308)
_CANONICAL_LINK = re.compile(
    r'<([^<>]+)>[^<]*?;\s*+rel\s*+=\s*+(?:"(?:[^"]*\s)?)?canonical(?![\w-])', re.I
)


def _extract_redirect_targets(response: Response) -> Iterator[str]:
    for name, value in response.headers:
        if (
            name.lower() == "location"
            and value
            and response.status in _REDIRECT_STATUSES
        ):
            yield value
        elif name.lower() == "link":
            yield from _CANONICAL_LINK.findall(value)


def _targets(url: str, head: bytes) -> list[str]:
    targets = []
    for reference in _extract_redirect_targets(Response.parse(head)):
        with suppress(ValueError):
            targets.append(urljoin(url, reference))
    return targets


def extract_http_redirects(records: DataFrame) -> DataFrame:
    """Return the `url` and absolute `target` of every redirect and canonical Link header in the archived responses.

    Only the status line and headers are parsed, and no shuffle is needed. Other record types, responses without a URL
    or block, and malformed targets are skipped. The output is not deduplicated, and extra columns are ignored.
    """

    @arrow_udf("array<string>")
    def resolve_targets(urls: pa.Array, heads: pa.Array) -> pa.Array:
        return pa.array(
            map(_targets, urls.to_pylist(), heads.to_pylist()), pa.list_(pa.string())
        )

    # WARC 1.0 wraps URIs in angle brackets.
    url = regexp_replace(get_header("WARC-Target-URI"), "^<(.*)>$", "$1").alias("url")
    head = (
        substring_index(col("block").cast("string"), "\r\n\r\n", 1)
        .cast("binary")
        .alias("head")
    )
    responses = (
        records.filter(lower(get_header("WARC-Type")) == "response")
        .select(url, head)
        .dropna()
    )
    # With a plain explode, Spark would evaluate the UDF a second time to filter out empty arrays.
    return responses.select(
        "url", explode_outer(resolve_targets("url", "head")).alias("target")
    ).dropna()
