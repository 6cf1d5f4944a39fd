"""Derive WARC metadata records and plain-text conversion records from archived responses.

Each derivative references its source response through WARC-Refers-To and includes the source digests, so any text in a
corpus can be traced to the crawled bytes. Records are converted independently, without a shuffle.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    arrow_udf,
    coalesce,
    col,
    inline,
    isnull,
    length,
    lit,
    lower,
    sha1,
    struct,
    substring,
    to_json,
    upper,
    when,
)

from tillroll.llm.batches import map_chunks
from tillroll.llm.expressions import named_struct
from tillroll.llm.markup import ParsedPage
from tillroll.llm.warc.files import read_warc, write_warc
from tillroll.llm.warc.messages import (
    ARROW_HEADERS_TYPE,
    HEADERS_TYPE,
    Response,
    ContentDecodingError,
)
from tillroll.llm.warc.records import digest, get_header, build_record, make_record_id

_HTML_TYPES = ("text/html", "application/xhtml+xml")

_CONTENT_SCHEMA = (
    f"status int, headers {HEADERS_TYPE}, payload_bytes int, media_type string, problem string, text string, title string, "
    "language string, links array<struct<tag: string, url: string, text: string>>"
)
_CONTENT_ARROW_TYPE = pa.struct(
    {
        "status": pa.int32(),
        "headers": ARROW_HEADERS_TYPE,
        "payload_bytes": pa.int32(),
        **dict.fromkeys(
            ("media_type", "problem", "text", "title", "language"), pa.string()
        ),
        "links": pa.list_(
            pa.struct(dict.fromkeys(("tag", "url", "text"), pa.string()))
        ),
    }
)


def _parse_page(source: str) -> dict:
    page = ParsedPage(source)
    content = {"text": page.text(), "links": []}
    for tag, attributes, text in page.tags(
        "html", "title", "a", "link", "img", "iframe"
    ):
        if tag == "html":
            content.setdefault("language", attributes.get("lang"))
        elif tag == "title":
            content.setdefault("title", text)
        elif url := attributes.get("href") or attributes.get("src"):
            content["links"].append(
                (tag, url, text if tag == "a" else attributes.get("alt"))
            )
    return content


def _parse_content(block: bytes) -> dict:
    response = Response.parse(block)
    media_type = response.media_type()
    content = {
        "status": response.status,
        "headers": response.headers,
        "payload_bytes": len(response.payload),
    }
    try:
        if media_type in _HTML_TYPES:
            content |= _parse_page(response.text())
        elif media_type == "text/plain":
            content["text"] = response.text()
    except ContentDecodingError as error:
        content["problem"] = str(error)
    return content | {"media_type": media_type or None}


def _extract_content(block: Column) -> Column:
    @arrow_udf(_CONTENT_SCHEMA)
    def parse_blocks(blocks: pa.Array) -> pa.Array:
        return map_chunks(
            blocks,
            lambda chunk: pa.array(
                map(_parse_content, chunk.to_pylist()), _CONTENT_ARROW_TYPE
            ),
        )

    return parse_blocks(block)


def _declared_and_actual_digests(header_name: str, data: Column) -> Column:
    """Return a struct of the digest declared in the header and the digest computed from `data`."""
    return named_struct(declared=get_header(header_name), computed=digest(data))


def _parse_responses(records: DataFrame) -> DataFrame:
    block, content = col("block"), col("content")
    payload = substring(
        block, length(block) - content["payload_bytes"] + 1, content["payload_bytes"]
    )
    damage = col("damage") if "damage" in records.columns else lit(None)
    responses = records.filter(lower(get_header("WARC-Type")) == "response").select(
        "headers",
        coalesce(block, lit(b"")).alias("block"),
        damage.cast("string").alias("damage"),
    )
    return responses.withColumn("content", _extract_content(block)).select(
        "headers",
        "damage",
        "content",
        coalesce(
            get_header("WARC-Record-ID"),
            make_record_id(to_json("headers"), sha1(block)),
        ).alias("source_id"),
        get_header("WARC-Target-URI").alias("target_uri"),
        _declared_and_actual_digests("WARC-Block-Digest", block).alias("block_digest"),
        _declared_and_actual_digests("WARC-Payload-Digest", payload).alias(
            "payload_digest"
        ),
    )


def build_derivatives(records: DataFrame) -> DataFrame:
    """Build a metadata record for every response, plus a conversion record for each HTML or plain-text response.

    The output columns are `warc_type`, `record_id`, `refers_to`, `target_uri`, `source_intact`, `headers` and `block`.
    A conversion record contains the visible text in UTF-8. A metadata record contains JSON with the source's WARC and
    HTTP headers, its declared and computed digests, and the page's title, language and links; it references the
    conversion record through WARC-Concurrent-To. `source_intact` is false if the response is corrupt or a declared
    SHA-1 digest does not match the computed one.

    A null or empty block, or an undecodable payload, produces only a metadata record. A missing record ID is generated
    from the response's content; other missing headers are not filled in. IDs and dates are derived from the source, so
    duplicate rows and reruns produce identical records. Other record types, rows without headers and extra columns are
    ignored.
    """
    content = col("content")
    source_id = col("source_id")
    digests = col("block_digest"), col("payload_digest")

    def digest_matches(digest_pair: Column) -> Column:
        is_base32_sha1 = digest_pair["declared"].rlike("^(?i)sha1:[A-Z2-7]{32}$")
        return when(
            is_base32_sha1,
            upper(digest_pair["declared"]) == upper(digest_pair["computed"]),
        ).otherwise(True)

    def build_derivative(
        warc_type: str, media_type: str, block: Column, concurrent_to: Column
    ) -> Column:
        record_id = make_record_id(source_id, lit(warc_type))
        fields = {
            "WARC-Type": lit(warc_type),
            "WARC-Record-ID": record_id,
            "WARC-Date": get_header("WARC-Date"),
            "WARC-Target-URI": col("target_uri"),
            "WARC-Refers-To": source_id,
            "WARC-Concurrent-To": concurrent_to,
            "Source-Block-Digest": coalesce(
                "block_digest.declared", "block_digest.computed"
            ),
            "Source-Payload-Digest": coalesce(
                "payload_digest.declared", "payload_digest.computed"
            ),
            "Content-Type": lit(media_type),
        }
        return named_struct(
            warc_type=lit(warc_type),
            record_id=record_id,
            record=build_record(fields, block),
        )

    metadata = named_struct(
        warc=struct("headers", "damage", *digests),
        http=struct(
            *(
                f"content.{name}"
                for name in (
                    "status",
                    "headers",
                    "media_type",
                    "payload_bytes",
                    "problem",
                )
            )
        ),
        page=struct("content.title", "content.language", "content.links"),
    )
    has_text = content["text"].isNotNull()
    conversion_id = when(has_text, make_record_id(source_id, lit("conversion")))
    derivatives = array(
        build_derivative(
            "metadata", "application/json", to_json(metadata), conversion_id
        ),
        when(
            has_text,
            build_derivative(
                "conversion", "text/plain; charset=utf-8", content["text"], lit(None)
            ),
        ),
    )
    is_intact = (
        isnull("damage") & digest_matches(digests[0]) & digest_matches(digests[1])
    ).alias("source_intact")
    exploded = inline(array_compact(derivatives))
    derived_records = _parse_responses(records).select(
        source_id.alias("refers_to"), "target_uri", is_intact, exploded
    )
    return derived_records.select(
        "warc_type", "record_id", "refers_to", "target_uri", "source_intact", "record.*"
    )


def derive_archive(spark: SparkSession, source: str, target: str) -> None:
    """Read the WARC files at `source` and write their derivatives as WARC files to the new directory `target`."""
    write_warc(build_derivatives(read_warc(spark, source)), target)
