"""Detect and redact PII in documents using a trained detector."""

from codecs import BOM_UTF32_BE
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    col,
    concat,
    decode,
    encode,
    format_string,
    greatest,
    length,
    lit,
    make_valid_utf8,
    size,
    sort_array,
    struct,
    substring,
    transform,
    upper,
    when,
)

from tillroll.llm.documents import unwrap_documents, text_or_empty, wrap_with_result
from tillroll.llm.expressions import last, let, named_struct, prefix_scan
from tillroll.llm.pii.candidates import KINDS, is_valid_match, find_candidate_spans
from tillroll.llm.pii.model import PiiDetector


def _sort_spans(spans: Column, key: Callable[[Column], tuple[Column, ...]]) -> Column:
    return sort_array(
        transform(spans, lambda span: named_struct(key=struct(*key(span)), span=span))
    )["span"]


def detect_spans(text: Column, detector: PiiDetector) -> Column:
    """Return the PII spans in a text (`kind`, `start`, `end`, `strict`), sorted by start and then by `KINDS` order.

    Valid strict matches are always included. Candidates accepted by the detector are included unless they are
    contained in another span.
    """

    def is_pii(span: Column) -> Column:
        return when(span["strict"], is_valid_match(span)).otherwise(
            detector.selects(span)
        )

    def drop_nested_candidates(spans: Column) -> Column:
        running_max_ends = prefix_scan(spans["end"], greatest)
        return let(
            running_max_ends,
            lambda max_ends: F.filter(
                spans, lambda span, i: span["strict"] | (span["end"] > max_ends[i])
            ),
        )

    pii_spans = F.filter(find_candidate_spans(text), is_pii)
    pii_spans = transform(
        pii_spans,
        lambda span: named_struct(
            **{name: span[name] for name in ("kind", "start", "end", "strict")}
        ),
    )
    sorted_spans = _sort_spans(
        pii_spans, key=lambda span: (span["start"], -span["end"], ~span["strict"])
    )
    filtered_spans = let(sorted_spans, drop_nested_candidates)
    kind_order = lit(list(KINDS))
    return _sort_spans(
        filtered_spans,
        key=lambda span: (span["start"], array_position(kind_order, span["kind"])),
    )


def redact(text: Column, spans: Column) -> Column:
    """Replace each span in `text` with a placeholder such as [EMAIL]. `spans` must be sorted by start.

    Overlapping spans are merged and use the first span's placeholder.
    """

    def build_redacted_text(
        pii_spans: Column, max_ends: Column, utf32_bytes: Column
    ) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            byte_slice = substring(utf32_bytes, 4 * start + 1, 4 * (end - start))
            return decode(concat(lit(BOM_UTF32_BE), byte_slice), "UTF-32")

        def build_segment(span: Column, i: Column) -> Column:
            placeholder = format_string("[%s]", upper(span["kind"]))
            return when(
                span["start"] >= max_ends[i],
                concat(slice_text(max_ends[i], span["start"]), placeholder),
            )

        return concat(
            array_join(transform(pii_spans, build_segment), ""),
            slice_text(last(max_ends), length(text)),
        )

    def replace_spans(pii_spans: Column) -> Column:
        # Fixed-width UTF-32 allows constant-time indexing; in UTF-8, each span would need a scan of the preceding text.
        utf32_bytes = encode(make_valid_utf8(text), "UTF-32")
        return let(
            prefix_scan(pii_spans["end"], greatest),
            lambda max_ends: let(
                utf32_bytes, lambda data: build_redacted_text(pii_spans, max_ends, data)
            ),
        )

    return let(
        spans,
        lambda pii_spans: when(size(pii_spans) > 0, replace_spans(pii_spans)).otherwise(
            text
        ),
    )


def find_pii(docs: DataFrame, detector: PiiDetector) -> DataFrame:
    """Return `doc_id` and the `spans` found by `detect_spans` for each input row.

    Null and empty texts have no spans. Duplicate rows get the same result, and other columns are ignored.
    """
    return docs.select("doc_id", detect_spans(text_or_empty(), detector).alias("spans"))


def redact_pii(docs: DataFrame, detector: PiiDetector) -> DataFrame:
    """Redact PII in `text`, preserving all columns and rows, including duplicates. Null and PII-free texts are unchanged."""
    return unwrap_documents(
        wrap_with_result(
            docs, redact(col("text"), detect_spans(text_or_empty(), detector))
        ),
        col("finding"),
    )
