"""Line-level quality filtering: remove non-prose lines, then reject documents that lose too much text as a result.

Filtering lines first preserves a good article surrounded by menus, while still rejecting a page that is mostly menus.
Each document is evaluated independently, so there is no shuffle.
"""

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    arrow_udf,
    col,
    lit,
    regexp_count,
    size,
    split,
    struct,
    transform,
    when,
)

from tillroll.llm.batches import (
    WordBatch,
    as_bytes,
    map_chunks,
    split_words,
    window_hashes,
)
from tillroll.llm.documents import unwrap_documents, text_or_empty, wrap_with_result
from tillroll.llm.expressions import NON_WHITESPACE, count_words, let

# Sentence terminators in the major scripts, optionally followed by closing quotes or brackets.
_SENTENCE_END = r"[.!?:;…。！？؟।][\p{Pe}\p{Pf}\p{Pi}\"']*\s*$"
# Markup, decorative characters, and repeated exclamation or question marks.
_NOISE_CHARACTERS = r"[#*$%&<>{}^~=_\\]|[!?](?:(?=[!?])|(?<=[!?].))"
# Separators between menu or breadcrumb entries.
_MENU_SEPARATOR = r"[|•·›]| [>»/] "
_SYMBOLS = b"#*$%&|<>"
# ASCII whitespace and UTF-8 continuation bytes.
_WHITESPACE_AND_CONTINUATION_BYTES = b" \t\n\v\f\r" + bytes(range(0x80, 0xC0))
_REPEAT_WINDOW = 8
_STATISTIC_FIELDS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)

# Navigation link labels, matched against the whole line.
NAVIGATION_LINES = (
    "back to top",
    "click here",
    "home",
    "log in",
    "menu",
    "next page",
    "previous page",
    "read more",
    "share this",
    "sign in",
    "sign up",
    "skip to content",
)

# Phrases from site-wide legal, consent and placeholder notices.
BOILERPLATE_PHRASES = (
    "all rights reserved",
    "alle rechte vorbehalten",
    "cookie policy",
    "enable javascript",
    "licensed under",
    "lorem ipsum",
    "privacy policy",
    "released under the",
    "subscribe to our newsletter",
    "terms of service",
    "terms of use",
    "todos los derechos reservados",
    "tous droits réservés",
    "uses cookies",
    "we use cookies",
)


@dataclass(frozen=True)
class QualityRules:
    """Line-level and document-level thresholds. A value equal to its threshold passes."""

    # Minimum length of a line without terminal punctuation; long ones are usually wrapped or truncated prose.
    min_unfinished_chars: int = 50
    max_noise_share: float = 0.1
    # A line with two or more separators is a menu if its average entry length is below this.
    min_entry_chars: int = 30
    navigation_lines: tuple[str, ...] = NAVIGATION_LINES
    # A longer line containing a boilerplate phrase is assumed to be prose about that topic.
    max_notice_chars: int = 200
    boilerplate_phrases: tuple[str, ...] = BOILERPLATE_PHRASES
    max_lost_share: float = 0.4
    min_words: int = 20
    max_repeat_percent: int = 30


def first_failed_rule(line: Column, rules: QualityRules = QualityRules()) -> Column:
    """Return the first rule a line fails: 'navigation', 'boilerplate' or 'punctuation'. Null for prose and blanks."""

    def build_alternation(phrases: tuple[str, ...]) -> str:
        return "|".join(map(re.escape, phrases)) or "(?!)"

    def classify_line(length: Column) -> Column:
        n_entries = regexp_count(line, lit(_MENU_SEPARATOR)) + 1
        is_menu = let(
            n_entries,
            lambda count: (count > 2) & (length / count < rules.min_entry_chars),
        )
        is_short = length <= rules.max_notice_chars
        is_link = is_short & line.rlike(
            rf"(?iU)^\W*(?:{build_alternation(rules.navigation_lines)})\W*$"
        )
        is_notice = is_short & line.rlike(
            rf"(?iU)\b(?:{build_alternation(rules.boilerplate_phrases)})\b"
        )
        is_fragment = (length < rules.min_unfinished_chars) & ~line.rlike(_SENTENCE_END)
        is_noisy = (
            regexp_count(line, lit(_NOISE_CHARACTERS)) > rules.max_noise_share * length
        )
        return (
            when(is_menu | is_link, "navigation")
            .when(is_notice, "boilerplate")
            .when(is_fragment | is_noisy, "punctuation")
        )

    return when(line.rlike(NON_WHITESPACE), let(F.length(line), classify_line))


def clean_lines(text: Column, rules: QualityRules = QualityRules()) -> Column:
    """Remove failing lines and return a struct of `clean_text`, `line_failures` and the `lost_share` of characters."""

    def summarize(lines: Column) -> Column:
        def count_chars(line_array: Column) -> Column:
            return aggregate(
                line_array, lit(0), lambda total, line: total + F.length(line["text"])
            )

        failed = F.filter(lines, lambda line: line["rule"].isNotNull())
        return struct(
            array_join(
                F.filter(lines, lambda line: line["rule"].isNull())["text"], "\n"
            ).alias("clean_text"),
            failed["rule"].alias("line_failures"),
            when(size(failed) > 0, count_chars(failed) / count_chars(lines))
            .otherwise(0.0)
            .alias("lost_share"),
        )

    def annotate_line(line: Column) -> Column:
        return struct(line.alias("text"), first_failed_rule(line, rules).alias("rule"))

    return let(transform(split(text, "\n"), annotate_line), summarize)


def _count_repeated_words(words: WordBatch) -> np.ndarray:
    """Count the words covered by repeated n-grams within each text. N-grams are compared by 64-bit hash."""
    [(_, ngram_hashes)] = window_hashes(words.hashes(), [_REPEAT_WINDOW])
    counts = np.zeros_like(words.lengths)
    for text_index, (stop, length) in enumerate(
        zip(np.cumsum(words.lengths), words.lengths)
    ):
        text_hashes = ngram_hashes[stop - length :][
            : max(0, length - _REPEAT_WINDOW + 1)
        ]
        sorted_hashes = np.sort(text_hashes)
        if (
            repeated := sorted_hashes[1:][sorted_hashes[1:] == sorted_hashes[:-1]]
        ).size:
            counts[text_index] = np.count_nonzero(
                np.convolve(np.isin(text_hashes, repeated), np.ones(_REPEAT_WINDOW))
            )
    return counts


def _count_repeated_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _compute_statistics(piece: pa.Array) -> pa.Array:
    texts = as_bytes(piece)
    words = split_words(texts)
    counts = [
        words.lengths,
        [
            len(text.translate(None, _WHITESPACE_AND_CONTINUATION_BYTES))
            for text in texts
        ],
        [len(text) - len(text.translate(None, _SYMBOLS)) for text in texts],
        [_count_repeated_lines(text) for text in texts],
        _count_repeated_words(words),
    ]
    return pa.StructArray.from_arrays(counts, _STATISTIC_FIELDS)


def text_statistics(text: Column) -> Column:
    """Return a struct of counts computed on the raw text.

    `n_words`; `word_chars`, code points in words; `n_symbols`, occurrences of #*$%&|<>; `n_dup_lines`, non-blank lines
    that duplicate an earlier line; `n_repeat_words`, words covered by 8-grams that occur more than once.
    """

    @arrow_udf(", ".join(f"{name} long" for name in _STATISTIC_FIELDS))
    def statistics_udf(texts: pa.Array) -> pa.Array:
        return map_chunks(texts, _compute_statistics)

    return statistics_udf(text)


def _with_quality_columns(docs: DataFrame, rules: QualityRules) -> DataFrame:
    result = struct(
        text_statistics(col("text")).alias("counts"),
        clean_lines(text_or_empty(), rules).alias("lines"),
    )
    n_words = col("n_words")
    lost_share = col("lost_share")
    base_failed = (n_words < rules.min_words) | (
        100 * col("n_repeat_words") > rules.max_repeat_percent * n_words
    )
    has_enough_text = (lost_share == 0) | (
        (lost_share <= rules.max_lost_share)
        & (count_words(col("clean_text")) >= rules.min_words)
    )
    metrics = wrap_with_result(docs, result).select(
        "document", "finding.counts.*", "finding.lines.*"
    )
    return metrics.withColumns(
        {"base_failed": base_failed, "kept": ~base_failed & has_enough_text}
    )


def assess_quality(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Return `doc_id`, the `text_statistics` and `clean_lines` fields, `base_failed` and `kept` for each row.

    `base_failed` is true if the raw text is too short or too repetitive. `kept` also requires that cleaning removes at
    most `max_lost_share` of the text and leaves at least `min_words`. Null and empty texts have zero counts and fail.
    Duplicate rows get the same result, and other columns are ignored.
    """
    return (
        _with_quality_columns(docs, rules)
        .select("document.doc_id", "*")
        .drop("document")
    )


def filter_quality(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Return documents that pass `assess_quality`, with cleaned text. Duplicates and other columns are preserved."""
    return unwrap_documents(
        _with_quality_columns(docs, rules).filter("kept"), col("clean_text")
    )
