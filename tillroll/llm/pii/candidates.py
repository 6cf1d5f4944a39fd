"""Regex patterns for finding candidate PII spans, and validation checks for confirming them."""

import operator
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    concat,
    concat_ws,
    flatten,
    forall,
    greatest,
    least,
    left,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    reverse,
    right,
    split,
    transform,
    when,
    zip_with,
)

from tillroll.llm.expressions import let, named_struct, prefix_scan

KINDS = ("email", "ip", "card", "phone", "ssn", "iban")

_CHARS_BEFORE, _CHARS_AFTER = 40, 16

# Separator between list items: a label such as "(home)", punctuation and conjunctions, all optional.
_LIST_DELIMITERS = r"[\s,;/&|*•-]*+"
_LIST_SEPARATOR = rf"(?iU)^(?: ?\(\w++\))?{_LIST_DELIMITERS}(?:(?:and|or|et|ou|und|oder|y|o)\b{_LIST_DELIMITERS}){{0,2}}\z"


@dataclass(frozen=True)
class PiiPattern:
    """A `regex` that detects one `kind` of PII. It only runs on text that matches the cheaper `trigger` prefilter."""

    kind: str
    regex: str
    trigger: str = "[0-9]"


# Possessive quantifiers and lookbehinds keep matching linear and avoid stack overflows on very long alphanumeric runs.
STRICT_PATTERNS = (
    PiiPattern(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "@",
    ),
    PiiPattern("ip", r"[0-9](?<![0-9]{2})[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++"),
    PiiPattern("card", r"[0-9](?:[\x20-]?[0-9])++"),
    PiiPattern("phone", r"\+[0-9][\x20().0-9-]+[0-9]"),
)

_EMAIL_LOCAL_PART = r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]{1,64}+"
_DOMAIN_LABEL = r"[\p{L}\p{N}-]{1,63}+"
_MASKED_AT = r"[\[({](?:at|AT)[\])}]"
_MASKED_DOT = r"[\[({](?:dot|DOT)[\])}]"
_FIRST_DIGIT = r"[0-9](?<![0-9]{2})"

CANDIDATE_PATTERNS = (
    PiiPattern(
        "email",
        rf"{_EMAIL_LOCAL_PART} ?@ ?{_DOMAIN_LABEL}(?:\.{_DOMAIN_LABEL}){{0,8}}+",
        "@",
    ),
    PiiPattern(
        "email",
        rf"{_EMAIL_LOCAL_PART} ?{_MASKED_AT} ?{_DOMAIN_LABEL}(?:(?:\.| ?{_MASKED_DOT} ?){_DOMAIN_LABEL}){{0,8}}+",
        _MASKED_AT,
    ),
    PiiPattern(
        "email",
        rf"{_EMAIL_LOCAL_PART}(?: dot {_DOMAIN_LABEL})? at {_DOMAIN_LABEL}(?: dot {_DOMAIN_LABEL}){{1,8}}+",
        " dot ",
    ),
    PiiPattern("ip", r"(?<![\w:])(?:\p{XDigit}{0,4}+:){2,7}\p{XDigit}{1,4}+(?![\w:])"),
    PiiPattern("card", rf"{_FIRST_DIGIT}[0-9]{{12,18}}+(?![0-9])"),
    PiiPattern(
        "card",
        rf"{_FIRST_DIGIT}[0-9]{{3}}([ .-])[0-9]{{4,6}}\1[0-9]{{4,5}}(?:\1[0-9]{{4}})?(?![0-9])",
    ),
    PiiPattern(
        "phone", rf"[+(]{{0,2}}{_FIRST_DIGIT}(?:[ ()./-]{{0,2}}[0-9]){{6,14}}(?![0-9])"
    ),
    PiiPattern(
        "phone",
        rf"\(?{_FIRST_DIGIT}[0-9]{{2}}\)?[ .-]?[0-9]{{3}}[ .-][0-9]{{4}}(?![0-9])",
    ),
    PiiPattern(
        "ssn", rf"{_FIRST_DIGIT}[0-9]{{2}}([ -]?)[0-9]{{2}}\1[0-9]{{4}}(?![0-9])"
    ),
    PiiPattern(
        "iban",
        r"[A-Z](?<!\w{2})[A-Z][0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b",
    ),
)


def extract_digits(value: Column) -> Column:
    """Remove all non-digit characters from a string."""
    return regexp_replace(value, "[^0-9]+", "")


def luhn_remainder(digits: Column) -> Column:
    """Return the Luhn checksum of a digit string modulo 10, which is 0 for a valid card number."""

    def weight_digit(char: Column, index: Column) -> Column:
        digit = F.ascii(char) - ord("0")
        return (
            when(index % 2 == 0, digit)
            .when(digit < 5, 2 * digit)
            .otherwise(2 * digit - 9)
        )

    return (
        aggregate(
            transform(split(reverse(digits), ""), weight_digit),
            lit(0),
            lambda acc, x: acc + x,
        )
        % 10
    )


def is_valid_match(span: Column) -> Column:
    """Validate a strict pattern match by IP octet range, digit count or Luhn checksum, depending on its kind."""
    kind = span["kind"]
    digits = extract_digits(span["value"])
    has_valid_octets = forall(
        split(span["value"], r"\."),
        lambda octet: octet.rlike("^0*+(?:25[0-5]|2[0-4].|1?.?.?)$"),
    )
    return (
        when(kind == "ip", has_valid_octets)
        .when(
            kind == "card",
            length(digits).between(14, 19) & (luhn_remainder(digits) == 0),
        )
        .when(kind == "phone", length(digits).between(10, 15))
        .otherwise(True)
    )


def _compute_match_offsets(cut: Column) -> Column:
    """Build spans for one pattern's matches, computing offsets from the cumulative lengths of matches and gaps."""
    values, gaps = cut["values"], cut["gaps"]

    def build_spans(ends: Column, tails: Column, list_starts: Column) -> Column:
        def get_preceding_context(index: Column) -> Column:
            # Matches are never empty, so this many always fill the context. Slicing the text would cost a scan per match.
            lookback_count = least(index, lit(_CHARS_BEFORE) - length(tails[index]))
            preceding_slices = (
                F.slice(array_col, index - lookback_count + 1, lookback_count)
                for array_col in (tails, values)
            )
            segments = zip_with(
                *preceding_slices, lambda tail, value: concat(tail, value)
            )
            return right(concat_ws("", segments, tails[index]), lit(_CHARS_BEFORE))

        return transform(
            values,
            lambda value, index: named_struct(
                kind=cut["kind"],
                strict=cut["strict"],
                start=ends[index + 1] - length(value),
                end=ends[index + 1],
                value=value,
                before=get_preceding_context(index),
                gap=tails[index],
                lead=tails[list_starts[index + 1]],
                after=left(gaps[index + 1], lit(_CHARS_AFTER)),
            ),
        )

    offset_deltas = transform(
        values, lambda value, index: length(gaps[index]) + length(value)
    )
    tails = transform(values, lambda _, index: right(gaps[index], lit(_CHARS_BEFORE)))
    list_start_markers = transform(
        values,
        lambda _, index: when(gaps[index].rlike(_LIST_SEPARATOR), 0).otherwise(index),
    )
    fields = {
        "ends": prefix_scan(offset_deltas, operator.add),
        "tails": tails,
        "list_starts": prefix_scan(list_start_markers, greatest),
    }
    return let(
        named_struct(**fields),
        lambda bound: build_spans(*(bound[name] for name in fields)),
    )


def find_candidate_spans(text: Column) -> Column:
    """Return each pattern's leftmost matches as structs of `kind`, `strict`, `start`, `end`, `value` and context.

    Offsets are zero-based code point positions, and `end` is exclusive. Matches of different patterns may overlap.

    `before` is the text preceding a match, including earlier matches. `gap` and `after` stop at the adjacent match of
    the same pattern. `lead` is the `gap` of the first item in the list containing the match, regardless of list length.
    """

    def extract_matches_and_gaps(pattern: PiiPattern) -> Column:
        return named_struct(
            kind=lit(pattern.kind),
            strict=lit(pattern in STRICT_PATTERNS),
            values=regexp_extract_all(text, lit(pattern.regex), 0),
            gaps=split(text, pattern.regex),
        )

    matches_by_trigger: dict[str, list[Column]] = {}
    for pattern in (*STRICT_PATTERNS, *CANDIDATE_PATTERNS):
        matches_by_trigger.setdefault(pattern.trigger, []).append(
            extract_matches_and_gaps(pattern)
        )
    triggered_matches = array(
        *(
            when(text.rlike(trigger), array(*group))
            for trigger, group in matches_by_trigger.items()
        )
    )
    return flatten(
        transform(flatten(array_compact(triggered_matches)), _compute_match_offsets)
    )
